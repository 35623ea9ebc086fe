"""Structured Streaming versions of the batch loads, for continuously arriving data.

Late data is always accepted, so no watermarks are used. Micro-batch merges are idempotent and
produce the same table regardless of input order or batch boundaries.
"""
