"""Readers for landing tables and raw files, and writers for user-facing output files."""
