"""Column functions that parse raw text into typed values using only native Spark expressions."""
