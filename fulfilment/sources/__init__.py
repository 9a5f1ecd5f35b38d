"""Readers and writers: Parquet source folders, CSV extracts, catalog tables."""
