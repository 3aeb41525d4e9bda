"""Readers and writers: Parquet tables, CSV drop files, JSON requests."""
