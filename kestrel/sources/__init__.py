"""Readers and writers: Parquet tables, named catalogue tables, text lines and CSV."""
