"""Readers and writers: Parquet tables, delimited text, CSV and result files."""
