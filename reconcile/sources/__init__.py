"""Readers and writers: Parquet extracts, delimited files, report text."""
