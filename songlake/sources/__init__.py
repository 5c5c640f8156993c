"""Readers and writers: raw JSON lines and files, zip archives, and the Parquet lake."""
