"""Readers and writers: Parquet tables, CSV export files and message topics."""
