"""Readers and writers: Parquet tables, CSV landing, single-file exports, keyed update logs."""
