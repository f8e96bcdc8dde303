"""Readers and writers: Parquet tables, raw landing logs, text export and messages."""
