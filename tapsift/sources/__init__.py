"""Readers and writers: Parquet tables, text logs, live feeds, report folders and databases."""
