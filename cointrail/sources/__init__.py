"""Readers and writers: text dumps, Parquet tables, text reports and shared scratch space."""
