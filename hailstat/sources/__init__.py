"""Readers and writers: Parquet tables, CSV files and folders, whole-text files."""
