"""Readers and writers for Parquet tables, CSV, SQLite, image directories and HTTP."""
