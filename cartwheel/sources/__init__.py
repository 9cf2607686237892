"""Readers and writers for CSV files, upload directories, Parquet tables and the published store."""
