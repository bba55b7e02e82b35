"""Readers and writers: parquet tables, raw line files, delimited text and JDBC tables."""
