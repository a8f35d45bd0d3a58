"""Readers for Parquet tables, text files, delimited records and message topics."""
