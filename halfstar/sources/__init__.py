"""Readers for Parquet tables, delimited text exports and zip archives."""
