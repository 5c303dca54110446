"""Readers and writers for raw extracts, Parquet and CSV tables, relational databases and journal tables."""
