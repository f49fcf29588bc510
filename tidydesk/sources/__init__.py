"""Readers and writers for Parquet, CSV, catalog tables, SQL databases and intermediate results."""
