"""Readers and writers: delimited text, Parquet tables, the catalog, reports, the raw zone, JDBC."""
