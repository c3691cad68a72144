"""Readers and writers: Parquet tables, delimited feeds, JDBC, CSV/JSON exports."""
