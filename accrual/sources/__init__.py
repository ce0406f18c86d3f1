"""Readers and writers: Parquet tables, the optional rate table and JDBC publishing."""
