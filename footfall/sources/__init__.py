"""Readers that turn log files, gzip archives and Parquet tables into typed DataFrames."""
