"""Readers and writers for workbooks, CSV exports, Parquet tables and the warehouse."""
