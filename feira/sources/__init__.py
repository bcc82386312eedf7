"""Readers and writers: raw Parquet tables, CSV, region outlines, JDBC."""
