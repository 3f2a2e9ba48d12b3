"""Readers and writers: Parquet tables, CSV exports, message topics and image folders."""
