"""Readers and writers for Parquet tables, databases, CSV exports, XML pages and transcripts."""
