"""Readers and writers: strict headed CSV exports and Parquet tables."""
