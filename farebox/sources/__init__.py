"""Readers and writers: Parquet tables, landed CSV files, the landing area and catalog tables."""
