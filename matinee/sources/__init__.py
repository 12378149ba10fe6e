"""Readers and writers for Parquet tables, raw CSV files, reports, models and scratch storage."""
