"""Readers and writers for CSV files, Parquet layers, line archives and shared scratch space."""
