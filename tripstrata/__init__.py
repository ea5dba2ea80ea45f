"""Layered trip analytics on Spark: ingest raw files, validate every row, publish summaries."""

__version__ = "0.1.0"
