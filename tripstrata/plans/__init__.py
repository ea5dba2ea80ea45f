"""Predefined queries over a dataset directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables do so in a new
workspace under the cluster's shared directory, and return the data read back from it.
"""
