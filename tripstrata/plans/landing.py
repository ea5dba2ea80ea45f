"""Queries that validate and ingest a dataset's raw source files."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.jobs import landing
from tripstrata.plans.inputs import new_table_path
from tripstrata.sources.dataset import in_utc, table_path
from tripstrata.sources.layers import read_layer


@in_utc
def drop_folder_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each drop folder for a strict load and report the reason for any failure."""
    return landing.validate_drop_folders(spark, table_path(data_dir, "drop_lines"))


@in_utc
def drop_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each drop folder's schema to show where unexpected values widen a column's type."""
    return landing.infer_drop_schemas(spark, table_path(data_dir, "drop_lines"))


@in_utc
def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine export lines that a permissive read would pad, truncate or misread as data."""
    path = new_table_path(spark, "malformed_lines")
    landing.quarantine_malformed_lines(spark, table_path(data_dir, "trip_lines"), path)
    return read_layer(spark, path)


@in_utc
def header_drift_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all drop folders into one all-string table, matching each file's columns by name."""
    path = new_table_path(spark, "bronze")
    landing.ingest_by_header(spark, table_path(data_dir, "drop_lines"), path)
    return read_layer(spark, path)


@in_utc
def bronze_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated raw trips so that redelivered records are not double-counted."""
    path = new_table_path(spark, "distinct_bronze")
    landing.deduplicate_bronze(spark, table_path(data_dir, "trips_text"), path)
    return read_layer(spark, path)
