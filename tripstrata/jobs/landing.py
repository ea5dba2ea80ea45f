"""Landing jobs for input that the standard strict and permissive loads would mishandle."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators.csv_lines import (
    infer_column_types,
    malformed_lines,
    records_by_name,
    top_level_csv_lines,
    validate_folders,
)
from tripstrata.operators.duplicates import deduplicate_with_counts
from tripstrata.schema import SOURCE_FILE, TRIP_COLUMNS
from tripstrata.sources.layers import rebalance_for_write, read_layer, write_layer
from tripstrata.sources.lines import read_lines


def archive_drop_folders(spark: SparkSession, parent: str, archive_path: str) -> None:
    """Archive each line of the drop folders in ``parent`` with its folder, file and line number."""
    lines_df = read_lines(spark, parent).selectExpr(
        "substr(file_name, 1, instr(file_name, '/') - 1) AS folder",
        "substr(file_name, instr(file_name, '/') + 1) AS file_name",
        "line_no",
        "line_text",
    )
    write_layer(lines_df, archive_path)


def validate_drop_folders(spark: SparkSession, archive_path: str) -> DataFrame:
    """Check that each archived drop folder is valid for a strict load, reporting any failures."""
    return validate_folders(read_layer(spark, archive_path), TRIP_COLUMNS)


def infer_drop_schemas(spark: SparkSession, archive_path: str) -> DataFrame:
    """Infer each archived drop folder's schema to show where unexpected values widen a type."""
    return infer_column_types(top_level_csv_lines(read_layer(spark, archive_path)))


def quarantine_malformed_lines(
    spark: SparkSession, archive_path: str, quarantine_path: str
) -> None:
    """Quarantine archived lines that a permissive read would pad, truncate or mistake for data."""
    write_layer(
        rebalance_for_write(malformed_lines(read_layer(spark, archive_path))),
        quarantine_path,
    )


def ingest_by_header(spark: SparkSession, archive_path: str, bronze_path: str) -> None:
    """Ingest archived CSV files with differing headers into a string-typed table by column name."""
    lines_df = top_level_csv_lines(read_layer(spark, archive_path))
    write_layer(records_by_name(lines_df, TRIP_COLUMNS), bronze_path)


def deduplicate_bronze(
    spark: SparkSession, bronze_path: str, distinct_path: str
) -> None:
    """Deduplicate raw trips and write each with its occurrence count and source file count."""
    bronze_df = read_layer(spark, bronze_path)
    write_layer(
        deduplicate_with_counts(bronze_df, TRIP_COLUMNS, SOURCE_FILE), distinct_path
    )
