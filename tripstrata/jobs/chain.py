"""Permissive pipeline: CSV files to string-typed bronze, audited silver and daily metrics.

Each job reads only the previous job's output table and fully overwrites its own output, so any
job can be run independently or rerun.
"""

from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripstrata.operators.columns import lowercase_column_names
from tripstrata.operators.reports import preview
from tripstrata.sources.csv_files import read_csv_permissive, with_source_file
from tripstrata.sources.layers import (
    read_layer,
    write_compact,
    write_layer,
    write_partitioned,
)
from tripstrata.sources.storage import join
from tripstrata.trips.audit import (
    PICKUP_DATE,
    INTEGER_TYPES,
    reconcile_row_counts,
    audit_trips,
    first_reason_counts,
    invalid_by_date,
    invalid_trips,
    investigation_view,
    valid_trips,
)
from tripstrata.trips.summaries import daily_metrics


class ChainTables(NamedTuple):
    """Paths of the pipeline's four tables."""

    bronze: str
    audit: str
    clean: str
    metrics: str

    @classmethod
    def under(cls, root: str) -> "ChainTables":
        """Return the default table paths under ``root``."""
        return cls(
            bronze=join(root, "bronze", "trips"),
            audit=join(root, "silver", "audit"),
            clean=join(root, "silver", "clean"),
            metrics=join(root, "gold", "daily_metrics"),
        )


def ingest_bronze(
    spark: SparkSession, source: str, bronze_path: str, schema: str | None = None
) -> None:
    """Ingest CSV files into a string-typed table that records each row's source file.

    Column names come from the header and are lowercased. If a ``schema`` such as ``TEXT_SCHEMA``
    is provided, columns are mapped by position instead.
    """
    raw_df = lowercase_column_names(read_csv_permissive(spark, source, schema))
    write_layer(with_source_file(raw_df), bronze_path)


def refine_silver(
    spark: SparkSession,
    bronze_path: str,
    audit_path: str,
    clean_path: str,
    types: Mapping[str, str] = INTEGER_TYPES,
) -> None:
    """Cast and validate bronze, then write the audit (all trips) and clean (valid trips) tables."""
    write_audit_and_clean(read_layer(spark, bronze_path), audit_path, clean_path, types)


def write_audit_and_clean(
    bronze_df: DataFrame,
    audit_path: str,
    clean_path: str,
    types: Mapping[str, str] = INTEGER_TYPES,
) -> None:
    """Write the same tables as ``refine_silver`` from a caller-supplied bronze DataFrame.

    The clean table is derived from the written audit table to avoid parsing and shuffling twice.
    """
    audit_df = audit_trips(lowercase_column_names(bronze_df), types)
    write_partitioned(audit_df, audit_path, PICKUP_DATE)
    stored_df = read_layer(bronze_df.sparkSession, audit_path, audit_df.schema)
    write_partitioned(valid_trips(stored_df), clean_path, PICKUP_DATE, clustered=True)


def publish_daily_metrics(
    spark: SparkSession, clean_path: str, metrics_path: str
) -> None:
    """Publish rounded daily metrics from the clean table, one file per date."""
    write_compact(
        daily_metrics(read_layer(spark, clean_path)), metrics_path, PICKUP_DATE
    )


def run_chain(
    spark: SparkSession, source: str, root: str, schema: str | None = None
) -> ChainTables:
    """Run the three jobs from CSV files to daily metrics, writing all tables under ``root``."""
    tables = ChainTables.under(root)
    ingest_bronze(spark, source, tables.bronze, schema)
    refine_silver(spark, tables.bronze, tables.audit, tables.clean)
    publish_daily_metrics(spark, tables.clean, tables.metrics)
    return tables


def inspect_silver(
    spark: SparkSession, audit_path: str, clean_path: str
) -> dict[str, DataFrame]:
    """Return row counts, previews and validation failure reports for the audit and clean tables."""
    audit_df = read_layer(spark, audit_path)
    clean_df = read_layer(spark, clean_path)
    invalid_df = invalid_trips(audit_df)
    return {
        "Row counts": reconcile_row_counts(audit_df, clean_df),
        "Some audited trips": preview(audit_df),
        "Invalid trips by first failure": first_reason_counts(invalid_df),
        "Invalid trips by date": invalid_by_date(invalid_df),
        "Some invalid trips in full": preview(invalid_df),
        "Some invalid trips": preview(investigation_view(invalid_df), 30),
    }


def inspection_table(
    spark: SparkSession, audit_path: str, clean_path: str
) -> DataFrame:
    """Union the ``inspect_silver`` reports into one DataFrame, labelled by a ``section`` column."""
    counts_df, *reports = inspect_silver(spark, audit_path, clean_path).values()
    names = (
        "clean",
        "audit_preview",
        "by_reason",
        "by_date",
        "invalid_preview",
        "details",
    )
    sections = (
        df.select(lit(name).alias("section"), "*").withColumnRenamed(
            "count", "row_count"
        )
        for name, df in zip(
            names, [counts_df.selectExpr("clean_rows AS count"), *reports]
        )
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)
