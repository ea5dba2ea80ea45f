"""Queries that run the permissive pipeline on a dataset's CSV exports and raw trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripstrata.jobs import chain, export
from tripstrata.operators.reports import sort_by_date
from tripstrata.plans.inputs import (
    audited_text_trips,
    new_table_path,
    restore_exports,
    with_archived_names,
)
from tripstrata.schema import BRONZE_SCHEMA, SOURCE_FILE, TEXT_SCHEMA
from tripstrata.sources.dataset import in_utc, read_table, table_path
from tripstrata.sources.layers import read_date_range, read_layer, write_partitioned
from tripstrata.sources.scratch import new_workspace
from tripstrata.trips.audit import (
    EXACT_NUMBER_TYPES,
    PICKUP_DATE,
    reconcile_row_counts,
    audit_trips,
    valid_trips,
)
from tripstrata.trips.summaries import daily_metrics


@in_utc
def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV exports into an all-string bronze table with a source file column."""
    exports_dir = restore_exports(spark, data_dir)
    bronze_path = new_table_path(spark, "bronze")
    chain.ingest_bronze(spark, exports_dir, bronze_path, TEXT_SCHEMA)
    return with_archived_names(read_layer(spark, bronze_path, BRONZE_SCHEMA))


@in_utc
def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and validate raw trips, write the audit and clean tables, and return the audit table."""
    return read_layer(spark, _build_chain_tables(spark, data_dir).audit)


@in_utc
def silver_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze rows with the clean, invalid and indeterminate counts in silver."""
    tables = _build_chain_tables(spark, data_dir)
    return reconcile_row_counts(
        read_layer(spark, tables.audit), read_layer(spark, tables.clean)
    )


@in_utc
def silver_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit and clean tables, then read them back to report counts and previews."""
    tables = _build_chain_tables(spark, data_dir)
    return chain.inspection_table(spark, tables.audit, tables.clean)


@in_utc
def clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid raw trips as backslash-escaped CSV and read the files back."""
    export_dir = new_table_path(spark, "export")
    reloaded_path = new_table_path(spark, "reloaded")
    export.export_valid_trips(
        spark, table_path(data_dir, "trips_text"), export_dir, reloaded_path
    )
    return read_layer(spark, reloaded_path, TEXT_SCHEMA)


@in_utc
def gold_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid raw trips and publish rounded daily trip and revenue metrics from them."""
    metrics_path = new_table_path(spark, "daily_metrics")
    chain.publish_daily_metrics(
        spark, _write_valid_trips(spark, data_dir), metrics_path
    )
    return _read_metrics(spark, metrics_path)


@in_utc
def exact_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pipeline's daily metrics without truncating amounts and distances to integers."""
    audit = audit_trips(read_table(spark, data_dir, "trips_text"), EXACT_NUMBER_TYPES)
    return daily_metrics(valid_trips(audit))


@in_utc
def csv_to_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three pipeline jobs, from the CSV exports to the daily metrics."""
    exports_dir = restore_exports(spark, data_dir)
    tables = chain.run_chain(spark, exports_dir, new_workspace(spark), TEXT_SCHEMA)
    return _read_metrics(spark, tables.metrics)


@in_utc
def clean_date_range_read(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-03-11",
    last: str = "2024-03-17",
) -> DataFrame:
    """Read a date range from the clean table using partition pruning."""
    trips = read_date_range(
        spark, _write_valid_trips(spark, data_dir), PICKUP_DATE, first, last
    )
    return trips.select(
        PICKUP_DATE,
        "pickup_ts",
        "dropoff_ts",
        "trip_duration_min",
        "vendorid",
        "trip_distance",
        "total_amount",
        SOURCE_FILE,
    )


@in_utc
def silver_rerun_replaces_dates(
    spark: SparkSession, data_dir: str, withdrawn: str = "trips_2024-01"
) -> DataFrame:
    """Build silver, rebuild it without the ``withdrawn`` files, and count rows per date."""
    tables = _build_chain_tables(spark, data_dir)
    bronze = read_table(spark, data_dir, "trips_text")
    filtered_bronze = bronze.filter(~col(SOURCE_FILE).contains(withdrawn))
    chain.write_audit_and_clean(filtered_bronze, tables.audit, tables.clean)
    audit = read_layer(spark, tables.audit)
    clean = read_layer(spark, tables.clean)
    counts = reconcile_row_counts(audit, clean, by=[PICKUP_DATE])
    return counts.select(PICKUP_DATE, "audit_rows", "clean_rows")


def _build_chain_tables(spark: SparkSession, data_dir: str) -> chain.ChainTables:
    tables = chain.ChainTables.under(new_workspace(spark))
    chain.refine_silver(
        spark, table_path(data_dir, "trips_text"), tables.audit, tables.clean
    )
    return tables


def _write_valid_trips(spark: SparkSession, data_dir: str) -> str:
    path = new_table_path(spark, "clean")
    write_partitioned(
        valid_trips(audited_text_trips(spark, data_dir)), path, PICKUP_DATE
    )
    return path


def _read_metrics(spark: SparkSession, path: str) -> DataFrame:
    metrics = read_layer(spark, path).selectExpr(
        PICKUP_DATE, f"* EXCEPT ({PICKUP_DATE})"
    )
    return sort_by_date(metrics, PICKUP_DATE)
