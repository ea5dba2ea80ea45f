"""Queries that run the strict refresh or build its tables from drop folders and typed trips."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.jobs import refresh
from tripstrata.operators import rules
from tripstrata.operators.reports import sort_by_date
from tripstrata.plans.inputs import (
    INBOX,
    clean_typed_trips,
    new_table_path,
    restore_drop_folder,
    materialize_table,
)
from tripstrata.sources.dataset import in_utc, read_table
from tripstrata.sources.layers import read_layer
from tripstrata.sources.scratch import new_workspace
from tripstrata.sources.storage import join
from tripstrata.trips.screening import TRIP_DATE, quarantined_trips, split_trips
from tripstrata.trips.summaries import (
    sort_by_revenue,
    daily_summary,
    vendor_payment_summary,
)


@in_utc
def strict_bronze_load(
    spark: SparkSession, data_dir: str, folder: str = INBOX
) -> DataFrame:
    """Load a drop folder's CSV files into a typed bronze table, failing on malformed input."""
    bronze_dir = new_table_path(spark, "bronze")
    refresh.load_strict_bronze(
        spark, restore_drop_folder(spark, data_dir, folder), bronze_dir
    )
    return read_layer(spark, bronze_dir)


@in_utc
def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean, quarantine and reason count tables, and return the quarantine table."""
    silver_dir = new_table_path(spark, "silver")
    clean, quarantine = split_trips(read_table(spark, data_dir, "trips_typed"))
    refresh.publish_silver(clean, quarantine, silver_dir)
    return read_layer(spark, join(silver_dir, refresh.QUARANTINE), quarantine.schema)


@in_utc
def silver_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean typed trips with their timestamps and duration for downstream analysis."""
    return materialize_table(clean_typed_trips(spark, data_dir), refresh.CLEAN)


@in_utc
def invalid_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quarantined trip counts per failure reason and return them in descending order."""
    quarantine = quarantined_trips(read_table(spark, data_dir, "trips_typed"))
    counts = materialize_table(
        rules.invalid_reason_counts(quarantine), refresh.REASON_COUNTS
    )
    return rules.sort_by_frequency(counts)


@in_utc
def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean trip count, mean distance, mean duration and revenue per day."""
    summary = daily_summary(clean_typed_trips(spark, data_dir))
    return sort_by_date(materialize_table(summary, refresh.DAILY_SUMMARY), TRIP_DATE)


@in_utc
def gold_vendor_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean trip metrics per vendor and payment type, and return them sorted by revenue."""
    summary = vendor_payment_summary(clean_typed_trips(spark, data_dir))
    return sort_by_revenue(materialize_table(summary, refresh.VENDOR_PAYMENT_SUMMARY))


@in_utc
def full_refresh(spark: SparkSession, data_dir: str, folder: str = INBOX) -> DataFrame:
    """Build all six tables from a drop folder in one run and return the daily summary."""
    roots = refresh.Roots.under(new_workspace(spark))
    refresh.full_refresh(spark, restore_drop_folder(spark, data_dir, folder), *roots)
    return sort_by_date(
        read_layer(spark, join(roots.gold, refresh.DAILY_SUMMARY)), TRIP_DATE
    )


@in_utc
def full_refresh_restart(
    spark: SparkSession, data_dir: str, folder: str = INBOX, stop_after: str = "silver"
) -> DataFrame:
    """Stop a refresh after a layer, rerun it on the same paths, and count each table's rows."""
    roots = refresh.Roots.under(new_workspace(spark))
    drop_folder = restore_drop_folder(spark, data_dir, folder)
    refresh.full_refresh(spark, drop_folder, *roots, last_layer=stop_after)
    refresh.full_refresh(spark, drop_folder, *roots)
    return refresh.count_tables(spark, *roots)
