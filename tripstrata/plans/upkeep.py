"""Table maintenance queries: quality gates, repairs, incremental updates and compaction."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.jobs import controls, incremental, merge, refresh
from tripstrata.plans.inputs import new_table_path, materialize_table
from tripstrata.sources.dataset import in_utc, read_table, table_path
from tripstrata.sources.layers import read_layer
from tripstrata.sources.scratch import new_workspace
from tripstrata.sources.storage import join
from tripstrata.trips.corrections import restatement, version_history
from tripstrata.trips.screening import PARSED_TIMES, TRIP_DATE, split_trips
from tripstrata.trips.summaries import DAILY_SUMMARY_METRICS, metric_aggregates


@in_utc
def daily_quality_gate(
    spark: SparkSession, data_dir: str, max_share: float = 0.1
) -> DataFrame:
    """Publish the daily summary only for dates with a quarantine rate within ``max_share``."""
    bronze_dir = table_path(data_dir, "trips_typed")
    gold_dir = new_table_path(spark, "gold")
    return controls.publish_gated_summary(spark, bronze_dir, gold_dir, max_share)


@in_utc
def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then reconcile daily trip counts and revenue across the layers."""
    bronze_dir = table_path(data_dir, "trips_typed")
    _, silver_dir, gold_dir = refresh.Roots.under(new_workspace(spark))
    refresh.refresh_silver(spark, bronze_dir, silver_dir)
    refresh.refresh_gold(spark, silver_dir, gold_dir)
    return controls.reconcile(spark, bronze_dir, silver_dir, gold_dir)


@in_utc
def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then reprocess repairable quarantined trips into the clean table."""
    silver_dir = new_table_path(spark, "silver")
    refresh.publish_silver(
        *split_trips(read_table(spark, data_dir, "trips_typed")), silver_dir
    )
    return controls.replay_quarantine(spark, silver_dir).drop(*PARSED_TIMES)


@in_utc
def incremental_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history by date, add new and late-arriving feed trips, and return the daily summary."""
    _, silver_dir, gold_dir = refresh.Roots.under(new_workspace(spark))
    history_path, feed_path = (
        table_path(data_dir, name) for name in ("trips_typed", "trip_feed")
    )
    incremental.load_history(spark, history_path, silver_dir, gold_dir)
    incremental.add_feed(spark, feed_path, silver_dir, gold_dir)
    summary = read_layer(spark, join(gold_dir, refresh.DAILY_SUMMARY))
    return summary.select(TRIP_DATE, *DAILY_SUMMARY_METRICS, "refreshed")


@in_utc
def corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed trips, then merge in corrections that update, insert or void trips."""
    root = new_workspace(spark)
    merge.load_trip_table(spark, table_path(data_dir, "trips_typed"), root)
    merge.merge_corrections(spark, table_path(data_dir, "trip_corrections"), root)
    return read_layer(spark, join(root, merge.TRIPS)).drop("load_date", TRIP_DATE)


@in_utc
def corrections_nightly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections in nightly batches, handling duplicate and out-of-order deliveries."""
    root = new_workspace(spark)
    merge.load_trip_table(spark, table_path(data_dir, "trips_typed"), root)
    paths = (
        table_path(data_dir, name)
        for name in ("trip_corrections", "correction_deliveries")
    )
    merge.merge_backlog(spark, *paths, root)
    return read_layer(spark, join(root, merge.TRIPS)).drop(TRIP_DATE)


@in_utc
def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each trip with its validity period (SCD Type 2)."""
    trips, corrections = (
        read_table(spark, data_dir, name)
        for name in ("trips_typed", "trip_corrections")
    )
    return materialize_table(version_history(trips, corrections), "trip_history")


@in_utc
def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how corrections change the published daily trip counts and revenue."""
    trips = read_table(spark, data_dir, "trips_typed")
    return restatement(trips, read_table(spark, data_dir, "trip_corrections"))


@in_utc
def compact_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in daily batches, compact the small files, and return statistics per date."""
    path = new_table_path(spark, refresh.CLEAN)
    incremental.backfill_daily_loads(spark, table_path(data_dir, "trip_feed"), path)
    file_stats = incremental.compact_table(spark, path)
    daily_totals = (
        read_layer(spark, path)
        .groupBy(TRIP_DATE)
        .agg(*metric_aggregates("trip_count", "total_revenue"))
    )
    return daily_totals.join(file_stats, TRIP_DATE)
