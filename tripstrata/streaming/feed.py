"""Streaming jobs that update the silver and gold layers from the live trip feed.

Messages arrive at least once, in any order, and are deduplicated by ``message_id``. Late messages
are never dropped: there is no watermark, since one bad timestamp could advance it by years.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_trunc, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tripstrata.functions.sql import named_exprs
from tripstrata.jobs.refresh import CLEAN, QUARANTINE
from tripstrata.schema import FEED_SCHEMA
from tripstrata.sources.layers import read_layer
from tripstrata.sources.storage import join
from tripstrata.streaming.runner import (
    deduplicate_and_route,
    deduplicate_and_summarise,
    create_file_stream_reader,
)
from tripstrata.trips.screening import (
    MEASURES,
    TRIP_DATE,
    clean_trips,
    quarantined_trips,
    with_trip_date,
)
from tripstrata.trips.summaries import metric_aggregates, summarise_days

MESSAGE_ID = "message_id"
ALLOWED_LATENESS_HOURS = 6


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the Parquet message feed as a stream, without deduplicating it."""
    return create_file_stream_reader(spark, FEED_SCHEMA).parquet(feed_dir)


def stream_silver(
    spark: SparkSession,
    feed_dir: str,
    silver_dir: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Route each message exactly once to the clean table, or to quarantine with failure reasons.

    Each micro-batch writes its own partition in both tables and overwrites it on retry.
    """
    routes = {
        join(silver_dir, CLEAN): clean_trips,
        join(silver_dir, QUARANTINE): quarantined_trips,
    }
    return deduplicate_and_route(
        read_feed(spark, feed_dir), MESSAGE_ID, routes, checkpoint, interval
    )


def stream_summary(
    spark: SparkSession,
    feed_dir: str,
    summary_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the daily summary, overwriting the date partitions each micro-batch affects."""
    clean_df = with_trip_date(clean_trips(read_feed(spark, feed_dir)))
    input_df = clean_df.select(MESSAGE_ID, TRIP_DATE, "pickup_ts", *MEASURES)
    return deduplicate_and_summarise(
        input_df,
        MESSAGE_ID,
        TRIP_DATE,
        summarise_days,
        summary_path,
        checkpoint,
        interval,
    )


def stream_closed_hours(
    spark: SparkSession,
    feed_dir: str,
    hours_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain metrics per pickup hour for trips received before that hour's lateness cutoff."""
    on_time_df = _with_lateness(read_feed(spark, feed_dir)).filter("NOT is_late")
    input_df = on_time_df.select(MESSAGE_ID, TRIP_DATE, "hour_start", "total_amount")
    return deduplicate_and_summarise(
        input_df,
        MESSAGE_ID,
        TRIP_DATE,
        _aggregate_by_hour,
        hours_path,
        checkpoint,
        interval,
    )


def stream_late_trips(
    spark: SparkSession,
    feed_dir: str,
    late_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write the clean trips that missed their pickup hour's lateness cutoff to ``late_path``."""
    late_df = _with_lateness(read_feed(spark, feed_dir)).filter("is_late")
    routes = {late_path: lambda trips: trips.drop("is_late")}
    return deduplicate_and_route(late_df, MESSAGE_ID, routes, checkpoint, interval)


def hourly_close_report(
    spark: SparkSession, hours_path: str, late_path: str
) -> DataFrame:
    """Return on-time and late trip counts and revenue for each pickup hour."""
    on_time_df = read_layer(spark, hours_path).withColumn("is_late", lit(False))
    late_df = _aggregate_by_hour(read_layer(spark, late_path)).withColumn(
        "is_late", lit(True)
    )
    return (
        on_time_df.unionByName(late_df)
        .groupBy("hour_start")
        .agg(
            *named_exprs(
                on_time_trips="sum(if(is_late, 0, trip_count))",
                on_time_revenue="sum(if(is_late, 0, total_revenue))",
                late_trips="sum(if(is_late, trip_count, 0))",
                late_revenue="sum(if(is_late, total_revenue, 0))",
            )
        )
    )


def _with_lateness(messages: DataFrame) -> DataFrame:
    """Flag late clean trips using only their own timestamps, independently of batching."""
    cutoff_expr = f"timestampadd(HOUR, {1 + ALLOWED_LATENESS_HOURS}, hour_start)"
    return (
        with_trip_date(clean_trips(messages))
        .withColumn("hour_start", date_trunc("hour", "pickup_ts"))
        .withColumn("is_late", expr(f"received_at >= {cutoff_expr}"))
    )


def _aggregate_by_hour(trips: DataFrame) -> DataFrame:
    return trips.groupBy(TRIP_DATE, "hour_start").agg(
        *metric_aggregates("trip_count", "total_revenue")
    )
