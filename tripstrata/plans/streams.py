"""Queries that replay a dataset's exports, feed and corrections through the streaming jobs.

Each replay stops its jobs and restarts them from their checkpoints between input batches, then
returns the final output tables.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripstrata.jobs.refresh import CLEAN, QUARANTINE
from tripstrata.operators.rules import REASONS_COLUMN
from tripstrata.plans.inputs import with_archived_names
from tripstrata.schema import BRONZE_SCHEMA
from tripstrata.sources.dataset import in_utc, read_table
from tripstrata.sources.layers import read_layer
from tripstrata.sources.scratch import new_workspace
from tripstrata.sources.storage import join
from tripstrata.streaming import corrections, feed, landing, monitoring
from tripstrata.streaming.replay import replay_files, replay_rows
from tripstrata.trips.screening import PARSED_TIMES, TRIP_DATE
from tripstrata.trips.summaries import DAILY_SUMMARY_METRICS


@in_utc
def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each CSV export to bronze exactly once as it arrives in a landing folder."""
    root = new_workspace(spark)
    inbox, bronze_path, checkpoint = (
        join(root, n) for n in ("landing", "bronze", "checkpoint")
    )
    job = partial(landing.stream_bronze, spark, inbox, bronze_path, checkpoint)
    replay_files(read_table(spark, data_dir, "trip_lines"), inbox, job)
    return with_archived_names(read_layer(spark, bronze_path, BRONZE_SCHEMA))


@in_utc
def stream_silver_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each feed message once to the clean or quarantine table and report its destination."""
    (silver_dir,) = _replay(spark, data_dir, "trip_feed", feed.stream_silver)

    def read_sink(table: str, destination: str, reasons_expr: str) -> DataFrame:
        return read_layer(spark, join(silver_dir, table)).selectExpr(
            "message_id",
            f"'{destination}' AS destination",
            "vendorid",
            *PARSED_TIMES,
            "trip_duration_min",
            "trip_distance",
            "total_amount",
            f"{reasons_expr} AS {REASONS_COLUMN}",
        )

    return read_sink(CLEAN, "clean", "array()").union(
        read_sink(QUARANTINE, "quarantine", REASONS_COLUMN)
    )


@in_utc
def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily summary from the feed, updating past dates for late-arriving trips."""
    (path,) = _replay(spark, data_dir, "trip_feed", feed.stream_summary)
    return read_layer(spark, path).select(TRIP_DATE, *DAILY_SUMMARY_METRICS)


@in_utc
def stream_hourly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close hourly pickup windows with a six-hour watermark and report late trips separately."""
    paths = _replay(
        spark, data_dir, "trip_feed", feed.stream_closed_hours, feed.stream_late_trips
    )
    return feed.hourly_close_report(spark, *paths)


@in_utc
def stream_reason_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's failure reasons in sliding one-hour windows, with alerts on spikes."""
    (path,) = _replay(spark, data_dir, "trip_feed", monitoring.stream_reason_monitor)
    return read_layer(spark, path).drop("window_date")


@in_utc
def stream_fault_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vendor's invalid messages into incidents with a ten-minute inactivity gap."""
    (path,) = _replay(spark, data_dir, "trip_feed", monitoring.stream_fault_slots)
    return monitoring.fault_bursts(spark, path)


@in_utc
def stream_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each corrected trip's latest state from duplicate and out-of-order corrections."""
    jobs = corrections.stream_correction_state, corrections.stream_rejected_corrections
    state_path, _ = _replay(spark, data_dir, "trip_corrections", *jobs)
    return read_layer(spark, state_path).drop(TRIP_DATE)


def _replay(
    spark: SparkSession, data_dir: str, table: str, *jobs: Callable[..., StreamingQuery]
) -> list[str]:
    """Replay a table through the given streaming jobs and return each job's output path."""
    root = new_workspace(spark)
    inbox = join(root, "inbox")
    output_paths = [join(root, job.__name__) for job in jobs]
    query_factories = (
        partial(job, spark, inbox, output_path, join(root, "checkpoints", job.__name__))
        for job, output_path in zip(jobs, output_paths)
    )
    replay_rows(read_table(spark, data_dir, table), inbox, *query_factories)
    return output_paths
