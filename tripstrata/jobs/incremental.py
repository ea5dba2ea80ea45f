"""Incrementally load validated trips and their daily summary into date-partitioned tables.

Trips retain their source ``message_id`` (null for historical trips). A redelivered message is
identical to the original and has the same date, so deduplication only checks the affected dates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tripstrata.jobs.refresh import CLEAN, DAILY_SUMMARY, QUARANTINE
from tripstrata.operators.columns import cast_columns, with_date
from tripstrata.schema import TRIP_COLUMNS, TRIP_TYPES
from tripstrata.session import run_together
from tripstrata.sources.layers import (
    append_partitioned,
    count_rows_by_date,
    distinct_dates,
    overwrite_dates,
    read_dates,
    read_layer,
    repartition_by_date,
    write_compact,
    write_partitioned,
)
from tripstrata.sources.storage import join
from tripstrata.sources.updates import ROWS_PER_FILE, compact, recover_pending_commit
from tripstrata.trips.screening import (
    TRIP_DATE,
    clean_trips,
    split_trips,
    with_trip_date,
    with_trip_times,
)
from tripstrata.trips.summaries import summarise_days


def load_history(
    spark: SparkSession, bronze_dir: str, silver_dir: str, gold_dir: str
) -> None:
    """Overwrite the date-partitioned clean, quarantine and daily summary tables from history."""
    history = read_layer(spark, bronze_dir).withColumn(
        "message_id", lit(None).cast("bigint")
    )
    clean, quarantine = map(with_trip_date, split_trips(_to_message_schema(history)))
    run_together(
        spark,
        partial(write_partitioned, clean, join(silver_dir, CLEAN), TRIP_DATE),
        partial(write_partitioned, quarantine, join(silver_dir, QUARANTINE), TRIP_DATE),
        partial(
            write_compact, _summarise(clean), join(gold_dir, DAILY_SUMMARY), TRIP_DATE
        ),
    )


def add_feed(
    spark: SparkSession, feed_path: str, silver_dir: str, gold_dir: str
) -> None:
    """Append new and late-arriving trips, and refresh the daily summary for the affected dates.

    Only messages that are not already stored are appended, and only summaries with a missing or
    stale trip count are written. The load is therefore idempotent, and an interrupted load can be
    completed by rerunning it.
    """
    messages = _to_message_schema(read_layer(spark, feed_path))
    affected_dates = distinct_dates(
        with_trip_date(with_trip_times(messages)), TRIP_DATE
    )
    clean, quarantine = map(with_trip_date, split_trips(messages))
    clean_path = join(silver_dir, CLEAN)
    summary_path = join(gold_dir, DAILY_SUMMARY)
    run_together(
        spark,
        partial(_append_new_rows, clean, clean_path, affected_dates),
        partial(
            _append_new_rows, quarantine, join(silver_dir, QUARANTINE), affected_dates
        ),
    )

    new_summary = _summarise(
        read_dates(spark, clean_path, TRIP_DATE, affected_dates, clean.schema)
    )
    stored_summary = read_dates(
        spark, summary_path, TRIP_DATE, affected_dates, new_summary.schema
    )
    summary_updates = new_summary.join(
        stored_summary, [TRIP_DATE, "trip_count"], "left_anti"
    )
    overwrite_dates(
        summary_updates.select(new_summary.columns), summary_path, TRIP_DATE
    )


def backfill_daily_loads(spark: SparkSession, feed_path: str, clean_path: str) -> None:
    """Backfill a feed's clean trips, partitioned by date, with separate files per received date.

    A single run reproduces the file layout of daily incremental loads. Tasks are allocated to
    each received date in proportion to its message count.
    """
    feed = with_date(read_layer(spark, feed_path), "received_at", "received_date")
    trips = with_trip_date(clean_trips(feed.distinct()))
    counts = count_rows_by_date(feed, "received_date")
    loads = repartition_by_date(
        trips, "received_date", counts, ROWS_PER_FILE, F.hash("message_id")
    )
    write_partitioned(
        loads.drop("received_date"), clean_path, TRIP_DATE, clustered=True
    )


def compact_table(
    spark: SparkSession,
    path: str,
    by: str = TRIP_DATE,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the small files that daily loads leave in each partition, without changing any row.

    Returns the data file count per date partition before and after compaction.
    """
    return compact(spark, path, by, rows_per_file)


def _to_message_schema(trips: DataFrame) -> DataFrame:
    """Cast and select the message columns so that all files in a table share the same schema."""
    return cast_columns(trips, TRIP_TYPES).select(*TRIP_COLUMNS, "message_id")


def _summarise(clean: DataFrame) -> DataFrame:
    return summarise_days(clean, expr("count(message_id) > 0 AS refreshed"))


def _append_new_rows(rows: DataFrame, path: str, dates: list[str | None]) -> None:
    spark = rows.sparkSession
    recover_pending_commit(spark, path)
    existing_rows = read_dates(spark, path, TRIP_DATE, dates, rows.schema)
    new_rows = rows.dropDuplicates(["message_id"]).join(
        existing_rows, "message_id", "left_anti"
    )
    append_partitioned(new_rows.select(rows.columns), path, TRIP_DATE)
