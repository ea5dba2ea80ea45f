"""Maintain the latest state of each corrected trip, handling duplicate and out-of-order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tripstrata.operators.columns import with_date
from tripstrata.schema import CORRECTION_SCHEMA
from tripstrata.streaming.runner import (
    deduplicate_and_route,
    deduplicate_and_summarise,
    create_file_stream_reader,
)
from tripstrata.trips.corrections import HAS_KEY, latest_corrections
from tripstrata.trips.screening import TRIP_DATE


def stream_correction_state(
    spark: SparkSession,
    corrections_dir: str,
    state_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the latest correction and the count of distinct corrections for each trip key.

    If the latest is a void, it is kept as a tombstone so older, late-arriving corrections cannot
    restore the trip.
    """
    corrections = create_file_stream_reader(spark, CORRECTION_SCHEMA).parquet(
        corrections_dir
    )
    dated_df = with_date(corrections.filter(HAS_KEY), "tpep_pickup_datetime", TRIP_DATE)
    return deduplicate_and_summarise(
        dated_df,
        "correction_id",
        TRIP_DATE,
        _latest_with_version_count,
        state_path,
        checkpoint,
        interval,
    )


def stream_rejected_corrections(
    spark: SparkSession,
    corrections_dir: str,
    rejected_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate corrections with a null in their trip key and write them to ``rejected_path``."""
    corrections = create_file_stream_reader(spark, CORRECTION_SCHEMA).parquet(
        corrections_dir
    )
    rejected_df = corrections.filter(f"NOT ({HAS_KEY})")
    routes = {rejected_path: lambda df: df}
    return deduplicate_and_route(
        rejected_df, "correction_id", routes, checkpoint, interval
    )


def _latest_with_version_count(corrections: DataFrame) -> DataFrame:
    return latest_corrections(corrections, count("*").alias("version_count"))
