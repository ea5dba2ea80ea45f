"""Shared file source and restartable, exactly-once sinks for streaming jobs.

With a trigger ``interval`` such as ``"1 minute"``, a job runs until stopped. Without one, it
processes the available data and stops, and can resume later from the same checkpoint directory.

A row may be redelivered after any delay, so a watermark cannot safely evict its ID from a state
store. However, duplicates are identical and so share a date. Each key's first delivery is stored in
a date-partitioned *ledger* table in the checkpoint directory, and each micro-batch reads only the
partitions for its own dates.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tripstrata.session import run_together, session_defaults
from tripstrata.sources.layers import (
    WRITE_SETTINGS,
    append_partitioned,
    create_if_missing,
    distinct_dates,
    overwrite_dates,
    read_dates,
    write_layer,
)
from tripstrata.sources.storage import join

# Cap the micro-batch size so that a failure while clearing a backlog needs little reprocessing.
MAX_BATCH_BYTES = 64 * 1024**3
# By default Spark silently skips a new file modified more than a week before the latest file.
MAX_FILE_AGE = "36500d"

LEDGER = "ledger"
BATCH = "batch"

_RECEIVED_DATE = "received_date"

Transform = Callable[[DataFrame], DataFrame]


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader with recursive file lookup. Files must appear atomically."""
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=MAX_BATCH_BYTES,
        maxFileAge=MAX_FILE_AGE,
    )


def start_append_stream(
    rows: DataFrame, path: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a table exactly once, using Spark's built-in file sink."""
    writer = rows.writeStream.format("parquet").option("path", path)
    return _start_query(rows.sparkSession, writer, checkpoint, interval)


def deduplicate_and_route(
    rows: DataFrame,
    key: str,
    routes: Mapping[str, Transform],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Deduplicate a stream by ``key`` and append each transform's output to its table path.

    Rows must have a ``received_at`` timestamp. Each micro-batch writes its own partition in every
    table and overwrites it on retry.
    """
    for path, transform in routes.items():
        create_if_missing(rows.sparkSession, path, transform(rows).schema, BATCH)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys_df = batch_df.select(key, to_date("received_at").alias(_RECEIVED_DATE))
        ledger = _update_ledger(keys_df, batch_id, key, _RECEIVED_DATE, checkpoint)
        new_keys_df = ledger.filter(col(BATCH) == batch_id)
        new_df = (
            batch_df.dropDuplicates([key]).join(new_keys_df, key, "left_semi").persist()
        )
        writes = (
            partial(write_layer, transform(new_df), join(path, f"{BATCH}={batch_id}"))
            for path, transform in routes.items()
        )
        try:
            run_together(batch_df.sparkSession, *writes)
        finally:
            new_df.unpersist()

    return _start_query(
        rows.sparkSession,
        rows.writeStream.foreachBatch(route_batch),
        checkpoint,
        interval,
    )


def deduplicate_and_summarise(
    rows: DataFrame,
    key: str,
    by: str,
    summarise: Transform,
    path: str,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Maintain a summary table over a stream deduplicated by ``key``.

    The input and the summary must both have the date column ``by``. Each micro-batch recomputes its
    dates from the ledger, so retries are idempotent. Pass only the columns that the summary needs.
    """
    create_if_missing(rows.sparkSession, path, summarise(rows).schema, by)

    def refresh_summary(batch_df: DataFrame, batch_id: int) -> None:
        ledger = _update_ledger(batch_df, batch_id, key, by, checkpoint)
        overwrite_dates(summarise(ledger.select(batch_df.columns)), path, by)

    return _start_query(
        rows.sparkSession,
        rows.writeStream.foreachBatch(refresh_summary),
        checkpoint,
        interval,
    )


def _update_ledger(
    batch_df: DataFrame, batch_id: int, key: str, by: str, checkpoint: str
) -> DataFrame:
    """Append rows with unseen keys to the ledger and return its rows for the batch's dates."""
    path = join(checkpoint, LEDGER)
    tagged_df = batch_df.withColumn(BATCH, lit(batch_id).cast("bigint"))
    dates = distinct_dates(batch_df, by)
    read_ledger = partial(
        read_dates, batch_df.sparkSession, path, by, dates, tagged_df.schema
    )
    append_partitioned(
        tagged_df.dropDuplicates([key]).join(read_ledger(), key, "left_anti"), path, by
    )
    return read_ledger()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_defaults(spark, WRITE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
