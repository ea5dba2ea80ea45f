"""Streaming ingestion of CSV files into the bronze layer."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripstrata.schema import TEXT_SCHEMA
from tripstrata.sources.csv_files import (
    LINE_OPTIONS,
    LINE_SCHEMA,
    split_records,
    with_source_file,
)
from tripstrata.streaming.runner import start_append_stream, create_file_stream_reader


def stream_bronze(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    checkpoint: str,
    interval: str | None = None,
    names: str = "*",
) -> StreamingQuery:
    """Append each CSV file in the landing directory to the string-typed bronze table exactly once.

    Files must appear atomically. If they are uploaded under a temporary name, set ``names`` to a
    glob that matches only the final names, such as ``*.csv``.
    """
    reader = create_file_stream_reader(spark, LINE_SCHEMA).options(
        **LINE_OPTIONS, pathGlobFilter=names
    )
    records = split_records(reader.csv(landing), TEXT_SCHEMA)
    return start_append_stream(
        with_source_file(records), bronze_path, checkpoint, interval
    )
