"""Read and write a layer's Parquet tables, in full or by date partition."""

import logging
import math
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import StructType

from tripstrata.session import session_defaults, create_local_df
from tripstrata.sources.storage import Storage, join

# The partition value that Spark uses for rows with a null date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark's default, INT96, is deprecated in Parquet, slower to write and has no statistics.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# File-open overhead dominates for small date partitions, so keep them spread across tasks.
_DATE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# Shuffles slow down beyond roughly this many tasks, so increase task and file sizes instead.
_MAX_TASKS = 100_000

Day = date | str | None

log = logging.getLogger(__name__)


def read_layer(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read a Parquet table, using partition discovery to recover its date column, if any."""
    return _read_parquet(spark, [path], schema, **options)


def read_dates(
    spark: SparkSession,
    path: str,
    by: str,
    dates: Iterable[Day],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the given date partitions without scanning or listing any others.

    Missing partitions are skipped. If a schema is given, a missing table is treated as empty.
    """
    partition_paths = existing_partition_paths(spark, path, by, dates)
    if not partition_paths and schema is None:
        return read_layer(spark, path).limit(0)
    if not partition_paths:
        return create_empty_df(spark, schema)
    return _read_parquet(spark, partition_paths, schema, basePath=path)


def read_date_range(
    spark: SparkSession, path: str, by: str, first: str, last: str
) -> DataFrame:
    """Read the date partitions from ``first`` to ``last`` inclusive, given as ``yyyy-MM-dd``."""
    start = date.fromisoformat(first)
    end = date.fromisoformat(last)
    dates = (start + timedelta(days=offset) for offset in range((end - start).days + 1))
    return read_dates(spark, path, by, dates)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return create_local_df(spark, [], schema)


def create_if_missing(
    spark: SparkSession, path: str, schema: StructType | str, by: str
) -> None:
    """Create an empty but readable table partitioned by ``by``, unless the path already exists."""
    if not Storage(spark, path).exists(path):
        write_layer(
            create_empty_df(spark, schema).drop(by),
            join(path, date_partition_name(by, None)),
        )


def write_layer(df: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned table."""
    _write(df, path, "overwrite")


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance after a selective filter to avoid writing one small file per task."""
    return df.hint("rebalance")


def write_partitioned(
    df: DataFrame, path: str, by: str, *, clustered: bool = False
) -> None:
    """Overwrite an entire date-partitioned table, dropping partitions that are absent from ``df``.

    The adaptive shuffle coalesces small partitions and splits skewed ones. Pass ``clustered`` to
    skip the shuffle for rows that were just read from a table with the same layout.
    """
    _replace_table(df if clustered else df.hint("rebalance", by), path, by)


def write_compact(df: DataFrame, path: str, by: str) -> None:
    """Overwrite a table of daily aggregates with exactly one file per date partition."""
    _replace_table(df.repartition(by), path, by)


def append_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Append rows to a date-partitioned table without modifying existing files."""
    _write(df.hint("rebalance", by), path, "append", by)


def overwrite_dates(
    df: DataFrame, path: str, by: str, *, clustered: bool = False
) -> None:
    """Overwrite only the date partitions present in ``df`` (dynamic partition overwrite).

    Use this for rows that can be recomputed from another source. Rows read from the target table
    require the journal in ``tripstrata.sources.updates``.
    """
    _write(
        df if clustered else df.hint("rebalance", by),
        path,
        "overwrite",
        by,
        scope="dynamic",
    )


def check_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise ``ValueError`` if ``path`` contains any of the DataFrame's input files."""
    storage = Storage(df.sparkSession, path)
    if storage.exists(path) and storage.holds_input_of(path, df):
        raise ValueError(f"Replacing {path} would destroy the job's own input")


def count_rows_by_date(df: DataFrame, by: str) -> dict[str | None, int]:
    """Collect row counts keyed by partition date string. The result is small: one entry per day."""
    return dict(
        df.groupBy(by).count().select(col(by).cast("string"), "count").collect()
    )


def distinct_dates(df: DataFrame, by: str) -> list[str | None]:
    """Return the distinct dates, formatted as in ``count_rows_by_date``."""
    return list(count_rows_by_date(df, by))


def repartition_by_date(
    df: DataFrame,
    by: str,
    sizes: Mapping[str | None, int],
    rows_per_task: int,
    spread: Column,
) -> DataFrame:
    """Repartition so that each date gets dedicated tasks in proportion to its row count.

    ``spread`` is a hash used as a salt to distribute a date's rows across its tasks. It must be
    deterministic across task retries.
    """
    rows_per_task = max(rows_per_task, sum(sizes.values()) // _MAX_TASKS)
    task_counts = [math.ceil(row_count / rows_per_task) for row_count in sizes.values()]
    task_ranges_df = create_local_df(
        df.sparkSession,
        zip(sizes, task_counts, accumulate(task_counts)),
        "_day string, _tasks int, _next_task int",
    )
    return (
        df.withColumn("_spread", spread)
        .join(broadcast(task_ranges_df), col(by).eqNullSafe(col("_day").cast("date")))
        .repartitionById(
            max(sum(task_counts), 1),
            expr("_next_task - 1 - int(pmod(_spread, _tasks))"),
        )
        .select(df.columns)
    )


def date_partition_name(by: str, day: Day) -> str:
    """The name of the folder that holds one date."""
    return f"{by}={NULL_PARTITION if day is None else day}"


def existing_partition_paths(
    spark: SparkSession, path: str, by: str, dates: Iterable[Day]
) -> list[str]:
    """Return the sorted paths of the requested date partitions that exist in the table."""
    requested_paths = {join(path, date_partition_name(by, day)) for day in dates}
    return sorted(filter(Storage(spark, path).exists, requested_paths))


def _read_parquet(
    spark: SparkSession,
    paths: list[str],
    schema: StructType | str | None,
    **options: str,
) -> DataFrame:
    reader = (spark.read if schema is None else spark.read.schema(schema)).options(
        **options
    )
    # Limit partition discovery to one wave of tasks instead of Spark's one task per directory.
    with session_defaults(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        return _with_date_type(reader.parquet(*paths))


def _write(
    df: DataFrame, path: str, mode: str, by: str | None = None, scope: str = "static"
) -> None:
    if (mode, scope) == ("overwrite", "static"):
        check_not_overwriting_input(df, path)
    with session_defaults(
        df.sparkSession, WRITE_SETTINGS | (_DATE_SHUFFLE_SETTINGS if by else {})
    ):
        df.write.option("partitionOverwriteMode", scope).parquet(
            path, mode=mode, partitionBy=by
        )
    log.info("Wrote %s", path)


def _replace_table(df: DataFrame, path: str, by: str) -> None:
    _write(df, path, "overwrite", by)
    if not Storage(df.sparkSession, path).has_partitions(path):
        # An empty partitioned write produces no files, so write one to preserve the schema.
        write_layer(df.limit(0).select(*df.drop(by).columns, by), path)


def _with_date_type(df: DataFrame) -> DataFrame:
    """Cast void columns to date, as Spark cannot infer the type from only a null partition."""
    date_casts = {
        name: col(name).cast("date") for name, dtype in df.dtypes if dtype == "void"
    }
    return df.withColumns(date_casts) if date_casts else df
