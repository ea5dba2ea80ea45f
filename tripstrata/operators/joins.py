"""Select a join strategy based on measured data sizes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tripstrata.session import shuffle_partitions, create_local_df
from tripstrata.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Building a broadcast takes several times its size in memory, so cap it at this share of the heap.
HEAP_SHARE = 1 / 32

_BUCKETS_PER_PARTITION = 16
# A bucket is skewed if it exceeds both this multiple of the mean size and this row count.
_SKEW_FACTOR = 4
_SKEW_MIN_ROWS = 100


def helper_column(label: str) -> str:
    """Return a temporary column name with the library's reserved prefix."""
    return f"_tripstrata_{label}"


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize one side of a join, and add a broadcast hint if it is small enough.

    Adaptive query execution (AQE) also measures this size, but only after it has started shuffling
    the large side. Above the limit, the join is a regular shuffle join. Use ``lookup_join`` if the
    large side may have a hot key.
    """
    materialized = materialize(df)
    return (
        broadcast(materialized)
        if _can_broadcast(materialized, max_bytes)
        else materialized
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread: Column | None = None,
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if enabled and the lookup is small enough, otherwise a salted join."""
    materialized = materialize(lookup)
    is_broadcast_enabled = (
        materialized.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        != "-1"
    )
    if is_broadcast_enabled and _can_broadcast(materialized, MAX_BROADCAST_BYTES):
        return rows.join(broadcast(materialized), list(on), how)
    return salted_join(rows, materialized, on, how, spread, row_keys)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread: Column | None = None,
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to distribute them across tasks.

    A first pass over the join keys counts rows in a fixed number of hash buckets. Rows in a skewed
    bucket are distributed over several salts, and that bucket's lookup rows are replicated for each
    salt. Skew is measured by row count, so this also splits exact duplicates, which compress too
    well for AQE to detect.

    The salt is derived from the input partition ID. ``spread`` further distributes rows within a
    partition, and must be deterministic across task retries. ``row_keys`` holds the join key of
    every row; pass it for the first pass to scan instead when ``rows`` is expensive to read.
    """
    spark = rows.sparkSession
    num_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(spark)
    join_keys = [col(name).cast(dtype) for name, dtype in rows.select(*on).dtypes]
    bucket = pmod(xxhash64(*join_keys), num_buckets)
    bucket_sizes = dict(
        (rows if row_keys is None else row_keys).groupBy(bucket).count().collect()
    )
    threshold = max(
        _SKEW_FACTOR * sum(bucket_sizes.values()) // num_buckets, _SKEW_MIN_ROWS
    )
    skewed_buckets = [
        (bucket_id, math.ceil(size / threshold))
        for bucket_id, size in bucket_sizes.items()
        if size > threshold
    ]
    if not skewed_buckets:
        return rows.join(lookup, list(on), how)

    bucket_column, salt_count_column, salt_column = map(
        helper_column, ("bucket", "salts", "salt")
    )
    salts_per_bucket = broadcast(
        create_local_df(
            spark, skewed_buckets, f"{bucket_column} bigint, {salt_count_column} bigint"
        )
    )
    salt_count = coalesce(salt_count_column, lit(1))
    partition_id = spark_partition_id()
    salted_rows = (
        rows.withColumn(
            salt_column,
            partition_id if spread is None else xxhash64(spread, partition_id),
        )
        .join(salts_per_bucket, bucket == col(bucket_column), "left")
        .withColumn(salt_column, pmod(salt_column, salt_count))
        .drop(bucket_column, salt_count_column)
    )
    replicated_lookup = (
        lookup.join(salts_per_bucket, bucket == col(bucket_column), "left")
        .withColumn(salt_column, explode(sequence(lit(0), salt_count - 1)))
        .drop(bucket_column, salt_count_column)
    )
    return salted_rows.join(replicated_lookup, [*on, salt_column], how).drop(
        salt_column
    )


def _can_broadcast(df: DataFrame, max_bytes: int) -> bool:
    (estimated_bytes,) = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    heap_bytes = df.sparkSession._jvm.Runtime.getRuntime().maxMemory()
    return estimated_bytes <= min(max_bytes, HEAP_SHARE * heap_bytes)
