"""Fixed-size sketches for distinct counts, frequent values and percentiles."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, inline, lit, posexplode

from tripstrata.functions.sql import (
    array_literal,
    all_finite,
    literal,
    named_exprs,
    quoted,
)
from tripstrata.session import create_local_df

# 2**14 registers take at most 16 KB and give a standard error of 0.8%.
SKETCH_BITS = 14
BUCKET_BITS = 11
# Merge sketches in two stages, so that no task has to merge one from every input partition.
_MERGE_FAN_IN = 1024


def build_distinct_sketches(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` and an exact ``value_count`` per key and column."""

    def summary_sql(name: str) -> str:
        # Values are hashed first because the sketch would ignore an empty string.
        hashed = f"nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL)"
        return (
            f"struct({literal(name)} AS column_name, count({quoted(name)}) AS value_count,"
            f" hll_sketch_agg({hashed}, {SKETCH_BITS}) AS sketch)"
        )

    summaries = named_exprs(summaries=f"array({', '.join(map(summary_sql, columns))})")
    return (
        df.withColumn("_share", expr(f"spark_partition_id() div {_MERGE_FAN_IN}"))
        .groupBy(key, "_share")
        .agg(*summaries)
        .select(key, inline("summaries"))
        .groupBy(key, "column_name")
        .agg(
            *named_exprs(value_count="sum(value_count)", sketch="hll_union_agg(sketch)")
        )
    )


def estimate_distinct_counts(
    sketches: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts from sketches, per key and overall (under a null key).

    Each of ``columns`` gets an overall row, even if it has no sketch yet.
    """
    zeros = [(name, 0) for name in columns]
    defaults = create_local_df(
        sketches.sparkSession, zeros, "column_name string, value_count bigint"
    )
    return (
        sketches.withColumn(key, explode(array(key, lit(None))))
        .unionByName(defaults, allowMissingColumns=True)
        .groupBy(key, "column_name")
        .agg(
            *named_exprs(
                value_count="sum(value_count)",
                distinct_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return each column's strings that occur in at least a ``min_support`` fraction of the rows.

    Exact counts are in ``value_count``. Counting every value would shuffle all distinct values,
    so a first pass counts a fixed number of hash buckets per column. A frequent value must be in
    a frequent bucket, of which there are at most ``1 / min_support``. A second pass counts only
    the values in those buckets.
    """
    threshold = math.ceil(Fraction(str(min_support)) * df.count())
    unpivoted = (
        df.select(posexplode(array(*columns)).alias("place", "column_value"))
        .filter("column_value IS NOT NULL")
        .withColumn(
            "bucket",
            expr(
                f"(place << {BUCKET_BITS}) + (hash(column_value) >>> {32 - BUCKET_BITS})"
            ),
        )
    )
    frequent_buckets = (
        unpivoted.groupBy("bucket").count().filter(f"count >= {threshold}").collect()
    )
    bucket_ids = ", ".join(str(row.bucket) for row in frequent_buckets)
    return (
        unpivoted.filter(f"bucket IN ({bucket_ids})" if frequent_buckets else "false")
        .groupBy("place", "column_value")
        .count()
        .filter(f"count >= {threshold}")
        .selectExpr(
            f"{array_literal(columns)}[place] AS column_name",
            "column_value",
            "count AS value_count",
        )
    )


def estimate_percentiles(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    percentiles: Mapping[str, float],
    relative_error: float = 0.001,
) -> DataFrame:
    """Return the exact count and approximate percentiles of finite values per key and ``measure``.

    Each estimate is an observed value with a rank error of at most ``relative_error * count``.
    """
    quantiles = array_literal(percentiles.values())
    accuracy = math.ceil(1 / relative_error)

    def summary_sql(name: str) -> str:
        finite_value = f"if({all_finite(quoted(name))}, double({quoted(name)}), NULL)"
        return (
            f"struct({literal(name)} AS measure, count({finite_value}) AS value_count,"
            f" percentile_approx({finite_value}, {quantiles}, {accuracy}) AS estimates)"
        )

    estimates = named_exprs(
        **{name: f"estimates[{i}]" for i, name in enumerate(percentiles)}
    )
    return (
        df.groupBy(key)
        .agg(*named_exprs(summaries=f"array({', '.join(map(summary_sql, measures))})"))
        .select(key, inline("summaries"))
        .filter("value_count > 0")
        .select(key, "measure", "value_count", *estimates)
    )
