"""Exact order statistics without shuffling a whole group into one task.

These operate on value counts: rows of group keys, a ``value`` and its frequency in ``copies``.
A rank is a 1-based SQL expression over ``total``, the size of the group.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from tripstrata.functions.sql import array_literal, named_exprs, quoted
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.sources.scratch import truncate_lineage

MIDDLE_RANKS = {"lower_middle": "(total + 1) div 2", "upper_middle": "total div 2 + 1"}
MEDIAN = "(lower_middle + upper_middle) / 2"


def quantile_rank_sql(quantile: float) -> str:
    """Return SQL for the rank of ``quantile`` in a group, rounded up using integer arithmetic."""
    numerator, denominator = Fraction(str(quantile)).as_integer_ratio()
    return f"greatest((total * {numerator} + {denominator - 1}) div {denominator}, 1)"


def count_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value per group, with map-side partial aggregation."""
    return df.groupBy(*keys, "value").agg(count("*").alias("copies"))


def count_column_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], name_col: str
) -> DataFrame:
    """Count the values of several numeric columns in one scan, with their names in ``name_col``."""
    casts = ", ".join(f"double({quoted(column)})" for column in columns)
    # Grouping by column index is much faster than grouping by column name.
    unpivoted = df.selectExpr(
        *map(quoted, keys), f"posexplode(array({casts})) AS (_place, value)"
    )
    return (
        count_values(unpivoted, [*keys, "_place"])
        .withColumn(name_col, expr(f"{array_literal(columns)}[_place]"))
        .drop("_place")
    )


def slice_by_range(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition value counts evenly, in ascending order, with the partition id in ``slice``.

    Spark samples to pick the boundaries, so the result is materialized to keep them stable.
    """
    partitioned = counts.repartitionByRange(*keys, "value")
    return truncate_lineage(partitioned.withColumn("slice", spark_partition_id()))


def values_at_ranks(
    sliced: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's ``total`` and the value at each named rank.

    ``sliced`` is the output of ``slice_by_range``. Slice sizes determine which slices contain a
    requested rank, and only those are sorted. Keys must not be null.
    """
    group_window = Window.partitionBy(*keys)
    contains_rank = " OR ".join(
        f"{rank} - before BETWEEN 1 AND size" for rank in ranks.values()
    )
    target_slices = (
        sliced.groupBy(*keys, "slice")
        .agg(F.sum("copies").alias("size"))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("slice")) - col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
        .filter(contains_rank)
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy("value")
    ranked = sliced.join(
        broadcast_if_small(target_slices), [*keys, "slice"]
    ).withColumn("last_rank", col("before") + F.sum("copies").over(slice_window))
    return _select_ranked_values(ranked, keys, ranks)


def low_cardinality_values_at_ranks(
    counts: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Compute ``values_at_ranks`` in one shuffle, for values known to have bounded cardinality."""
    window = Window.partitionBy(*keys)
    count_sum = F.sum("copies")
    ranked = counts.withColumns(
        {
            "last_rank": count_sum.over(window.orderBy("value")),
            "total": count_sum.over(window),
        }
    )
    return _select_ranked_values(ranked, keys, ranks)


def _select_ranked_values(
    ranked: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    aggs = {
        name: f"min(if(last_rank >= {rank}, value, NULL))"
        for name, rank in ranks.items()
    }
    return ranked.groupBy(*keys).agg(*named_exprs(total="max(total)", **aggs))
