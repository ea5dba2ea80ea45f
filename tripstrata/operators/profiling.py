"""Exact profiling and distribution drift metrics for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, broadcast, col, expr

from tripstrata.functions.sql import all_finite, named_exprs
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.operators.quantiles import (
    MEDIAN,
    MIDDLE_RANKS,
    count_column_values,
    quantile_rank_sql,
    slice_by_range,
    values_at_ranks,
)
from tripstrata.session import create_local_df

DRIFT_BUCKETS = 10


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null and non-finite counts, and exact statistics of its finite values.

    The table is scanned once; all statistics are derived from the value counts.
    """
    keys = ["column_name"]
    counts = slice_by_range(count_column_values(df, [], columns, "column_name"), keys)
    finite_counts = counts.filter(all_finite("value"))
    invalid_counts = counts.groupBy(keys).agg(
        *named_exprs(
            null_count="sum(copies) FILTER (WHERE value IS NULL)",
            nonfinite_count=f"sum(copies) FILTER (WHERE NOT {all_finite('value')})",
        )
    )
    middle_values = values_at_ranks(finite_counts, keys, MIDDLE_RANKS)
    medians = broadcast(middle_values.selectExpr(*keys, f"{MEDIAN} AS median"))
    # The median is within one standard deviation of the mean, so centring on it keeps precision.
    first_moment = "sum((value - median) * copies) / sum(copies)"
    second_moment = "sum((value - median) * (value - median) * copies) / sum(copies)"
    stats = (
        finite_counts.join(medians, keys)
        .groupBy(keys)
        .agg(
            *named_exprs(
                zero_count="sum(copies) FILTER (WHERE value = 0)",
                negative_count="sum(copies) FILTER (WHERE value < 0)",
                distinct_count="count(*)",
                min_value="min(value)",
                max_value="max(value)",
                mean_value="sum(value * copies) / sum(copies)",
                stddev_value=f"sqrt(greatest({second_moment} - pow({first_moment}, 2), 0))",
                median_value="max(median)",
            )
        )
    )
    names = create_local_df(df.sparkSession, zip(columns), "column_name string")
    count_cols = [
        "null_count",
        "nonfinite_count",
        "zero_count",
        "negative_count",
        "distinct_count",
    ]
    return (
        names.join(invalid_counts, keys, "left")
        .join(stats, keys, "left")
        .fillna(0, count_cols)
    )


def monthly_drift(df: DataFrame, month_col: str, measures: Sequence[str]) -> DataFrame:
    """Compute each measure's population stability index (``psi``) against the previous month.

    Finite values are bucketed by the previous month's exact deciles. Each bucket count is
    smoothed by adding 0.5, so that an empty bucket does not make the index infinite.
    """
    keys = [month_col, "measure"]
    all_counts = count_column_values(
        df.dropna(subset=month_col), [month_col], measures, "measure"
    )
    counts = slice_by_range(all_counts.filter(all_finite("value")), keys)

    ranks = {
        f"edge_{i}": quantile_rank_sql(i / DRIFT_BUCKETS)
        for i in range(1, DRIFT_BUCKETS)
    }
    # Each month's bucket edges apply to both that month (the baseline) and the following month.
    edges = (
        values_at_ranks(counts, keys, ranks)
        .withColumn("is_baseline", expr("explode(array(true, false))"))
        .withColumn("scored_month", add_months(month_col, 1))
        .withColumn(month_col, add_months(month_col, expr("if(is_baseline, 0, 1)")))
    )
    bucket_sql = " + ".join(f"int({edge} < value)" for edge in ranks)

    def histogram_sql(condition: str) -> str:
        sums = (
            f"sum(if({condition} AND bucket = {i}, copies, 0))"
            for i in range(DRIFT_BUCKETS)
        )
        return f"array({', '.join(sums)})"

    actual = f"((n + 0.5D) / (value_count + {DRIFT_BUCKETS / 2}D))"
    expected = f"((b + 0.5D) / (previous_count + {DRIFT_BUCKETS / 2}D))"
    terms = f"zip_with(sizes, previous_sizes, (n, b) -> ({actual} - {expected}) * ln({actual} / {expected}))"
    return (
        counts.join(broadcast_if_small(edges), keys)
        .withColumn("bucket", expr(bucket_sql))
        .groupBy(col("scored_month").alias(month_col), "measure")
        .agg(
            *named_exprs(
                value_count="sum(if(is_baseline, 0, copies))",
                previous_count="sum(if(is_baseline, copies, 0))",
                sizes=histogram_sql("NOT is_baseline"),
                previous_sizes=histogram_sql("is_baseline"),
            )
        )
        .filter("value_count > 0")
        .withColumn(
            "psi", expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
        )
        .drop("sizes", "previous_sizes")
    )
