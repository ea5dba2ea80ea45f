"""Sigma clipping: iteratively remove outliers from each group until convergence.

Clipping can take dozens of iterations, and a scan for each would be slow. Instead, Spark aggregates
the values into ranges with a count, mean and variance, and a task iterates over one key's
aggregates. Any range that contains a clipping threshold is split, and the iterations are rerun.
Once no range contains a threshold, the result is exact; this usually takes only a few scans.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripstrata.functions.sql import all_finite, named_exprs, quoted
from tripstrata.operators.joins import lookup_join
from tripstrata.sources.scratch import Scratch, materialize
from tripstrata.sources.shipping import ship_package

_SPLITS_PER_RANGE = 256
_NEIGHBOURS = 2
_RESULT_SCHEMA = "kept bigint, removed bigint, steps int, mean double, stddev double"


def sigma_clip(
    df: DataFrame, key: str, sigma: float = 3.0, tolerance: float = 1e-9
) -> DataFrame:
    """Sigma-clip the finite values of the ``value`` column for each non-null key.

    Each iteration permanently removes values more than ``sigma`` population standard deviations
    plus ``tolerance`` from the mean. Returns the ``kept`` and ``removed`` counts, the number of
    iterations that removed values (``steps``), and the ``mean`` and ``stddev`` of the remainder.
    """
    ship_package(df.sparkSession)
    df = df.where(f"{quoted(key)} IS NOT NULL AND {all_finite('value')}").selectExpr(
        f"{quoted(key)} AS key",
        "value",
        f"{_initial_range_sql('value')} AS first_range",
    )
    ranges = _summarise_ranges(df)
    schema = (
        f"{ranges.schema.toNullable().toDDL()}, {_RESULT_SCHEMA}, is_doubtful boolean"
    )

    def clip_group(group: pd.DataFrame) -> pd.DataFrame:
        return _clip_ranges(group, sigma, tolerance)

    with Scratch() as scratch:
        while True:
            clipped = scratch.store(
                ranges.groupBy("key").applyInPandas(clip_group, schema)
            )
            ranges_to_split = clipped.where("is_doubtful")
            if ranges_to_split.isEmpty():
                results = clipped.drop(*ranges.columns[1:], "is_doubtful").distinct()
                return materialize(results.withColumnRenamed("key", key))
            resolved_ranges = clipped.where("NOT is_doubtful").select(ranges.columns)
            ranges = resolved_ranges.union(_split_ranges(df, ranges_to_split))


def _initial_range_sql(column: str) -> str:
    """Return SQL for a log-scale range ID; at about 1.6% wide, under 100,000 cover all doubles."""
    return f"bigint(signum({column}) * 64 * log1p(abs({column})))"


def _summarise_ranges(df: DataFrame, *extra_keys: str) -> DataFrame:
    aggregates = named_exprs(
        low="min(value)",
        high="max(value)",
        copies="count(*)",
        centre="avg(value)",
        variance="var_pop(value)",
    )
    return (
        df.groupBy("key", "first_range", *extra_keys).agg(*aggregates).drop(*extra_keys)
    )


def _split_ranges(df: DataFrame, ranges: DataFrame) -> DataFrame:
    # Including first_range in the join key limits each value to a few candidate ranges.
    bounds = ranges.selectExpr("key", "first_range", "low AS start", "high AS stop")
    candidates = lookup_join(df, bounds, ["key", "first_range"])
    in_range = candidates.where("value BETWEEN start AND stop")
    bucketed = in_range.withColumn(
        "part", expr(f"width_bucket(value, start, stop, {_SPLITS_PER_RANGE})")
    )
    return _summarise_ranges(bucketed, "start", "part")


def _clip_ranges(ranges: pd.DataFrame, sigma: float, tolerance: float) -> pd.DataFrame:
    """Clip whole ranges, add the result columns, and flag ranges at or near a clipping threshold."""
    ranges = ranges.sort_values("low")
    low, high, counts, range_means, variances = (
        ranges[name].to_numpy()
        for name in ("low", "high", "copies", "centre", "variance")
    )
    range_means = np.clip(range_means, low, high)
    is_inlier = np.ones(len(ranges), bool)
    spans_threshold = np.zeros(len(ranges), bool)
    iterations = 0
    while True:
        mean = np.average(range_means[is_inlier], weights=counts[is_inlier])
        mean_squared_deviations = (
            variances[is_inlier] + (range_means[is_inlier] - mean) ** 2
        )
        stddev = np.sqrt(np.average(mean_squared_deviations, weights=counts[is_inlier]))
        limit = sigma * stddev + tolerance
        spans_upper = (high - mean > limit) & (low - mean <= limit)
        spans_lower = (mean - low > limit) & (mean - high <= limit)
        spans_threshold |= is_inlier & (spans_upper | spans_lower)
        is_outlier = is_inlier & (np.abs(range_means - mean) > limit)
        if not is_outlier.any():
            break
        is_inlier &= ~is_outlier
        iterations += 1

    is_near_threshold = (
        np.convolve(spans_threshold, np.ones(2 * _NEIGHBOURS + 1))[
            _NEIGHBOURS:-_NEIGHBOURS
        ]
        > 0
    )
    return ranges.assign(
        kept=counts[is_inlier].sum(),
        removed=counts[~is_inlier].sum(),
        steps=iterations,
        mean=mean,
        stddev=stddev,
        is_doubtful=is_near_threshold & (low < high),
    )
