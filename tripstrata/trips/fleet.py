"""Hourly trip concurrency metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.sql import named_exprs

_HOUR = 3600


def hourly_fleet_load(clean_df: DataFrame) -> DataFrame:
    """Compute active trips, occupied seconds and peak concurrency for each UTC hour with trips.

    ``peak_at`` is when the peak is first reached. Each trip covers the half-open interval
    [pickup, dropoff). Trips are split at hour boundaries and their start and end events are
    aggregated per second, so each hour has at most 3,601 rows regardless of trip volume.
    """
    deltas = (
        clean_df.selectExpr(
            "unix_seconds(pickup_ts) AS start", "unix_seconds(dropoff_ts) AS stop"
        )
        .selectExpr(
            "*",
            f"explode(sequence(start - pmod(start, {_HOUR}), stop - 1, {_HOUR})) AS hour",
        )
        .selectExpr(
            "hour",
            f"stack(2, greatest(start, hour), 1, least(stop, hour + {_HOUR}), -1)"
            " AS (second, step)",
        )
        .groupBy("hour", "second")
        .agg(*named_exprs(starts="count_if(step = 1)", change="sum(step)"))
    )
    concurrent_trips = F.sum("change").over(
        Window.partitionBy("hour").orderBy("second")
    )
    return (
        deltas.withColumn("under_way", concurrent_trips)
        .groupBy("hour")
        .agg(
            *named_exprs(
                hour_start="timestamp_seconds(hour)",
                active_trips="sum(starts)",
                occupied_seconds="sum(change * (hour - second))",
                peak_trips="max(under_way)",
                peak_at="timestamp_seconds(min_by(second, struct(-under_way, second)))",
            )
        )
        .drop("hour")
    )
