"""Forecast hourly trip volume to help detect unusually small or large data loads.

The forecast is the average historical weekly profile, scaled to the level of recent days. Outlier
days are excluded, since invalid dates, outages and volume spikes would distort the mean.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, posexplode, weekday

from tripstrata.functions.sql import literal, named_exprs
from tripstrata.sources.scratch import truncate_lineage
from tripstrata.trips.screening import TRIP_DATE, with_trip_date

# A day is an outlier unless its trip count is within this factor of the baseline.
ORDINARY_FACTOR = 2
# Half-lives of the recency weights, counted in days that have trips. The medians span all days.
BASELINE_HALF_LIFE = 28
LEVEL_HALF_LIFE = 7


def forecast_demand(trips: DataFrame, start: str, days: int = 7) -> DataFrame:
    """Return forecast and actual hourly trip counts from ``start``, trained on earlier trips."""
    first_day = f"date({literal(start)})"
    daily_counts = truncate_lineage(_count_daily_trips(trips))
    horizon = trips.sparkSession.range(days, numPartitions=1).selectExpr(
        f"date_add({first_day}, int(id)) AS {TRIP_DATE}",
        "explode(sequence(0, 23)) AS hour",
    )
    weekly_profile = _build_weekly_profile(
        daily_counts.filter(f"{TRIP_DATE} < {first_day}")
    )
    return (
        horizon.withColumn("weekday", weekday(TRIP_DATE))
        .join(weekly_profile, ["weekday", "hour"], "left")
        .join(daily_counts, TRIP_DATE, "left")
        .selectExpr(
            f"timestampadd(HOUR, hour, timestamp({TRIP_DATE})) AS hour_start",
            "coalesce(hourly_trips[hour], 0) AS actual_trips",
            "coalesce(expected_trips, 0) AS forecast_trips",
        )
    )


def _count_daily_trips(trips: DataFrame) -> DataFrame:
    hourly_counts = ", ".join(f"count_if(hour = {hour})" for hour in range(24))
    return (
        with_trip_date(trips)
        .withColumn("hour", F.hour("pickup_ts"))
        .groupBy(TRIP_DATE)
        .agg(*named_exprs(day_trips="count(*)", hourly_trips=f"array({hourly_counts})"))
    )


def _build_weekly_profile(history: DataFrame) -> DataFrame:
    """Compute ``expected_trips`` by weekday and hour. Unseen weekdays use the mean of all days."""
    baseline = _recent_median(history, "day_trips", BASELINE_HALF_LIFE)
    day_trips = col("day_trips")
    inliers = history.filter(
        day_trips.between(baseline / ORDINARY_FACTOR, baseline * ORDINARY_FACTOR)
    )

    weekday_mean = avg(day_trips).over(Window.partitionBy(weekday(TRIP_DATE)))
    levels = inliers.withColumn("level", day_trips / weekday_mean)
    level = _recent_median(levels, "level", LEVEL_HALF_LIFE)

    mean = f"coalesce(avg(trips) FILTER (WHERE weekday({TRIP_DATE}) = weekday), avg(trips))"
    return (
        inliers.select(TRIP_DATE, posexplode("hourly_trips").alias("hour", "trips"))
        .withColumn("weekday", expr("explode(sequence(0, 6))"))
        .groupBy("weekday", "hour")
        .agg(*named_exprs(expected_trips=f"{literal(level)} * {mean}"))
    )


def _recent_median(days: DataFrame, column: str, half_life: float) -> float:
    """Compute a recency-weighted median. Only one row per day is collected to the driver."""
    values = [
        value
        for _, value in sorted(days.select(TRIP_DATE, column).collect(), reverse=True)
    ]
    if not values:
        return 0.0
    weights = 0.5 ** (np.arange(len(values)) / half_life)
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))
