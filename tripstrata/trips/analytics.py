"""Revenue and demand reports over clean trips.

Unlike the gold summaries, these exclude NaN and infinite measures so that one bad record cannot
corrupt a total, a share or a moving average.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, trunc, try_divide

from tripstrata.functions.sql import all_finite, named_exprs
from tripstrata.operators.quantiles import (
    MEDIAN,
    MIDDLE_RANKS,
    count_values,
    low_cardinality_values_at_ranks,
)
from tripstrata.operators.ranking import top_with_ties
from tripstrata.operators.sketches import estimate_percentiles
from tripstrata.sources.scratch import truncate_lineage
from tripstrata.trips.screening import MEASURES, TRIP_DATE, trip_month, with_trip_date
from tripstrata.trips.summaries import metric_aggregates


def billed_trips(clean_df: DataFrame) -> DataFrame:
    """Return the clean trips with a finite ``total_amount``."""
    return clean_df.filter(all_finite("total_amount"))


def revenue_rollup(clean_df: DataFrame) -> DataFrame:
    """Roll up revenue by month, vendor and payment type, with each row's share of its parent.

    ``depth`` is the row's number of grouping keys, which distinguishes a subtotal from a null key.
    """
    base_totals = (
        billed_trips(clean_df)
        .groupBy(trip_month(), "vendorid", "payment_type")
        .agg(*metric_aggregates("trip_count", "total_revenue"))
    )
    # Pre-aggregating before the rollup avoids expanding every trip into four rows.
    rollup_df = base_totals.rollup("trip_month", "vendorid", "payment_type").agg(
        *named_exprs(
            depth="3 - bit_count(grouping_id())",
            trip_count="sum(trip_count)",
            total_revenue="sum(total_revenue)",
        )
    )
    parent_window = "PARTITION BY depth, if(depth > 1, trip_month, NULL), if(depth > 2, vendorid, NULL)"
    share_expr = f"try_divide(total_revenue, sum(total_revenue) OVER ({parent_window}))"
    return rollup_df.selectExpr(
        "depth",
        "* EXCEPT (depth)",
        f"if(depth > 0, {share_expr}, NULL) AS parent_share",
    )


def daily_revenue_trend(clean_df: DataFrame) -> DataFrame:
    """Compute the 7-day moving average, week-on-week ratio and month-to-date total of revenue.

    The result covers every day of each month that has trips.
    """
    daily_totals = truncate_lineage(
        with_trip_date(billed_trips(clean_df))
        .groupBy(TRIP_DATE)
        .agg(*metric_aggregates("trip_count", "total_revenue"))
    )
    # Pad each month with a 7-day lookback so the window functions can be partitioned by month.
    date_spine = (
        daily_totals.select(trunc(TRIP_DATE, "month").alias("month"))
        .distinct()
        .withColumn(
            TRIP_DATE, expr("explode(sequence(date_sub(month, 7), last_day(month)))")
        )
    )
    month_window = Window.partitionBy("month").orderBy(TRIP_DATE)
    revenue_sum = F.sum("total_revenue")
    return (
        date_spine.join(daily_totals, TRIP_DATE, "left")
        .fillna(0)
        .withColumn(
            "revenue_avg_7d", revenue_sum.over(month_window.rowsBetween(-6, 0)) / 7
        )
        .withColumn("week_before", lag("total_revenue", 7).over(month_window))
        .filter(f"{TRIP_DATE} >= month")
        .withColumn("week_ratio", try_divide("total_revenue", "week_before"))
        .withColumn("revenue_month_to_date", revenue_sum.over(month_window))
        .drop("month", "week_before")
    )


def hourly_demand_profile(clean_df: DataFrame) -> DataFrame:
    """Compute demand, revenue, exact median duration and speed by weekday (Monday=1) and hour."""
    keys = ["pickup_weekday", "pickup_hour"]
    trips = with_trip_date(
        clean_df.filter(all_finite("trip_distance", "total_amount"))
    ).selectExpr(
        "*",
        f"weekday({TRIP_DATE}) + 1 AS pickup_weekday",
        "hour(pickup_ts) AS pickup_hour",
    )
    totals = (
        trips.groupBy(*keys, TRIP_DATE)
        .agg(
            *metric_aggregates("trip_count", "total_revenue"),
            *named_exprs(miles="sum(trip_distance)", minutes="sum(trip_duration_min)"),
        )
        .groupBy(keys)
        .agg(
            *named_exprs(
                trip_count="sum(trip_count)",
                day_count="count(*)",
                trips_per_day="sum(trip_count) / count(*)",
                total_revenue="sum(total_revenue)",
                speed_mph="sum(miles) / (sum(minutes) / 60)",
            )
        )
    )
    # Cardinality is at most 21,600, since clean durations are whole seconds up to six hours.
    duration_counts = count_values(
        trips.withColumnRenamed("trip_duration_min", "value"), keys
    )
    return totals.join(
        low_cardinality_values_at_ranks(duration_counts, keys, MIDDLE_RANKS), keys
    ).selectExpr(*totals.columns[:-1], f"{MEDIAN} AS median_duration_min", "speed_mph")


def top_trips_per_day(clean_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top trips by amount, including ties, with their share of daily revenue."""
    trips = with_trip_date(billed_trips(clean_df))
    return top_with_ties(trips, TRIP_DATE, "total_amount", top_n).selectExpr(
        TRIP_DATE,
        "rank AS amount_rank",
        "vendorid",
        "pickup_ts",
        "trip_distance",
        "total_amount",
        "try_divide(total_amount, group_sum) AS revenue_share",
    )


def daily_percentiles(clean_df: DataFrame) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of distance, duration and amount."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return estimate_percentiles(
        with_trip_date(clean_df), TRIP_DATE, MEASURES, percentiles
    )
