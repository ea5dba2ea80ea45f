"""Gold tables: clean trips aggregated by day, and by vendor and payment type."""

from pyspark.sql import Column, DataFrame

from tripstrata.functions.numbers import rounded_ratio
from tripstrata.functions.sql import named_exprs
from tripstrata.operators.reports import sort_by_date, sort_by_metric
from tripstrata.trips.audit import PICKUP_DATE
from tripstrata.trips.screening import TRIP_DATE, with_trip_date

# Published metric definitions, shared by batch, incremental and streaming jobs.
METRICS = {
    "trip_count": "count(*)",
    "total_revenue": "sum(total_amount)",
    "avg_total_amount": "avg(total_amount)",
    "avg_trip_distance": "avg(trip_distance)",
    "avg_duration_min": "avg(trip_duration_min)",
}
DAILY_SUMMARY_METRICS = (
    "trip_count",
    "avg_trip_distance",
    "avg_duration_min",
    "total_revenue",
)


def metric_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions for the named ``METRICS``."""
    return named_exprs(**{name: METRICS[name] for name in names})


def daily_summary(clean: DataFrame) -> DataFrame:
    """Compute daily trip count, mean distance and duration, and revenue, sorted by date."""
    return sort_by_date(summarise_days(clean), TRIP_DATE)


def summarise_days(clean: DataFrame, *more: Column) -> DataFrame:
    """Compute an unsorted ``daily_summary``, with any additional aggregates in ``more``."""
    return (
        with_trip_date(clean)
        .groupBy(TRIP_DATE)
        .agg(*metric_aggregates(*DAILY_SUMMARY_METRICS), *more)
    )


def vendor_payment_summary(clean: DataFrame) -> DataFrame:
    """Compute all ``METRICS`` per vendor and payment type, sorted by descending revenue.

    Neither grouping key is validated, so null and unknown codes form their own groups.
    """
    return sort_by_revenue(
        clean.groupBy("vendorid", "payment_type").agg(*metric_aggregates(*METRICS))
    )


def sort_by_revenue(summary: DataFrame) -> DataFrame:
    """Sort a summary by descending revenue, breaking ties by vendor and payment type."""
    return sort_by_metric(summary, "total_revenue", ties=["vendorid", "payment_type"])


def daily_metrics(valid_trips: DataFrame) -> DataFrame:
    """Compute daily count, revenue and rounded means of audited trips, sorted by ``pickup_date``.

    Each mean is computed from an exact sum and rounded half up, so it is independent of row order.
    """
    daily_totals = valid_trips.groupBy(PICKUP_DATE).agg(
        *metric_aggregates("trip_count", "total_revenue"),
        *named_exprs(
            miles="sum(trip_distance)",
            seconds="sum(bigint(rint(trip_duration_min * 60)))",
        ),
    )
    avg_exprs = {
        "avg_total_amount": rounded_ratio("total_revenue", "trip_count", 2),
        "avg_trip_distance": rounded_ratio("miles", "trip_count", 3),
        "avg_trip_duration": rounded_ratio("seconds", "trip_count * 60", 3),
    }
    return sort_by_date(
        daily_totals.withColumns(avg_exprs).drop("miles", "seconds"), PICKUP_DATE
    )
