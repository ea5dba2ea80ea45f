"""Validate typed trips and quarantine invalid ones with all of their failure reasons.

Spark treats NaN as larger than any number, so it passes all of these rules. Supply additional
rules to reject it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline

from tripstrata.functions.numbers import parse_floating_point
from tripstrata.functions.sql import all_finite
from tripstrata.functions.times import duration_minutes, parse_timestamp_auto
from tripstrata.operators.columns import text_columns, with_columns_once, with_date
from tripstrata.operators.rules import (
    Rule,
    all_failures,
    passes_all_rules,
    passing_rows,
    quarantined_rows,
    split_quarantine,
)
from tripstrata.schema import TIME_COLUMNS

MAX_DURATION_MIN = 360
TRIP_DATE = "trip_date"
MEASURES = ("trip_distance", "trip_duration_min", "total_amount")
PARSED_TIMES = dict(zip(("pickup_ts", "dropoff_ts"), TIME_COLUMNS))

# Quarantine rules. Failure reasons are reported in this order.
TIME_RULES = (
    Rule("pickup_dt_null", "tpep_pickup_datetime IS NULL"),
    Rule("dropoff_dt_null", "tpep_dropoff_datetime IS NULL"),
    Rule("pickup_ts_parse_fail", "pickup_ts IS NULL"),
    Rule("dropoff_ts_parse_fail", "dropoff_ts IS NULL"),
    Rule("duration_null", "trip_duration_min IS NULL"),
    Rule("duration_le_0", "trip_duration_min <= 0"),
    Rule("duration_gt_6hr", f"trip_duration_min > {MAX_DURATION_MIN}"),
)
TRIP_RULES = (
    *TIME_RULES,
    Rule("trip_distance_null", "trip_distance IS NULL"),
    Rule("trip_distance_le_0", "trip_distance <= 0"),
    Rule("total_amount_null", "total_amount IS NULL"),
    Rule("total_amount_lt_0", "total_amount < 0"),
)


def with_trip_times(trips: DataFrame) -> DataFrame:
    """Add ``pickup_ts``, ``dropoff_ts`` and ``trip_duration_min``.

    The source columns may be timestamps, or strings in any common year-first format.
    """
    string_cols = text_columns(trips).intersection(TIME_COLUMNS)
    ts_exprs = {
        name: (
            parse_timestamp_auto(source)
            if source in string_cols
            else expr(f"timestamp({source})")
        )
        for name, source in PARSED_TIMES.items()
    }
    return with_duration(
        with_columns_once(trips, ts_exprs)
        if string_cols
        else trips.withColumns(ts_exprs)
    )


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_min`` to trips whose timestamps have been parsed."""
    return trips.withColumn(
        "trip_duration_min", duration_minutes("pickup_ts", "dropoff_ts")
    )


def with_trip_date(trips: DataFrame) -> DataFrame:
    """Add ``trip_date``. Trips that span midnight use their pickup date."""
    return with_date(trips, "pickup_ts", TRIP_DATE)


def trip_month() -> Column:
    """Return the first day of the pickup month, aliased as ``trip_month``."""
    return expr("trunc(to_date(pickup_ts), 'month') AS trip_month")


def prepare_for_validation(trips: DataFrame) -> DataFrame:
    """Parse string measure columns as numbers, then apply ``with_trip_times``.

    A single malformed value makes Spark infer the whole column as a string. Parsing it here
    ensures that only the affected trip is rejected.
    """
    string_cols = text_columns(trips).intersection(MEASURES)
    return with_trip_times(
        trips.withColumns({name: parse_floating_point(name) for name in string_cols})
    )


def clean_trips(trips: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Return trips that pass all rules, with parsed timestamps and duration."""
    return passing_rows(prepare_for_validation(trips), rules)


def quarantined_trips(
    trips: DataFrame, rules: Sequence[Rule] = TRIP_RULES
) -> DataFrame:
    """Return invalid trips with timestamps, duration, ``invalid_reasons`` and ``is_valid``."""
    return quarantined_rows(prepare_for_validation(trips), rules)


def split_trips(
    trips: DataFrame, rules: Sequence[Rule] = TRIP_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split trips into ``(clean, quarantined)``. Each input row appears in exactly one output."""
    return split_quarantine(prepare_for_validation(trips), rules)


def with_clean_flag(trips: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Add timestamps, duration and ``is_clean``, for metrics over clean and quarantined trips."""
    return prepare_for_validation(trips).withColumn("is_clean", passes_all_rules(rules))


def duration_limit_sensitivity(
    trips: DataFrame, limits: Sequence[int] = (30, 60, 120, 180, 360, 720, 1440)
) -> DataFrame:
    """Report the trip count and revenue that each duration limit would keep and reject.

    Only trips that pass all other rules are included. Revenue excludes non-finite amounts.
    """
    other_rules = [rule for rule in TRIP_RULES if rule.name != "duration_gt_6hr"]
    candidates = clean_trips(trips, other_rules)

    def build_metrics_struct(limit: int) -> str:
        within_limit = f"trip_duration_min <= {limit}"
        return f"""struct(
            {limit} AS limit_min,
            count_if({within_limit}) AS kept_trips,
            count_if(NOT {within_limit}) AS rejected_trips,
            coalesce(sum(amount) FILTER (WHERE {within_limit}), 0) AS kept_revenue,
            coalesce(sum(amount) FILTER (WHERE NOT {within_limit}), 0) AS rejected_revenue)"""

    return (
        candidates.withColumn(
            "amount", expr(f"if({all_finite('total_amount')}, total_amount, 0)")
        )
        .selectExpr(
            f"array({', '.join(map(build_metrics_struct, limits))}) AS outcomes"
        )
        .select(inline("outcomes"))
    )


def timestamp_violations(trips: DataFrame) -> DataFrame:
    """Return each trip's raw and parsed timestamps, with the ``TIME_RULES`` that it fails."""
    parsed_df = with_trip_date(with_trip_times(trips.select(*TIME_COLUMNS)))
    return parsed_df.withColumn("time_reasons", all_failures(TIME_RULES))
