"""Measure how strict parsing and integer casts affect trip values, validation and revenue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tripstrata.functions.numbers import MONEY_TYPE, parse_plain_decimal, parse_integer
from tripstrata.functions.sql import named_exprs
from tripstrata.operators.columns import count_cast_losses, with_columns_once, with_date
from tripstrata.schema import TIME_COLUMNS
from tripstrata.trips.audit import (
    PICKUP_DATE,
    VALIDITY_FLAG,
    INTEGER_TYPES,
    audit_trips_with_raw_text,
    with_strict_timestamps,
)
from tripstrata.trips.screening import MAX_DURATION_MIN, with_clean_flag, with_duration


def cast_loss_report(bronze: DataFrame) -> DataFrame:
    """Count null, unparseable, truncated and intact values for each column the audit casts."""
    return count_cast_losses(
        bronze, dict.fromkeys(TIME_COLUMNS, "timestamp") | INTEGER_TYPES
    )


def compare_audit_to_screening(bronze: DataFrame) -> DataFrame:
    """Count trips for each combination of strict audit result and lenient screening result."""
    audit_df = audit_trips_with_raw_text(bronze).selectExpr(
        f"CASE {VALIDITY_FLAG} WHEN true THEN 'valid' WHEN false THEN 'invalid' ELSE 'undecided' END"
        " AS first_verdict",
        *TIME_COLUMNS,
        "distance_text AS trip_distance",
        "total_text AS total_amount",
    )
    return (
        with_clean_flag(audit_df)
        .groupBy("first_verdict", col("is_clean").alias("lenient_clean"))
        .agg(count("*").alias("trip_count"))
    )


def truncation_loss_by_day(bronze: DataFrame) -> DataFrame:
    """Compare daily valid trip counts and revenue using exact versus truncated values.

    Only trips with valid timestamps and durations and parseable numbers are included, to
    isolate the effect of truncation.
    """
    numeric_exprs = {
        "whole_distance": parse_integer("trip_distance"),
        "whole_total": parse_integer("total_amount"),
        "exact_distance": parse_plain_decimal("trip_distance", "double"),
        "exact_total": parse_plain_decimal("total_amount", "double"),
        "billed": parse_plain_decimal("total_amount", "decimal(14,2)"),
    }
    parsed_df = with_date(
        with_duration(with_strict_timestamps(bronze)), "pickup_ts", PICKUP_DATE
    )
    valid_duration_df = parsed_df.filter(
        f"trip_duration_min > 0 AND trip_duration_min <= {MAX_DURATION_MIN}"
    )
    return (
        with_columns_once(valid_duration_df, numeric_exprs)
        .filter("whole_distance IS NOT NULL AND whole_total IS NOT NULL")
        .selectExpr(
            "*",
            "exact_distance > 0 AND exact_total >= 0 AS passes_exact",
            "whole_distance > 0 AND whole_total >= 0 AS passes_whole",
        )
        .groupBy(PICKUP_DATE)
        .agg(
            *named_exprs(
                exact_trips="count_if(passes_exact)",
                truncated_trips="count_if(passes_whole)",
                wrongly_rejected="count_if(passes_exact AND NOT passes_whole)",
                wrongly_accepted="count_if(passes_whole AND NOT passes_exact)",
                exact_revenue=f"cast(sum(if(passes_exact, billed, 0)) AS {MONEY_TYPE})",
                truncated_revenue="sum(if(passes_whole, whole_total, 0))",
            )
        )
        .selectExpr(
            "*",
            f"cast(exact_revenue - truncated_revenue AS {MONEY_TYPE}) AS revenue_lost",
        )
    )
