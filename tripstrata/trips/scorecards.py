"""Data quality metrics for trips, by source file and by vendor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, rank

from tripstrata.functions.numbers import to_cents, strict_sum
from tripstrata.functions.sql import array_literal, all_finite, named_exprs
from tripstrata.operators.intervals import find_gaps, aggregate_time_slots
from tripstrata.operators.rules import Rule
from tripstrata.schema import CHARGE_COLUMNS, SOURCE_FILE
from tripstrata.trips.audit import VALIDITY_FLAG
from tripstrata.trips.screening import (
    TRIP_RULES,
    trip_month,
    with_clean_flag,
    with_trip_times,
)


def source_file_scorecard(audit_df: DataFrame) -> DataFrame:
    """Summarise validation results and the pickup time range for each source file.

    Also counts trips whose pickup falls outside the month in the file name.
    """
    monthly_stats = audit_df.groupBy(SOURCE_FILE, trip_month(), VALIDITY_FLAG).agg(
        *named_exprs(
            trips="count(*)", earliest="min(pickup_ts)", latest="max(pickup_ts)"
        )
    )
    file_month = f"regexp_substr({SOURCE_FILE}, '[0-9]{{4}}-[0-9]{{2}}')"
    other_month_count = (
        f"sum(if(date_format(trip_month, 'yyyy-MM') != {file_month}, trips, 0))"
    )
    return monthly_stats.groupBy(SOURCE_FILE).agg(
        *named_exprs(
            row_count="sum(trips)",
            valid_rows=f"sum(if({VALIDITY_FLAG}, trips, 0))",
            invalid_rows=f"sum(if(NOT {VALIDITY_FLAG}, trips, 0))",
            undecided_rows=f"sum(if({VALIDITY_FLAG} IS NULL, trips, 0))",
            invalid_share=f"sum(if(NOT {VALIDITY_FLAG}, trips, 0)) / sum(trips)",
            first_pickup="min(earliest)",
            last_pickup="max(latest)",
            other_month_rows=f"nvl2({file_month}, {other_month_count}, NULL)",
        )
    )


def vendor_quality_scorecard(
    trips: DataFrame, rules: Sequence[Rule] = TRIP_RULES
) -> DataFrame:
    """Rank vendors by quarantine rate per month and report each vendor's top failure reason."""
    failure_counts = ", ".join(f"count_if({rule.fires})" for rule in rules)
    rule_names = array_literal(rule.name for rule in rules)
    top_reason = (
        f"element_at({rule_names}, int(array_position(faults, array_max(faults))))"
    )
    rank_window = Window.partitionBy("trip_month").orderBy(desc("quarantined_share"))
    return (
        with_clean_flag(trips, rules)
        .groupBy(trip_month(), "vendorid")
        .agg(
            *named_exprs(
                trip_count="count(*)",
                quarantined_count="count_if(NOT is_clean)",
                faults=f"array({failure_counts})",
            )
        )
        .selectExpr(
            "* EXCEPT (faults)",
            "quarantined_count / trip_count AS quarantined_share",
            f"if(quarantined_count > 0, {top_reason}, NULL) AS top_reason",
        )
        .withColumn("share_rank", rank().over(rank_window))
    )


def fare_total_mismatch(trips: DataFrame) -> DataFrame:
    """Reconcile ``total_amount`` against the sum of the six charge columns for each vendor.

    Reports the mismatch count and the differences in cents. Cents are summed exactly, and a sum
    that overflows ``bigint`` is null.
    """
    amount_cols = ("total_amount", *CHARGE_COLUMNS)
    difference = " - ".join(amount_cols)
    return (
        trips.withColumn(
            "rough", expr(f"if({all_finite(*amount_cols)}, {difference}, NULL)")
        )
        .withColumns({name: to_cents(name) for name in amount_cols})
        .selectExpr("vendorid", "rough", f"{difference} AS cents")
        .withColumn(
            "side", expr("nvl2(rough, sign(coalesce(double(cents), rough)), NULL)")
        )
        .groupBy("vendorid")
        .agg(
            *named_exprs(
                checked_trips="count(side)",
                unchecked_trips="count_if(side IS NULL)",
                mismatched_trips="count_if(side != 0)",
                over_cents=f"try_cast({strict_sum('cents', 'side > 0')} AS bigint)",
                under_cents=f"try_cast({strict_sum('-cents', 'side < 0')} AS bigint)",
            )
        )
    )


def vendor_reporting_gaps(trips: DataFrame, gap_seconds: int = 6 * 3600) -> DataFrame:
    """Find gaps longer than ``gap_seconds`` in each vendor's pickups, including invalid trips."""
    pickups = (
        with_trip_times(trips)
        .filter("vendorid IS NOT NULL")
        .selectExpr(
            "vendorid", "timestamp_seconds(unix_seconds(pickup_ts)) AS pickup_ts"
        )
    )
    return find_gaps(
        aggregate_time_slots(pickups, ["vendorid"], "pickup_ts", gap_seconds),
        ["vendorid"],
        gap_seconds,
    )
