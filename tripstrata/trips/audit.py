"""Audit string-typed trips: cast strictly, flag each check and record the first failure.

By default, distances and amounts are truncated to integers before validation, so a trip of 0.9
miles fails and a total of -0.50 passes. Pass ``EXACT_NUMBER_TYPES`` to preserve the decimals;
``tripstrata.trips.typing_losses`` measures the difference.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tripstrata.functions.sql import named_exprs
from tripstrata.functions.times import parse_timestamp_fixed
from tripstrata.operators.checks import (
    Check,
    all_checks_pass,
    first_failure,
    flag_checks,
    invalid_rows,
    undecided_rows,
    valid_rows,
)
from tripstrata.operators.columns import cast_columns, with_columns_once, with_date
from tripstrata.operators.reports import sort_by_date, sort_by_metric
from tripstrata.schema import (
    COORDINATE_COLUMNS,
    NUMERIC_COLUMNS,
    SOURCE_FILE,
    TRIP_TYPES,
)
from tripstrata.trips.screening import MAX_DURATION_MIN, PARSED_TIMES, with_duration

PICKUP_DATE = "pickup_date"
VALIDITY_FLAG = "is_valid_trip"

# Codes, distance and amounts are cast. Coordinates remain strings.
INTEGER_TYPES = {
    name: "int" for name in NUMERIC_COLUMNS if name not in COORDINATE_COLUMNS
}
EXACT_NUMBER_TYPES = {
    name: "int" if TRIP_TYPES[name] == "int" else "decimal(10,2)"
    for name in INTEGER_TYPES
}

# Checks that a valid trip must pass, in priority order.
TRIP_CHECKS = (
    Check(
        "has_valid_timestamps",
        "pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL",
        "missing_timestamp",
    ),
    Check("has_positive_duration", "trip_duration_min > 0", "non_positive_duration"),
    Check(
        "duration_within_6h",
        f"trip_duration_min <= {MAX_DURATION_MIN}",
        "duration_gt_6h",
    ),
    Check("has_positive_distance", "trip_distance > 0", "non_positive_distance"),
    Check("has_non_negative_amount", "total_amount >= 0", "negative_amount"),
)

# Columns needed to investigate an invalid trip.
INVESTIGATION_COLUMNS = (
    "pickup_ts",
    "dropoff_ts",
    "trip_duration_min",
    "trip_distance",
    "total_amount",
    "invalid_reason",
    "payment_type",
)


def with_strict_timestamps(bronze_df: DataFrame) -> DataFrame:
    """Add ``pickup_ts`` and ``dropoff_ts``, null unless the source is in the standard format."""
    timestamps = {
        name: parse_timestamp_fixed(source) for name, source in PARSED_TIMES.items()
    }
    return with_columns_once(bronze_df, timestamps)


def cast_trips(
    bronze_df: DataFrame, types: Mapping[str, str] = INTEGER_TYPES
) -> DataFrame:
    """Cast the numeric columns and add the parsed timestamps and trip duration."""
    return cast_columns(with_duration(with_strict_timestamps(bronze_df)), types)


def audit_trips(
    bronze_df: DataFrame,
    types: Mapping[str, str] = INTEGER_TYPES,
    checks: Sequence[Check] = TRIP_CHECKS,
) -> DataFrame:
    """Cast trips and add check flags, ``is_valid_trip``, ``invalid_reason`` and ``pickup_date``."""
    flagged_df = flag_checks(cast_trips(bronze_df, types), checks)
    validated_df = flagged_df.withColumns(
        {
            VALIDITY_FLAG: all_checks_pass(checks),
            "invalid_reason": first_failure(checks),
        }
    )
    return with_date(validated_df, "pickup_ts", PICKUP_DATE)


def audit_trips_with_raw_text(bronze_df: DataFrame) -> DataFrame:
    """Run ``audit_trips``, preserving raw values in ``distance_text`` and ``total_text``."""
    return audit_trips(
        bronze_df.selectExpr(
            "*", "trip_distance AS distance_text", "total_amount AS total_text"
        )
    )


def valid_trips(audit_df: DataFrame) -> DataFrame:
    """Return the audited trips that pass every check."""
    return valid_rows(audit_df, VALIDITY_FLAG)


def invalid_trips(audit_df: DataFrame) -> DataFrame:
    """Return the audited trips that fail at least one check."""
    return invalid_rows(audit_df, VALIDITY_FLAG)


def investigation_view(invalid_df: DataFrame) -> DataFrame:
    """Select the columns needed to investigate invalid trips."""
    return invalid_df.select(*INVESTIGATION_COLUMNS)


def first_reason_counts(invalid_df: DataFrame) -> DataFrame:
    """Count invalid trips by their first failure reason, sorted by descending count."""
    counts = invalid_df.groupBy("invalid_reason").count()
    return sort_by_metric(counts, "count", ties=["invalid_reason"])


def invalid_by_date(invalid_df: DataFrame) -> DataFrame:
    """Count invalid trips per pickup date, sorted by date with nulls first."""
    return sort_by_date(invalid_df.groupBy(PICKUP_DATE).count(), PICKUP_DATE)


def indeterminate_trips(bronze_df: DataFrame) -> DataFrame:
    """Return trips whose validity is null, with the raw values that failed to parse.

    These are easy to miss because they appear in neither the clean table nor invalid trip reports.
    """
    unreadable_expr = """
        CASE WHEN total_amount IS NOT NULL THEN 'trip_distance'
             WHEN trip_distance IS NOT NULL THEN 'total_amount'
             ELSE 'both' END AS unreadable"""
    return undecided_rows(
        audit_trips_with_raw_text(bronze_df), VALIDITY_FLAG
    ).selectExpr(
        SOURCE_FILE, *PARSED_TIMES, "distance_text", "total_text", unreadable_expr
    )


def reconcile_row_counts(
    audit_df: DataFrame, clean_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count audit, clean, invalid and indeterminate rows, optionally grouped by ``by``."""
    audit_flags = audit_df.selectExpr(*by, "true AS in_audit", VALIDITY_FLAG)
    clean_flags = clean_df.selectExpr(
        *by, "false AS in_audit", f"true AS {VALIDITY_FLAG}"
    )
    combined_df = audit_flags.unionByName(clean_flags)
    return combined_df.groupBy(*by).agg(
        *named_exprs(
            audit_rows="count_if(in_audit)",
            clean_rows="count_if(NOT in_audit)",
            invalid_rows=f"count_if(NOT {VALIDITY_FLAG})",
            undecided_rows=f"count_if({VALIDITY_FLAG} IS NULL)",
        )
    )
