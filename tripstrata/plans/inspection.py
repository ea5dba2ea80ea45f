"""Queries that inspect the audit results for raw trips and the data loss caused by casting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators.columns import cast_columns_with_failures
from tripstrata.operators.reports import preview
from tripstrata.plans.inputs import audited_text_trips
from tripstrata.schema import TRIP_TYPES
from tripstrata.sources.dataset import in_utc, read_table
from tripstrata.trips import audit, positions, scorecards, screening, typing_losses

DECIMAL_TRIP_TYPES = TRIP_TYPES | audit.EXACT_NUMBER_TYPES


@in_utc
def invalid_text_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips that fail a check, with all audit columns."""
    return audit.invalid_trips(audited_text_trips(spark, data_dir))


@in_utc
def first_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid trips by their first failed check."""
    return audit.first_reason_counts(invalid_text_trips(spark, data_dir))


@in_utc
def invalid_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid trips per pickup date to identify days with data quality issues."""
    return audit.invalid_by_date(invalid_text_trips(spark, data_dir))


@in_utc
def invalid_trip_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invalid trips with the columns needed for troubleshooting."""
    return audit.investigation_view(invalid_text_trips(spark, data_dir))


@in_utc
def invalid_trip_preview(
    spark: SparkSession, data_dir: str, rows: int = 30
) -> DataFrame:
    """Preview up to ``rows`` invalid trips, scanning only as much of the table as needed."""
    return preview(invalid_trip_details(spark, data_dir), rows)


@in_utc
def undecided_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose validity is indeterminate because of an unparseable number."""
    return audit.indeterminate_trips(read_table(spark, data_dir, "trips_text"))


@in_utc
def source_file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, indeterminate and out-of-month trips per source file."""
    return scorecards.source_file_scorecard(audited_text_trips(spark, data_dir))


@in_utc
def lenient_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps in any common format, distinguishing missing from unparseable values."""
    return screening.timestamp_violations(read_table(spark, data_dir, "trips_text"))


@in_utc
def decimal_typed_silver(
    spark: SparkSession, data_dir: str, types: Mapping[str, str] = DECIMAL_TRIP_TYPES
) -> DataFrame:
    """Cast raw trips, preserving decimal amounts and distances, and record cast failures."""
    return cast_columns_with_failures(read_table(spark, data_dir, "trips_text"), types)


@in_utc
def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that the audit's casts preserve, truncate or set to null."""
    return typing_losses.cast_loss_report(read_table(spark, data_dir, "trips_text"))


@in_utc
def verdict_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the audit and screening results for the same raw trips."""
    return typing_losses.compare_audit_to_screening(
        read_table(spark, data_dir, "trips_text")
    )


@in_utc
def truncation_loss_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily trips and revenue lost or wrongly accepted due to integer truncation."""
    return typing_losses.truncation_loss_by_day(
        read_table(spark, data_dir, "trips_text")
    )


@in_utc
def trip_points_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw trip's coordinates to well-known text (WKT) points."""
    return positions.trip_points(read_table(spark, data_dir, "trips_text"))
