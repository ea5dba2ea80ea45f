"""Data quality and profiling queries on a dataset's trips."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators import profiling, sketches
from tripstrata.plans.inputs import clean_typed_trips, materialize_table
from tripstrata.schema import NUMERIC_COLUMNS, SOURCE_FILE, TRIP_COLUMNS
from tripstrata.sources.dataset import in_utc, read_table
from tripstrata.trips import review, scorecards, screening


@in_utc
def duration_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips and revenue retained under alternatives to the six-hour duration limit."""
    return screening.duration_limit_sensitivity(
        read_table(spark, data_dir, "trips_typed")
    )


@in_utc
def fare_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vendors whose totals differ from the sum of their charges."""
    return scorecards.fare_total_mismatch(read_table(spark, data_dir, "trips_typed"))


@in_utc
def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by quarantine rate within each month."""
    return scorecards.vendor_quality_scorecard(
        read_table(spark, data_dir, "trips_typed")
    )


@in_utc
def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over six hours between a vendor's trips, which suggest missing data."""
    return scorecards.vendor_reporting_gaps(read_table(spark, data_dir, "trips_typed"))


@in_utc
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column with exact statistics to inform validation rules."""
    return profiling.profile_columns(
        read_table(spark, data_dir, "trips_typed"), NUMERIC_COLUMNS
    )


@in_utc
def monthly_measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score month-over-month drift in distance, duration and amount."""
    clean = clean_typed_trips(spark, data_dir).select("*", screening.trip_month())
    return profiling.monthly_drift(clean, "trip_month", screening.MEASURES)


@in_utc
def approx_distinct_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per file and column, and estimate distinct counts from the sketches alone."""
    bronze = read_table(spark, data_dir, "trips_text")
    sketch_df = materialize_table(
        sketches.build_distinct_sketches(bronze, SOURCE_FILE, TRIP_COLUMNS), "sketches"
    )
    return sketches.estimate_distinct_counts(sketch_df, SOURCE_FILE, TRIP_COLUMNS)


@in_utc
def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find frequent values in each raw column to detect default values and stuck meters."""
    bronze = read_table(spark, data_dir, "trips_text")
    frequent_values = sketches.frequent_values(bronze, TRIP_COLUMNS, share)
    return frequent_values.withColumnRenamed("value_count", "count_estimate")


@in_utc
def quarantine_review_sample(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Draw a reproducible random sample of quarantined trips, stratified by failure reason."""
    quarantine = screening.quarantined_trips(read_table(spark, data_dir, "trips_typed"))
    return review.quarantine_sample(quarantine, size)


@in_utc
def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate clean trips that were resent with slightly different timestamps."""
    return review.resent_trip_groups(clean_typed_trips(spark, data_dir))


@in_utc
def clipped_speed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the maximum plausible speed for each hour of the day."""
    return review.hourly_speed_thresholds(clean_typed_trips(spark, data_dir))
