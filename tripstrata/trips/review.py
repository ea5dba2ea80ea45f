"""Reports for manual review: quarantine samples, near-duplicate trips and speed outliers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from tripstrata.functions.sql import all_finite
from tripstrata.operators.clipping import sigma_clip
from tripstrata.operators.duplicates import cluster_nearby_points
from tripstrata.operators.rules import REASONS_COLUMN
from tripstrata.operators.sampling import sample_per_group
from tripstrata.schema import TIME_COLUMNS


def quarantine_sample(
    quarantine_df: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample stratified by failure reason, with each reason's row count."""
    exploded_df = quarantine_df.select(
        explode(REASONS_COLUMN).alias("invalid_reason"),
        "vendorid",
        *TIME_COLUMNS,
        "trip_distance",
        "total_amount",
        "payment_type",
    )
    sample = sample_per_group(exploded_df, "invalid_reason", size, seed)
    return sample.withColumnRenamed("group_rows", "reason_rows")


def resent_trip_groups(clean_df: DataFrame, tolerance_seconds: int = 30) -> DataFrame:
    """Find groups of near-duplicate trips and the revenue overcounted by each group.

    Two trips match if vendor, distance and total are equal and neither pickup nor dropoff differs
    by more than ``tolerance_seconds``. Each group is a connected component of these matches.
    """
    keys = ["vendorid", "trip_distance", "total_amount"]
    points = clean_df.filter(all_finite(*keys)).selectExpr(
        *keys, "unix_seconds(pickup_ts) AS x", "unix_seconds(dropoff_ts) AS y"
    )
    return cluster_nearby_points(points, keys, tolerance_seconds).selectExpr(
        *keys,
        "timestamp_seconds(min_x) AS first_pickup",
        "timestamp_seconds(max_x) AS last_pickup",
        "timestamp_seconds(min_y) AS first_dropoff",
        "row_count AS trip_count",
        "total_amount * (row_count - 1) AS excess_revenue",
    )


def hourly_speed_thresholds(clean_df: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute the upper speed threshold for each hour of the day after sigma-clipping outliers."""
    speeds = clean_df.selectExpr(
        "hour(pickup_ts) AS pickup_hour",
        "trip_distance / (trip_duration_min / 60) AS value",
    )
    return sigma_clip(speeds, "pickup_hour", num_stddevs).selectExpr(
        "pickup_hour",
        "kept AS kept_trips",
        "removed AS removed_trips",
        "steps AS rounds",
        "mean AS mean_mph",
        "stddev AS stddev_mph",
        f"mean + {num_stddevs} * stddev AS upper_mph",
    )
