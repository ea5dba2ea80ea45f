"""Analytics and ML queries on a dataset's clean typed trips."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.models.anomalies import fit_anomaly_model
from tripstrata.models.demand import forecast_demand
from tripstrata.models.distances import impute_distances
from tripstrata.models.districts import pickup_districts
from tripstrata.models.durations import predict_later_trips
from tripstrata.models.tariffs import fit_tariffs
from tripstrata.plans.inputs import clean_typed_trips
from tripstrata.sources.dataset import in_utc, read_table
from tripstrata.trips import analytics, fleet, positions
from tripstrata.trips.screening import PARSED_TIMES


@in_utc
def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by month, vendor and payment type, with subtotals and a grand total."""
    return analytics.revenue_rollup(clean_typed_trips(spark, data_dir))


@in_utc
def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series with rolling, week-over-week and month-to-date revenue."""
    return analytics.daily_revenue_trend(clean_typed_trips(spark, data_dir))


@in_utc
def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, revenue, duration and traffic speed by weekday and hour."""
    return analytics.hourly_demand_profile(clean_typed_trips(spark, data_dir))


@in_utc
def hourly_fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent trips per hour for fleet capacity planning."""
    return fleet.hourly_fleet_load(clean_typed_trips(spark, data_dir))


@in_utc
def top_trips_per_day(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the most expensive trips per day to surface outliers that pass validation."""
    return analytics.top_trips_per_day(clean_typed_trips(spark, data_dir), places)


@in_utc
def approx_daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily medians and tail percentiles, which are more robust to outliers than means."""
    return analytics.daily_percentiles(clean_typed_trips(spark, data_dir))


@in_utc
def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by origin and destination grid cell."""
    return positions.origin_destination_flows(clean_typed_trips(spark, data_dir))


@in_utc
def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit monthly tariff models to audit meters and detect price changes."""
    return fit_tariffs(clean_typed_trips(spark, data_dir))


@in_utc
def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-03-01"
) -> DataFrame:
    """Train a duration model on trips before ``cutoff`` and predict durations for the rest."""
    return predict_later_trips(clean_typed_trips(spark, data_dir), cutoff)


@in_utc
def distance_imputation(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-03-01"
) -> DataFrame:
    """Impute missing distances and evaluate accuracy on known distances from ``cutoff`` onward."""
    return impute_distances(read_table(spark, data_dir, "trips_typed"), cutoff)


@in_utc
def pickup_clusters(
    spark: SparkSession, data_dir: str, districts: int = 12
) -> DataFrame:
    """Cluster pickups into districts and return the trip count and mean duration of each."""
    return pickup_districts(clean_typed_trips(spark, data_dir), districts)


@in_utc
def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, start: str = "2024-03-25"
) -> DataFrame:
    """Forecast a week of hourly trip counts as a volume baseline for new loads."""
    return forecast_demand(clean_typed_trips(spark, data_dir), start)


@in_utc
def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each clean trip to detect issues that no rule covers."""
    clean = clean_typed_trips(spark, data_dir)
    return fit_anomaly_model(clean).score(clean).drop(*PARSED_TIMES)
