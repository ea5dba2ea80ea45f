"""The tariff that the meters actually charge."""

from pyspark.sql import DataFrame

from tripstrata.operators.regression import fit_grouped_ols
from tripstrata.trips.screening import trip_month

MIN_TRIPS = 30

# Trips that a meter could plausibly have priced. NaN exceeds every bound and so is left out.
_PLAUSIBLE_TRIP_FILTER = """
    ratecodeid IS NOT NULL AND trip_duration_min <= 120 AND trip_distance <= 50
    AND fare_amount > 0 AND fare_amount <= 500"""


def fit_tariffs(clean: DataFrame) -> DataFrame:
    """The least-squares base fare and prices per mile and minute, per month and rate code."""
    trips = clean.filter(_PLAUSIBLE_TRIP_FILTER).select("*", trip_month())
    keys = ["trip_month", "ratecodeid"]
    return (
        fit_grouped_ols(
            trips, keys, "fare_amount", "trip_distance", "trip_duration_min"
        )
        .filter(f"row_count >= {MIN_TRIPS}")
        .selectExpr(
            *keys,
            "row_count AS trip_count",
            "round(intercept, 4) AS base_fare",
            "round(slope_x, 4) AS per_mile",
            "round(slope_y, 4) AS per_minute",
            "round(rmse, 4) AS rmse",
        )
    )
