"""Impute trip distance when the odometer reading is missing.

Pickup and dropoff coordinates are the best predictors. The metered fare is used only when they are
missing or invalid, because a tariff change would bias it. Duration alone is the final fallback.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, ln, nullif, when

from tripstrata.functions.sql import clamp, all_finite
from tripstrata.operators.regression import LinearModel, fit_linear
from tripstrata.trips.analytics import billed_trips
from tripstrata.trips.positions import SERVICE_AREA, straight_line_miles
from tripstrata.trips.screening import TRIP_RULES, clean_trips

MIN_DISTANCE_MILES = 0.01
MAX_DISTANCE_MILES = 300.0

_FEATURE_SETS = (
    ("log_straight", "log_straight_squared", "log_minutes"),
    ("log_fare", "log_fare_squared", "log_minutes"),
    ("log_minutes",),
)
# Only the standard tariff is metered by distance.
_METERED = "ratecodeid = 1 AND fare_amount BETWEEN 2 AND 300"
_HAS_DISTANCE = f"trip_distance > 0 AND {all_finite('trip_distance')}"


@dataclass(frozen=True)
class DistanceModel:
    """Regression model for log trip distance."""

    log_miles: LinearModel

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``estimated_distance`` to trips with positive duration, ignoring ``trip_distance``."""
        clamped = clamp(
            self.log_miles.sql,
            math.log(MIN_DISTANCE_MILES),
            math.log(MAX_DISTANCE_MILES),
        )
        estimate = expr(f"exp({clamped}) AS estimated_distance")
        return _with_features(trips).select(*trips.columns, estimate)


def fit_distance_model(trips: DataFrame) -> DistanceModel:
    """Fit the model on trips with a finite, positive distance."""
    training = _with_features(trips.filter(_HAS_DISTANCE)).withColumn(
        "target", ln("trip_distance")
    )
    return DistanceModel(fit_linear(training, "target", _FEATURE_SETS, usual_error=0.1))


def impute_distances(trips: DataFrame, cutoff: str) -> DataFrame:
    """Impute missing or non-positive distances for otherwise valid trips.

    The model is trained on trips before the cutoff date. Later trips with a known distance are
    also estimated, as ``holdout`` rows, to gauge the accuracy of the ``imputed`` rows.
    """
    non_distance_rules = [
        rule for rule in TRIP_RULES if not rule.name.startswith("trip_distance")
    ]
    valid = billed_trips(clean_trips(trips, non_distance_rules))
    is_before_cutoff = col("pickup_ts") < lit(cutoff).cast("timestamp")
    model = fit_distance_model(valid.filter(is_before_cutoff))

    row_kind = when(
        expr("trip_distance IS NULL OR trip_distance <= 0"), "imputed"
    ).when(expr(_HAS_DISTANCE) & ~is_before_cutoff, "holdout")
    estimated = model.predict(
        valid.withColumn("row_kind", row_kind).filter("row_kind IS NOT NULL")
    )
    result = estimated.select(
        "row_kind",
        "vendorid",
        "pickup_ts",
        "dropoff_ts",
        "total_amount",
        "trip_distance",
        "estimated_distance",
    )
    return result if model.log_miles.formulas else result.limit(0)


def _with_features(trips: DataFrame) -> DataFrame:
    # Identical endpoints indicate a round trip or a stuck GPS, so they cannot predict distance.
    straight_distance = nullif(straight_line_miles(SERVICE_AREA), lit(0.0))
    return trips.withColumns(
        {
            "log_straight": ln(straight_distance + 0.1),
            "log_fare": expr(f"if({_METERED}, ln(fare_amount), NULL)"),
            "log_minutes": ln("trip_duration_min"),
        }
    ).selectExpr(
        "*",
        "log_straight * log_straight AS log_straight_squared",
        "log_fare * log_fare AS log_fare_squared",
    )
