"""Predict trip duration using only the pickup time and the pickup and dropoff locations.

Log duration is modelled by a robust regression on straight-line distance, plus a traffic effect
for each hour of the day, estimated separately for weekdays and weekends.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, ln

from tripstrata.functions.sql import array_literal, clamp
from tripstrata.operators.regression import LinearModel, fit_linear
from tripstrata.trips.positions import (
    DROPOFF,
    PICKUP,
    SERVICE_AREA,
    straight_line_miles,
    is_within_area,
)
from tripstrata.trips.screening import MAX_DURATION_MIN

_PERIODS = 48
# Shrink each period's effect toward zero by adding this many zero-residual pseudo-observations.
_PRIOR_TRIPS = 3


@dataclass(frozen=True)
class DurationModel:
    """A regression on distance, plus hourly traffic effects for weekdays and weekends."""

    curve: LinearModel
    traffic: tuple[float, ...]

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_min``; null outside the service area or if no model could be fitted."""
        log_minutes = f"{self.curve.sql} + {array_literal(self.traffic)}[period]"
        minutes = (
            f"exp({clamp(log_minutes, math.log(1 / 60), math.log(MAX_DURATION_MIN))})"
        )
        return _with_features(trips).select(
            *trips.columns, expr(minutes).alias("predicted_min")
        )


def fit_duration_model(trips: DataFrame) -> DurationModel:
    """Fit the model on clean trips that start and end in the service area."""
    training = _with_features(trips.filter(is_within_area(SERVICE_AREA)))
    training = training.withColumn("log_minutes", ln("trip_duration_min"))
    features = [("log_miles", "log_miles_squared")]
    curve = fit_linear(training, "log_minutes", features, usual_error=0.3, passes=2)

    residual = clamp(f"log_minutes - {curve.sql}", -1.0, 1.0)
    effect = expr(f"sum({residual}) / (count(*) + {_PRIOR_TRIPS})")
    effects = dict(training.groupBy("period").agg(effect).collect())
    return DurationModel(
        curve, tuple(effects.get(period, 0.0) for period in range(_PERIODS))
    )


def predict_later_trips(trips: DataFrame, cutoff: str) -> DataFrame:
    """Train on trips picked up before ``cutoff`` and predict the rest within the service area."""
    is_before_cutoff = col("pickup_ts") < lit(cutoff).cast("timestamp")
    holdout = trips.filter(~is_before_cutoff & is_within_area(SERVICE_AREA))
    model = fit_duration_model(trips.filter(is_before_cutoff))
    predicted = model.predict(
        holdout.select("pickup_ts", *PICKUP, *DROPOFF, "trip_duration_min")
    )
    return predicted if model.curve.formulas else predicted.limit(0)


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "log_miles", ln(straight_line_miles(SERVICE_AREA) + 0.1)
    ).selectExpr(
        "*",
        "log_miles * log_miles AS log_miles_squared",
        "hour(pickup_ts) + if(weekday(pickup_ts) >= 5, 24, 0) AS period",
    )
