"""Anomaly scoring for clean trips, based on their distance, duration, charges and positions.

Each signal is derived from trip values, such as fare relative to trip length. A signal's deviation
is its absolute robust z-score against the median of trips with the same rate code. The anomaly
score combines all deviations and is reported with the signal that contributes most.
"""

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tripstrata.functions.geo import equirectangular_miles
from tripstrata.functions.sql import array_literal, clamp, literal, named_exprs
from tripstrata.operators.columns import with_columns_once
from tripstrata.operators.joins import lookup_join
from tripstrata.operators.quantiles import (
    count_column_values,
    low_cardinality_values_at_ranks,
    quantile_rank_sql,
)
from tripstrata.operators.regression import LinearModel, fit_linear
from tripstrata.schema import CHARGE_COLUMNS
from tripstrata.sources.scratch import materialize
from tripstrata.trips.positions import (
    DROPOFF,
    PICKUP,
    SERVICE_AREA,
    straight_line_miles,
)

ANOMALY_THRESHOLD = 10.0
MIN_GROUP_TRIPS = 30

_IQR_PER_STDDEV = 1.349
# Deviations above this are log-scaled, which keeps their squares finite and preserves ordering.
_LINEAR_DEVIATION = 250
_LARGEST_DOUBLE = literal(sys.float_info.max)


@dataclass(frozen=True)
class Signal:
    """A named SQL expression, with a minimum spread for when its values are nearly constant."""

    name: str
    sql: str
    least_spread: float


# asinh is a log-like transform that also handles zero and negative amounts.
SIGNALS = (
    Signal("distance", "ln(trip_distance)", 0.25),
    Signal("speed", "ln(trip_distance / trip_duration_min)", 0.1),
    Signal("detour", "ln((trip_distance + 0.25) / (straight_miles + 0.25))", 0.1),
    Signal("fare", "asinh(fare_amount) - asinh(expected_fare)", 0.1),
    Signal("tip", "asinh(tip_amount / (abs(fare_amount) + 1))", 0.1),
    Signal("tolls", "asinh(tolls_amount)", 1.0),
    Signal("surcharges", "asinh(extra + mta_tax + improvement_surcharge)", 0.25),
    Signal("total", f"asinh(total_amount - ({' + '.join(CHARGE_COLUMNS)}))", 0.05),
    Signal("pickup_position", "log1p(pickup_from_centre)", 0.25),
    Signal("dropoff_position", "log1p(dropoff_from_centre)", 0.25),
)
_SIGNAL_NAMES = [signal.name for signal in SIGNALS]


@dataclass(frozen=True)
class AnomalyModel:
    """An expected-fare model and each signal's median and spread, per rate code and overall."""

    fare: LinearModel
    norms: DataFrame
    overall: dict[str, tuple[float, float]]

    def score(
        self, trips: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        """Add ``anomaly_score``, ``main_signal`` and ``is_anomalous``.

        Scores above ``ANOMALY_THRESHOLD`` are flagged as anomalous. Null signals contribute
        nothing. NaN or infinite signals count as the maximum deviation.
        """

        def build_deviation_sql(signal: Signal) -> str:
            name = signal.name
            median, spread = map(literal, self.overall.get(name, (0.0, 0.0)))
            scale = (
                f"greatest(coalesce({name}_spread, {spread}), {signal.least_spread})"
            )
            z_score = (
                f"abs({name}_signal - coalesce({name}_median, {median})) / {scale}"
            )
            return f"least(coalesce({z_score}, 0), {_LARGEST_DOUBLE}) AS {name}_raw"

        limit = _LINEAR_DEVIATION
        deviations = {
            f"{n}_off": expr(
                f"if({n}_raw > {limit}, {limit} * (1 + ln({n}_raw / {limit})), {n}_raw)"
            )
            for n in _SIGNAL_NAMES
        }
        columns_sql = ", ".join(deviations)
        max_index = f"int(array_position(array({columns_sql}), array_max(array({columns_sql}))))"
        with_baselines = lookup_join(trips, self.norms, ["ratecodeid"], "left")
        z_scores = _with_signals(with_baselines, self.fare).selectExpr(
            "*", *map(build_deviation_sql, SIGNALS)
        )
        return (
            with_columns_once(z_scores, deviations)
            .select(
                *trips.columns,
                *named_exprs(
                    anomaly_score=f"sqrt({' + '.join(f'{col} * {col}' for col in deviations)})",
                    main_signal=f"element_at({array_literal(_SIGNAL_NAMES)}, {max_index})",
                ),
            )
            .withColumn("is_anomalous", F.col("anomaly_score") > ANOMALY_THRESHOLD)
        )


def fit_anomaly_model(
    trips: DataFrame, min_group_trips: int = MIN_GROUP_TRIPS
) -> AnomalyModel:
    """Fit baseline statistics on clean trips, which may themselves contain anomalies.

    Each rate code gets its own baseline. Trips with no rate code, or whose code has fewer than
    ``min_group_trips`` values for a signal, fall back to the overall baseline.
    """
    metered = trips.filter("trip_distance <= 100 AND fare_amount BETWEEN 0 AND 1000")
    features = [("trip_distance", "trip_duration_min")]
    fare_model = fit_linear(metered, "fare_amount", features, usual_error=1.0)

    # Clamping and rounding to three decimals limits each signal to 50,001 distinct values.
    round_exprs = {
        n: f"rint({clamp(f'{n}_signal', -25.0, 25.0)} * 1e3) / 1e3"
        for n in _SIGNAL_NAMES
    }
    rounded = _with_signals(trips, fare_model).select(
        "ratecodeid", *named_exprs(**round_exprs)
    )
    counts_by_code = count_column_values(
        rounded, ["ratecodeid"], _SIGNAL_NAMES, "signal"
    )
    # From here on, a null rate code represents the rollup over all trips.
    counts = (
        counts_by_code.filter("value IS NOT NULL")
        .withColumn(
            "ratecodeid", expr("explode(array_distinct(array(ratecodeid, NULL)))")
        )
        .groupBy("ratecodeid", "signal", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    ranks = {
        "lower": quantile_rank_sql(0.25),
        "median": quantile_rank_sql(0.5),
        "upper": quantile_rank_sql(0.75),
    }
    quartiles = materialize(
        low_cardinality_values_at_ranks(counts, ["ratecodeid", "signal"], ranks)
    ).withColumn("spread", expr(f"(upper - lower) / {_IQR_PER_STDDEV}"))
    overall = quartiles.filter("ratecodeid IS NULL").collect()
    pivot_exprs = {
        f"{name}_{stat}": f"max(if(signal = '{name}', {stat}, NULL))"
        for name in _SIGNAL_NAMES
        for stat in ("median", "spread")
    }
    baselines = (
        quartiles.filter(f"ratecodeid IS NOT NULL AND total >= {min_group_trips}")
        .groupBy("ratecodeid")
        .agg(*named_exprs(**pivot_exprs))
    )
    return AnomalyModel(
        fare_model, baselines, {row.signal: (row.median, row.spread) for row in overall}
    )


def _with_signals(trips: DataFrame, fare_model: LinearModel) -> DataFrame:
    centre = ("centre_longitude", "centre_latitude")
    return (
        trips.withColumns(dict(zip(centre, map(lit, SERVICE_AREA.centre))))
        .withColumns(
            {
                "expected_fare": expr(fare_model.sql),
                "straight_miles": straight_line_miles(SERVICE_AREA),
                "pickup_from_centre": equirectangular_miles(*centre, *PICKUP),
                "dropoff_from_centre": equirectangular_miles(*centre, *DROPOFF),
            }
        )
        .selectExpr(
            "*", *(f"{signal.sql} AS {signal.name}_signal" for signal in SIGNALS)
        )
    )
