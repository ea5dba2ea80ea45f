"""Tests for models against holdout trips, reference solvers and injected patterns."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, xxhash64

from tests.builders import PICKUP, make_trip, make_typed_df
from tests.comparison import assert_same_rows, collect_column, rows
from tripstrata.models.anomalies import fit_anomaly_model
from tripstrata.models.demand import forecast_demand
from tripstrata.models.distances import impute_distances
from tripstrata.models.durations import predict_later_trips
from tripstrata.models.rule_mining import mine_candidates, suggest_rules
from tripstrata.operators.rulebook import Rulebook, load_rulebook, violation_report
from tripstrata.operators.rules import Rule
from tripstrata.plans import analytics, stages, user_rules
from tripstrata.plans.inputs import clean_typed_trips
from tripstrata.sources.dataset import read_table
from tripstrata.trips.screening import clean_trips, with_trip_times

CUTOFF = "2024-03-01"


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def in_area(trips: pd.DataFrame, prefix: str) -> pd.Series:
    return trips[f"{prefix}_longitude"].between(-42, -41) & trips[
        f"{prefix}_latitude"
    ].between(36, 37)


def metered_trips(count: int) -> list[dict]:
    """Generate synthetic trips that follow one tariff exactly, with tips only on card payments."""
    rng, trips = random.Random(0), []
    for _ in range(count):
        miles = rng.lognormvariate(1, 0.5)
        payment_type = rng.choice([1, 2])
        fare = round(3 + 2.5 * miles, 2)
        tip = round(fare * rng.uniform(0.1, 0.25), 2) if payment_type == 1 else 0.0
        pickup_latitude = 36.5 + rng.gauss(0, 0.03)
        values = {
            "trip_distance": miles,
            "pickup_latitude": pickup_latitude,
            "dropoff_latitude": pickup_latitude + rng.choice([-1, 1]) * miles / 90,
            "payment_type": payment_type,
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": fare + tip + 1.3,
        }
        trips.append(make_trip(minutes=miles * rng.uniform(4, 6), **values))
    return trips


def test_tariffs_match_least_squares_solver(spark, data_dir):
    trips = as_pandas(clean_typed_trips(spark, data_dir)).query(
        "trip_duration_min <= 120 and trip_distance <= 50 and 0 < fare_amount <= 500"
    )
    months = trips.pickup_ts.map(lambda pickup: pickup.date().replace(day=1))
    fitted = {
        row[:2]: row[2:] for row in rows(analytics.fare_tariff_fit(spark, data_dir))
    }
    groups = {
        key: g for key, g in trips.groupby([months, "ratecodeid"]) if len(g) >= 30
    }
    assert fitted.keys() == groups.keys()
    for key, group in groups.items():
        design_matrix = np.column_stack(
            [np.ones(len(group)), group.trip_distance, group.trip_duration_min]
        )
        coefficients = np.linalg.lstsq(design_matrix, group.fare_amount)[0]
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - group.fare_amount) ** 2))
        assert fitted[key] == pytest.approx(
            (len(group), *coefficients, rmse), abs=0.000051
        )


def test_duration_model_beats_median_baseline_on_holdout(spark, sample_dir):
    trips = as_pandas(clean_typed_trips(spark, sample_dir))
    trips = trips[in_area(trips, "pickup") & in_area(trips, "dropoff")]
    train = trips[trips.pickup_ts < CUTOFF]
    holdout = as_pandas(analytics.trip_duration_model(spark, sample_dir))
    assert len(holdout) == len(trips) - len(train)
    mae = (holdout.predicted_min - holdout.trip_duration_min).abs().mean()
    baseline_mae = (
        (train.trip_duration_min.median() - holdout.trip_duration_min).abs().mean()
    )
    assert mae <= 0.6 * baseline_mae


def test_duration_predictions_have_no_target_leakage(spark, odd_dir):
    clean = clean_typed_trips(spark, odd_dir)
    altered = clean.withColumn(
        "trip_duration_min", expr(f"if(pickup_ts < '{CUTOFF}', trip_duration_min, 1)")
    )
    predicted = predict_later_trips(clean, CUTOFF).drop("trip_duration_min")
    assert all(
        0 < minutes < math.inf for minutes in collect_column(predicted, "predicted_min")
    )
    assert_same_rows(
        predicted, rows(predict_later_trips(altered, CUTOFF), *predicted.columns)
    )


def test_distance_imputation_is_accurate_on_holdout(spark, sample_dir):
    result = as_pandas(analytics.distance_imputation(spark, sample_dir))
    holdout = result[result.row_kind == "holdout"]
    assert (
        holdout.estimated_distance / holdout.trip_distance - 1
    ).abs().median() <= 0.1


def test_distance_imputation_covers_eligible_trips_without_target_leakage(
    spark, odd_dir
):
    trips = read_table(spark, odd_dir, "trips_typed")
    expected_kinds = []
    trip_rows = rows(
        with_trip_times(trips),
        "pickup_ts",
        "trip_duration_min",
        "trip_distance",
        "total_amount",
    )
    for pickup, minutes, miles, total in trip_rows:
        if (
            minutes
            and 0 < minutes <= 360
            and total is not None
            and 0 <= total < math.inf
        ):
            if miles is None or miles <= 0:
                expected_kinds.append(("imputed", pickup))
            elif math.isfinite(miles) and pickup >= datetime.fromisoformat(CUTOFF):
                expected_kinds.append(("holdout", pickup))

    estimated = impute_distances(trips, CUTOFF).drop("trip_distance")
    assert_same_rows(estimated.select("row_kind", "pickup_ts"), expected_kinds)
    assert all(
        0 < miles < math.inf
        for miles in collect_column(estimated, "estimated_distance")
    )
    scaled_distance = expr(
        f"trip_distance * if(tpep_pickup_datetime < '{CUTOFF}', 1, 3)"
    )
    altered = impute_distances(
        trips.withColumn("trip_distance", scaled_distance), CUTOFF
    )
    assert_same_rows(estimated, rows(altered, *estimated.columns))


@pytest.mark.parametrize("earlier", [0, 1])
def test_models_require_at_least_one_training_trip(spark, earlier):
    trips = make_typed_df(
        spark, make_trip(), *[make_trip(datetime(2024, 2, 1))] * earlier
    )
    durations = collect_column(
        predict_later_trips(clean_trips(trips), CUTOFF), "predicted_min"
    )
    assert durations == pytest.approx([15] * earlier)
    distances = collect_column(impute_distances(trips, CUTOFF), "estimated_distance")
    assert distances == pytest.approx([2.5] * earlier)


def test_pickup_clusters_summarize_nearest_trips_with_low_kmeans_cost(spark, data_dir):
    trips = as_pandas(clean_typed_trips(spark, data_dir))
    trips = trips[in_area(trips, "pickup")]
    points = trips[["pickup_longitude", "pickup_latitude"]].to_numpy()
    clusters = sorted(rows(analytics.pickup_clusters(spark, data_dir)))
    centroids = [cluster[1:3] for cluster in clusters]
    assert [cluster[0] for cluster in clusters] == list(range(1, 13))
    assert centroids == sorted(centroids)

    def squared_distances(targets) -> np.ndarray:
        return ((points[:, None] - np.array(targets)) ** 2).sum(axis=2)

    labels = squared_distances(centroids).argmin(axis=1) + 1
    for cluster_id, x, y, trip_count, avg_minutes in clusters:
        assert trip_count == (labels == cluster_id).sum() > 0
        assert avg_minutes == pytest.approx(
            trips.trip_duration_min[labels == cluster_id].mean()
        )
        assert math.dist((x, y), points[labels == cluster_id].mean(axis=0)) <= 0.001

    for seed in range(5):
        ref_centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 12, replace=False
        )
        for _ in range(30):
            ref_labels = squared_distances(ref_centroids).argmin(axis=1)
            ref_centroids = [
                points[ref_labels == label].mean(axis=0)
                for label in np.unique(ref_labels)
            ]
        cost, ref_cost = (
            squared_distances(c).min(axis=1).sum() for c in (centroids, ref_centroids)
        )
        assert cost <= 1.2 * ref_cost


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    pickup_hours = as_pandas(
        clean_typed_trips(spark, large_sample_dir)
    ).pickup_ts.dt.floor("h")
    week = as_pandas(analytics.hourly_demand_forecast(spark, large_sample_dir))

    def count_trips(hours: pd.Series) -> np.ndarray:
        return pickup_hours.value_counts().reindex(hours, fill_value=0).to_numpy()

    assert sorted(week.hour_start) == list(
        pd.date_range("2024-03-25", None, 168, "h", "UTC")
    )
    assert list(week.actual_trips) == list(count_trips(week.hour_start))
    baseline_mae = (
        (count_trips(week.hour_start - timedelta(weeks=1)) - week.actual_trips)
        .abs()
        .mean()
    )
    assert (week.forecast_trips - week.actual_trips).abs().mean() <= baseline_mae


def test_forecast_ignores_outlier_dates_outages_spikes_and_holdout_week(spark):
    daily_counts = dict.fromkeys(range(24), 10) | {-9000: 1, 5: 0, 15: 500, 25: 77}
    trips = [
        make_trip(PICKUP + timedelta(days=day))
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    week = forecast_demand(clean_trips(make_typed_df(spark, *trips)), "2024-03-25")
    for hour_start, actual, forecast in rows(week):
        assert forecast == pytest.approx(10 if hour_start.hour == PICKUP.hour else 0)
        assert actual == (77 if hour_start == PICKUP + timedelta(days=25) else 0)


def test_injected_anomalies_are_flagged_with_correct_main_signal(spark):
    normal_trips = metered_trips(600)
    base = normal_trips[0]
    injected = {
        "total": {"total_amount": base["total_amount"] + 9},
        "fare": {"fare_amount": 400.0, "total_amount": 401.3 + base["tip_amount"]},
        "speed": {"tpep_dropoff_datetime": PICKUP + timedelta(seconds=10)},
        "tip": {"tip_amount": 300.0, "total_amount": 301.3 + base["fare_amount"]},
        "distance": {"trip_distance": math.nan},
    }
    anomalies = [
        base | overrides | {"store_and_fwd_flag": signal}
        for signal, overrides in injected.items()
    ]
    incomplete = base | {
        "fare_amount": None,
        "pickup_latitude": None,
        "ratecodeid": None,
    }
    clean = clean_trips(make_typed_df(spark, *normal_trips, *anomalies, incomplete))
    flagged = fit_anomaly_model(clean).score(clean).where("is_anomalous")
    assert_same_rows(
        flagged.select("store_and_fwd_flag", "main_signal"), zip(injected, injected)
    )


def test_every_clean_trip_gets_finite_anomaly_score(spark, data_dir):
    scores = collect_column(
        analytics.trip_anomaly_scores(spark, data_dir), "anomaly_score"
    )
    assert len(scores) == clean_typed_trips(spark, data_dir).count()
    assert all(0 <= score < math.inf for score in scores)


def test_injected_patterns_are_suggested_unless_covered_by_rulebook(spark):
    normal_trips = metered_trips(2000)
    violations = [
        {"payment_type": 9},
        {"payment_type": 2, "tip_amount": 1.0},
        {"passenger_count": 77},
    ]
    trips = with_trip_times(
        make_typed_df(
            spark,
            *normal_trips,
            *(normal_trips[0] | violation for violation in violations),
        )
    )
    rulebook = Rulebook({1: Rule("crowded", "passenger_count > 6")}, {})
    suggested = dict(
        rows(suggest_rules(trips, rulebook), "rule_condition", "new_count")
    )
    assert suggested["payment_type NOT IN (1, 2)"] == 1
    assert suggested["payment_type = 2 AND tip_amount != 0"] == 1
    assert suggested["store_and_fwd_flag NOT IN ('N')"] == 0
    assert any(
        condition.startswith("trip_distance NOT BETWEEN") for condition in suggested
    )
    assert not any("passenger_count" in condition for condition in suggested)


def test_suggestions_load_as_rulebook_and_match_reported_counts(spark, data_dir):
    suggested = user_rules.rule_suggestions(spark, data_dir)
    trips = stages.timed_trips(spark, data_dir)
    rulebook = load_rulebook(
        suggested.withColumn("rule_id", xxhash64("rule_name")), trips
    )
    assert rulebook.rules and not rulebook.problems
    columns = ["rule_name", "fired_count"]
    assert_same_rows(
        violation_report(trips, rulebook).select(columns), rows(suggested, *columns)
    )


def test_rule_mining_learns_high_cardinality_codes_and_exact_flat_fares(spark):
    trips = [trip | {"vendorid": i % 120} for i, trip in enumerate(metered_trips(1200))]
    trips += [trip | {"ratecodeid": 2, "fare_amount": 152.75} for trip in trips[:600]]
    candidates = mine_candidates(with_trip_times(make_typed_df(spark, *trips)))
    conditions = {candidate.condition for candidate in candidates}
    assert f"vendorid NOT IN ({', '.join(map(str, range(120)))})" in conditions
    assert "ratecodeid = 2 AND fare_amount != 152.75" in conditions


def test_extreme_outliers_get_distinct_scores_and_baselines_are_per_rate_code(spark):
    normal_trips = metered_trips(300)
    high_toll_trips = [
        t
        | {
            "ratecodeid": 77,
            "tolls_amount": 9e4,
            "total_amount": t["total_amount"] + 9e4,
        }
        for t in normal_trips[:40]
    ]
    other_rate_trips = [trip | {"ratecodeid": 99} for trip in normal_trips[:100]]
    outliers = [
        normal_trips[0] | {"total_amount": total} for total in (1e9, 1e12, 1e200)
    ]
    clean = clean_trips(
        make_typed_df(
            spark, *normal_trips, *high_toll_trips, *other_rate_trips, *outliers
        )
    )
    flagged = fit_anomaly_model(clean).score(clean).where("is_anomalous")
    scores = collect_column(flagged.orderBy("total_amount"), "anomaly_score")
    assert len(scores) == 3 and scores[0] < scores[1] < scores[2]
