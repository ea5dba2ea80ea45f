"""Test the error bounds and ordering guarantees of approximate or nondeterministic queries."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests.comparison import collect_column, rows
from tripstrata.plans import analytics, chain, inspection, quality, refresh, stages
from tripstrata.plans.inputs import clean_typed_trips
from tripstrata.schema import TRIP_COLUMNS
from tripstrata.sources.dataset import read_table
from tripstrata.trips.screening import MEASURES, quarantined_trips


def test_preview_returns_thirty_invalid_trips(spark, data_dir):
    preview_counts = Counter(rows(inspection.invalid_trip_preview(spark, data_dir)))
    assert preview_counts.total() == 30
    assert preview_counts <= Counter(
        rows(inspection.invalid_trip_details(spark, data_dir))
    )


@pytest.mark.parametrize("dataset", ["large_sample_dir", "odd_dir"])
def test_approx_percentiles_are_within_rank_error(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    groups = defaultdict(list)
    for pickup_ts, *values in rows(
        clean_typed_trips(spark, data_dir), "pickup_ts", *MEASURES
    ):
        for measure, value in zip(MEASURES, values):
            if math.isfinite(value):
                groups[pickup_ts.date(), measure].append(value)

    result = rows(analytics.approx_daily_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(v) for key, v in groups.items()
    }
    for day, measure, n, *estimates in result:
        values = sorted(groups[day, measure])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * n), 1)
            max_rank = min(math.ceil((quantile + 0.002) * n + 1), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    non_null_values = defaultdict(list)
    for *values, source_file in rows(read_table(spark, data_dir, "trips_text")):
        for name, value in zip(TRIP_COLUMNS, values):
            for group_key in (source_file, None):
                non_null_values[group_key, name] += [] if value is None else [value]

    result = rows(quality.approx_distinct_by_file(spark, data_dir))
    assert Counter(row[:2] for row in result) == Counter(non_null_values.keys())
    for source_file, name, count, estimate in result:
        assert count == len(non_null_values[source_file, name])
        assert estimate == pytest.approx(
            len(set(non_null_values[source_file, name])), rel=0.05, abs=2
        )


def test_review_sample_is_stratified_by_reason_and_representative(spark, data_dir):
    sample_df = quality.quarantine_review_sample(spark, data_dir)
    quarantine_df = quarantined_trips(read_table(spark, data_dir, "trips_typed"))
    population = defaultdict(list)
    sampled = defaultdict(list)
    for reasons, *values in rows(
        quarantine_df, "invalid_reasons", *sample_df.columns[2:]
    ):
        for reason in reasons:
            population[reason].append(values)
    for reason, population_size, *values in rows(sample_df):
        assert population_size == len(population[reason])
        sampled[reason].append(values)

    for reason, trips in population.items():
        assert len(sampled[reason]) == min(len(trips), 100)
        assert _to_multiset(sampled[reason]) <= _to_multiset(trips)
        population_times, sample_times = (
            sorted(trip[1] or datetime.max for trip in group)
            for group in (trips, sampled[reason])
        )
        for time in population_times:
            population_cdf = bisect_left(population_times, time) / len(population_times)
            assert bisect_left(sample_times, time) / len(sample_times) == pytest.approx(
                population_cdf, abs=0.25
            )


def _to_multiset(trips: list[list]) -> Counter:
    """Count rows by their repr so that NaNs compare equal. Adding 0.0 normalizes negative zero."""
    return Counter(
        repr([v + 0.0 if isinstance(v, float) else v for v in trip]) for trip in trips
    )


@pytest.mark.parametrize(
    "query, name",
    [
        (chain.gold_daily_metrics, "pickup_date"),
        (refresh.gold_daily_summary, "trip_date"),
        (refresh.full_refresh, "trip_date"),
        (inspection.invalid_by_date, "pickup_date"),
        (stages.trips_per_date, "trip_date"),
    ],
)
def test_dates_are_sorted_ascending_with_nulls_first(spark, odd_dir, query, name):
    dates = collect_column(query(spark, odd_dir), name)
    assert dates == sorted(dates, key=lambda day: (day is not None, day))


@pytest.mark.parametrize(
    "query, name",
    [
        (refresh.gold_vendor_payment_summary, "total_revenue"),
        (refresh.invalid_reason_counts, "invalid_count"),
        (inspection.first_reason_counts, "count"),
        (stages.busiest_vendors, "count"),
    ],
)
def test_metrics_are_sorted_descending_with_nan_first(spark, odd_dir, query, name):
    values = collect_column(query(spark, odd_dir), name)
    sort_keys = [(True, 0) if math.isnan(value) else (False, value) for value in values]
    assert sort_keys == sorted(sort_keys, reverse=True)
