"""Test physical plans for column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from tripstrata.plans import analytics, inspection, quality, stages, user_rules
from tripstrata.plans.inputs import clean_typed_trips
from tripstrata.trips.summaries import summarise_days

VALIDATED_COLUMNS = {
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "total_amount",
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def daily_figures(spark, data_dir):
    return summarise_days(clean_typed_trips(spark, data_dir))


@pytest.mark.parametrize(
    "query, more_columns",
    [
        (daily_figures, set()),
        (inspection.first_reason_counts, set()),
        (inspection.source_file_scorecard, {"_source_file"}),
        (quality.vendor_quality_scorecard, {"vendorid"}),
        (analytics.revenue_rollup, {"vendorid", "payment_type"}),
        (analytics.fare_tariff_fit, {"ratecodeid", "fare_amount"}),
    ],
)
def test_single_scan_reads_only_required_columns(plan_of, query, more_columns):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(query))
    assert set(re.findall(r"(\w+):", read_schema)) == VALIDATED_COLUMNS | more_columns


def test_rules_on_source_columns_are_pushed_down(plan_of):
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan_of(clean_typed_trips))
    assert all(f"IsNotNull({name})" in pushed_filters for name in VALIDATED_COLUMNS)


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (clean_typed_trips, 0),
        (stages.valid_text_trips, 0),
        (user_rules.rules_tag_trips, 0),
        (inspection.decimal_typed_silver, 0),
        (daily_figures, 1),
        (inspection.cast_loss_report, 1),
        (quality.duration_limit_sensitivity, 1),
        (analytics.fare_tariff_fit, 1),
    ],
)
def test_number_of_shuffles(plan_of, query, shuffles):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(query))) == shuffles


def test_timestamp_string_is_parsed_once_across_checks(plan_of):
    plan = plan_of(inspection.invalid_trip_details)
    assert len(re.findall(r"RLIKE\(tpep_pickup_datetime", plan)) == 1
