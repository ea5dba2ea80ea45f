"""Test audit and screening validation on synthetic edge cases, including where they disagree."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import make_bronze_df, make_bronze_trip, make_trip, make_typed_df
from tests.comparison import assert_same_rows, collect_column, rows
from tripstrata.operators.rules import Rule
from tripstrata.schema import TRIP_COLUMNS
from tripstrata.session import session_settings
from tripstrata.sources.dataset import read_table
from tripstrata.trips import audit, screening
from tripstrata.trips.summaries import daily_metrics

MISSING_PICKUP_REASONS = ["pickup_ts_parse_fail", "duration_null"]


def dropoff_at(time_of_day: str) -> dict:
    return {"tpep_dropoff_datetime": f"2024-03-01 {time_of_day}"}


# (overrides for a trip that starts at 10:00, audit validity, audit reason, screening reasons)
EDGE_CASES = [
    ({}, True, None, []),
    ({"trip_distance": "0.90"}, False, "non_positive_distance", []),
    ({"total_amount": "-0.50"}, True, None, ["total_amount_lt_0"]),
    ({"total_amount": "-5.00"}, False, "negative_amount", ["total_amount_lt_0"]),
    ({"total_amount": "0.00"}, True, None, []),
    (dropoff_at("10:00:00"), False, "non_positive_duration", ["duration_le_0"]),
    (dropoff_at("09:55:00"), False, "non_positive_duration", ["duration_le_0"]),
    (dropoff_at("16:00:00"), True, None, []),
    (dropoff_at("16:00:01"), False, "duration_gt_6h", ["duration_gt_6hr"]),
    (
        {"tpep_pickup_datetime": None},
        False,
        "missing_timestamp",
        ["pickup_dt_null", *MISSING_PICKUP_REASONS],
    ),
    (
        {"tpep_pickup_datetime": "not-a-date"},
        False,
        "missing_timestamp",
        MISSING_PICKUP_REASONS,
    ),
    (
        {"tpep_dropoff_datetime": None},
        False,
        "missing_timestamp",
        ["dropoff_dt_null", "dropoff_ts_parse_fail", "duration_null"],
    ),
    ({"tpep_pickup_datetime": "2024-03-01T10:00:00"}, False, "missing_timestamp", []),
    ({"trip_distance": None}, None, None, ["trip_distance_null"]),
    ({"total_amount": None}, None, None, ["total_amount_null"]),
    (
        {"trip_distance": None, "total_amount": "-5.00"},
        False,
        "negative_amount",
        ["trip_distance_null", "total_amount_lt_0"],
    ),
    (
        dropoff_at("10:00:00") | {"trip_distance": "0.00", "total_amount": "-5.00"},
        False,
        "non_positive_duration",
        ["duration_le_0", "trip_distance_le_0", "total_amount_lt_0"],
    ),
    ({"total_amount": "NaN"}, None, None, []),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def edge_trips(spark, request):
    trips = (
        make_bronze_trip(**case[0], _source_file=str(i))
        for i, case in enumerate(EDGE_CASES)
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield make_bronze_df(spark, *trips)


def test_audit_returns_nullable_validity_and_first_failure_reason(edge_trips):
    audited = audit.audit_trips(edge_trips).select(
        "_source_file", "is_valid_trip", "invalid_reason"
    )
    assert_same_rows(
        audited, [(str(i), *case[1:3]) for i, case in enumerate(EDGE_CASES)]
    )


def test_screening_lists_all_rule_violations(edge_trips):
    clean, quarantine = screening.split_trips(edge_trips)
    expected = [(str(i), case[3]) for i, case in enumerate(EDGE_CASES)]
    assert_same_rows(
        clean.select("_source_file"), [(i,) for i, reasons in expected if not reasons]
    )
    assert_same_rows(
        quarantine.select("_source_file", "invalid_reasons", "is_valid"),
        [(i, reasons, False) for i, reasons in expected if reasons],
    )
    assert {"invalid_reasons", "is_valid"}.isdisjoint(clean.columns)


def test_audit_matches_column_names_case_insensitively(spark):
    bronze = make_bronze_df(spark, make_bronze_trip())
    uppercase_df = bronze.toDF(*(name.upper() for name in bronze.columns))
    assert rows(audit.audit_trips(uppercase_df), "vendorid", "is_valid_trip") == [
        (1, True)
    ]


def test_exact_types_preserve_fractional_distances_and_amounts(spark):
    bronze = make_bronze_df(
        spark,
        make_bronze_trip(trip_distance=".90"),
        make_bronze_trip(total_amount="-0.50"),
    )
    valid = audit.valid_trips(audit.audit_trips(bronze, audit.EXACT_NUMBER_TYPES))
    assert rows(daily_metrics(valid)) == [
        (date(2024, 3, 1), 1, Decimal("12.80"), 12.8, 0.9, 15.0)
    ]


def test_trip_spanning_midnight_is_assigned_to_pickup_date(spark):
    overnight_trip = make_bronze_trip(
        tpep_pickup_datetime="2024-03-01 23:50:00",
        tpep_dropoff_datetime="2024-03-02 00:10:00",
    )
    assert collect_column(
        audit.audit_trips(make_bronze_df(spark, overnight_trip)), "pickup_date"
    ) == [date(2024, 3, 1)]


def test_custom_rule_can_reject_nan(spark):
    rules = [*screening.TRIP_RULES, Rule("total_nan", "isnan(total_amount)")]
    trips = make_typed_df(spark, make_trip(), make_trip(total_amount=float("nan")))
    assert collect_column(
        screening.quarantined_trips(trips, rules), "invalid_reasons"
    ) == [["total_nan"]]


def test_union_of_clean_and_quarantined_trips_equals_input(spark, data_dir):
    trips = read_table(spark, data_dir, "trips_typed")
    clean, quarantine = screening.split_trips(trips)
    assert_same_rows(
        trips, rows(clean, *TRIP_COLUMNS) + rows(quarantine, *TRIP_COLUMNS)
    )
    assert screening.quarantined_trips(clean).isEmpty()
