"""Tests that monetary sums of extreme synthetic amounts are exact or null, never partial."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import make_correction, make_df, make_trip, make_typed_df
from tests.comparison import assert_same_rows, rows
from tripstrata.schema import CHARGE_COLUMNS, CORRECTION_SCHEMA
from tripstrata.trips.corrections import restatement
from tripstrata.trips.reconciliation import reconcile_layers
from tripstrata.trips.scorecards import fare_total_mismatch
from tripstrata.trips.screening import split_trips
from tripstrata.trips.summaries import daily_summary


@pytest.mark.parametrize("huge", [1e23, 1e300])
def test_sum_overflow_returns_null(spark, huge):
    trips = make_typed_df(
        spark, make_trip(vendorid=2, total_amount=huge), make_trip(total_amount=5.0)
    )
    clean, quarantine = split_trips(trips)
    report = reconcile_layers(trips, clean, quarantine, daily_summary(clean))
    assert rows(report, "bronze_amount", "quarantined_amount", "balanced") == [
        (None, 0, None)
    ]
    corrections = make_df(
        spark, [make_correction(1, total_amount=7.25)], CORRECTION_SCHEMA
    )
    assert rows(restatement(trips, corrections)) == [
        (date(2024, 3, 1), 2, 2, None, None, Decimal("2.25"))
    ]


def test_mismatched_cents_are_summed_exactly(spark):
    zero_charges = dict.fromkeys(CHARGE_COLUMNS, 0.0)
    totals = [(1, 1e14), *[(1, 0.01)] * 5, (2, 1e300), (2, -0.03)]
    trips = make_typed_df(
        spark,
        *(
            make_trip(vendorid=vendor_id, total_amount=total, **zero_charges)
            for vendor_id, total in totals
        )
    )
    expected = [(1, 6, 0, 6, 10**16 + 5, 0), (2, 2, 0, 2, None, 3)]
    assert_same_rows(fare_total_mismatch(trips), expected)
