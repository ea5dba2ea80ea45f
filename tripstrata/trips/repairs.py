"""Repair swapped timestamps and missing totals using values from the same record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size, struct

from tripstrata.functions.sql import all_finite, labels_where
from tripstrata.operators.rules import (
    REASONS_COLUMN,
    IS_VALID_COLUMN,
    Rule,
    passes_all_rules,
)
from tripstrata.schema import CHARGE_COLUMNS, TIME_COLUMNS
from tripstrata.trips.screening import TRIP_RULES, with_trip_times

_TIMES_SWAPPED = "dropoff_ts < pickup_ts"
_TOTAL_MISSING = f"total_amount IS NULL AND {all_finite(*CHARGE_COLUMNS)}"


def repair_trips(quarantine_df: DataFrame) -> DataFrame:
    """Fix swapped timestamps and recompute missing totals, listing each fix in ``repairs``."""
    pickup, dropoff = TIME_COLUMNS
    total_expr = " + ".join(CHARGE_COLUMNS)
    repair_labels = labels_where(
        [("swap_times", _TIMES_SWAPPED), ("rebuild_total", _TOTAL_MISSING)]
    )
    repaired_df = quarantine_df.drop(REASONS_COLUMN, IS_VALID_COLUMN).withColumns(
        {
            pickup: expr(f"if({_TIMES_SWAPPED}, {dropoff}, {pickup})"),
            dropoff: expr(f"if({_TIMES_SWAPPED}, {pickup}, {dropoff})"),
            "total_amount": expr(
                f"if({_TOTAL_MISSING}, round({total_expr}, 2), total_amount)"
            ),
            "repairs": repair_labels,
        }
    )
    return with_trip_times(repaired_df)


def split_recoverable(
    quarantine_df: DataFrame, rules: Sequence[Rule] = TRIP_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return the repaired trips that now pass validation, and the remaining trips unchanged."""
    repaired_df = repair_trips(quarantine_df.withColumn("original", struct("*")))
    is_recovered = passes_all_rules(rules) & (size("repairs") > 0)
    return repaired_df.filter(is_recovered).drop("original"), repaired_df.filter(
        ~is_recovered
    ).select("original.*")
