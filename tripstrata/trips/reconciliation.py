"""Daily data quality gate and reconciliation across the bronze, silver and gold layers."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tripstrata.functions.numbers import MONEY_TYPE, as_money, strict_sum
from tripstrata.functions.sql import named_exprs
from tripstrata.trips.screening import (
    TRIP_DATE,
    prepare_for_validation,
    with_clean_flag,
    with_trip_date,
)
from tripstrata.trips.summaries import DAILY_SUMMARY_METRICS, METRICS

QUALITY_GATE_METRICS = ("row_count", "quarantined_count", "quarantined_share")


def evaluate_daily_quality_gate(trips: DataFrame, max_share: float = 0.1) -> DataFrame:
    """Compute the quarantined share, summary metrics and ``published`` flag for each date.

    Trips without a pickup timestamp are all quarantined, so the null date is never published.
    """
    numerator, denominator = Fraction(str(max_share)).as_integer_ratio()
    published_expr = f"quarantined_count * {denominator} <= row_count * {numerator} AND trip_count > 0"
    return (
        with_trip_date(with_clean_flag(trips))
        .groupBy(TRIP_DATE)
        .agg(
            *named_exprs(
                row_count="count(*)",
                quarantined_count="count_if(NOT is_clean)",
                quarantined_share="count_if(NOT is_clean) / count(*)",
                **{
                    name: f"{METRICS[name]} FILTER (WHERE is_clean)"
                    for name in DAILY_SUMMARY_METRICS
                },
            )
        )
        .withColumn("published", expr(published_expr))
    )


def reconcile_layers(
    bronze: DataFrame, clean: DataFrame, quarantine: DataFrame, summary: DataFrame
) -> DataFrame:
    """Reconcile daily row counts and amounts across layers, setting ``balanced`` if they match.

    Dates from every table are included, so trips missing from bronze are detected too. Sums that
    overflow their column type are null, as is ``balanced`` if it cannot then be determined.
    """
    layers = {
        "bronze": prepare_for_validation(bronze),
        "clean": clean,
        "quarantined": quarantine,
    }
    layer_totals = [
        _aggregate_layer_totals(trips, layer) for layer, trips in layers.items()
    ]
    layer_totals.append(summary.selectExpr(TRIP_DATE, "trip_count AS gold_trips"))
    count_columns = [*(f"{layer}_rows" for layer in layers), "gold_trips"]
    amount_columns = [f"{layer}_amount" for layer in layers]

    def add_missing_columns(df: DataFrame) -> DataFrame:
        missing_columns = [
            name for name in (*count_columns, *amount_columns) if name not in df.columns
        ]
        return df.withColumns(dict.fromkeys(missing_columns, lit(0)))

    balanced_expr = """
        clean_rows + quarantined_rows = bronze_rows
        AND clean_amount + quarantined_amount = bronze_amount
        AND gold_trips = clean_rows"""
    return (
        reduce(DataFrame.unionByName, map(add_missing_columns, layer_totals))
        .groupBy(TRIP_DATE)
        .agg(
            *named_exprs(
                **{name: f"sum({name})" for name in count_columns},
                **{
                    name: f"try_cast({strict_sum(name)} AS {MONEY_TYPE})"
                    for name in amount_columns
                },
            )
        )
        .withColumn("balanced", expr(balanced_expr))
    )


def _aggregate_layer_totals(trips: DataFrame, layer: str) -> DataFrame:
    row_count = count("*")
    amount_sum = expr(strict_sum("amount"))
    amounts_df = trips.withColumn("amount", as_money("total_amount"))
    by_date = with_trip_date(amounts_df).groupBy(TRIP_DATE)
    return by_date.agg(
        row_count.alias(f"{layer}_rows"), amount_sum.alias(f"{layer}_amount")
    )
