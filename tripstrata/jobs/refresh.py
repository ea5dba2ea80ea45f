"""Strict full refresh: a drop folder to typed bronze, validated silver and two gold summaries.

Every table is fully overwritten. Downstream tables are built only from stored tables, so the CSV
files are parsed only for bronze, and a run that fails at any stage can be recovered by rerunning.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators.columns import lowercase_column_names
from tripstrata.operators.rules import Rule, invalid_reason_counts
from tripstrata.session import run_together
from tripstrata.sources.csv_files import read_csv_dir
from tripstrata.sources.layers import rebalance_for_write, read_layer, write_layer
from tripstrata.sources.storage import join
from tripstrata.sources.updates import overwrite_via_staging
from tripstrata.trips.screening import TRIP_RULES, split_trips
from tripstrata.trips.summaries import daily_summary, vendor_payment_summary

# Table directory names under the silver and gold roots.
CLEAN = "trips_clean"
QUARANTINE = "investigation_trips"
REASON_COUNTS = "invalid_reason_counts"
DAILY_SUMMARY = "daily_summary"
VENDOR_PAYMENT_SUMMARY = "vendor_payment_summary"

LAYERS = ("bronze", "silver", "gold")


class Roots(NamedTuple):
    """Root directories of the three layers. The bronze root is also the bronze table path."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "Roots":
        """Return the default layer directories under ``root``."""
        return cls(*(join(root, layer) for layer in LAYERS))


def load_strict_bronze(
    spark: SparkSession,
    drop_folder: str,
    bronze_dir: str,
    schema: str | None = None,
    escape: str = '"',
) -> None:
    """Load a drop folder's CSV files as is into one typed table, failing on malformed input.

    ``escape`` is the character that escapes a quote inside a quoted field. A failed load leaves
    the existing table unchanged.
    """
    bronze_df = lowercase_column_names(read_csv_dir(spark, drop_folder, schema, escape))
    overwrite_via_staging(bronze_df, bronze_dir)


def publish_silver(clean: DataFrame, quarantine: DataFrame, silver_dir: str) -> None:
    """Overwrite the clean, quarantine and reason count tables."""
    run_together(
        clean.sparkSession,
        partial(write_layer, clean, join(silver_dir, CLEAN)),
        partial(_publish_quarantine, quarantine, silver_dir),
    )


def publish_gold(
    daily_df: DataFrame, vendor_payment_df: DataFrame, gold_dir: str
) -> None:
    """Overwrite the daily summary and the vendor and payment summary."""
    run_together(
        daily_df.sparkSession,
        partial(write_layer, daily_df, join(gold_dir, DAILY_SUMMARY)),
        partial(write_layer, vendor_payment_df, join(gold_dir, VENDOR_PAYMENT_SUMMARY)),
    )


def refresh_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    rules: Sequence[Rule] = TRIP_RULES,
) -> None:
    """Validate typed bronze trips and rebuild the clean, quarantine and reason count tables."""
    publish_silver(*split_trips(read_layer(spark, bronze_dir), rules), silver_dir)


def refresh_gold(spark: SparkSession, silver_dir: str, gold_dir: str) -> None:
    """Rebuild both summaries from the stored clean table."""
    clean_df = read_layer(spark, join(silver_dir, CLEAN))
    publish_gold(daily_summary(clean_df), vendor_payment_summary(clean_df), gold_dir)


def full_refresh(
    spark: SparkSession,
    drop_folder: str,
    bronze_dir: str,
    silver_dir: str,
    gold_dir: str,
    schema: str | None = None,
    first_layer: str = "bronze",
    last_layer: str = "gold",
    escape: str = '"',
) -> None:
    """Rebuild all six tables from a drop folder, or only ``first_layer`` through ``last_layer``.

    Providing a ``schema`` skips the schema inference pass.
    """
    if not {first_layer, last_layer} <= set(LAYERS):
        raise ValueError(f"A layer is one of {', '.join(LAYERS)}")
    steps = [
        partial(load_strict_bronze, spark, drop_folder, bronze_dir, schema, escape),
        partial(refresh_silver, spark, bronze_dir, silver_dir),
        partial(refresh_gold, spark, silver_dir, gold_dir),
    ]
    for step in steps[LAYERS.index(first_layer) : LAYERS.index(last_layer) + 1]:
        step()


def count_tables(
    spark: SparkSession, bronze_dir: str, silver_dir: str, gold_dir: str
) -> DataFrame:
    """Return each table's row count and the number of trips or rule violations it represents."""

    def count_df(name: str, path: str, weight_sql: str = "1") -> DataFrame:
        return read_layer(spark, path).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({weight_sql}), 0) AS counted",
        )

    return (
        count_df("bronze", bronze_dir)
        .union(count_df(CLEAN, join(silver_dir, CLEAN)))
        .union(count_df(QUARANTINE, join(silver_dir, QUARANTINE)))
        .union(
            count_df(REASON_COUNTS, join(silver_dir, REASON_COUNTS), "invalid_count")
        )
        .union(count_df(DAILY_SUMMARY, join(gold_dir, DAILY_SUMMARY), "trip_count"))
        .union(
            count_df(
                VENDOR_PAYMENT_SUMMARY,
                join(gold_dir, VENDOR_PAYMENT_SUMMARY),
                "trip_count",
            )
        )
    )


def _publish_quarantine(quarantine: DataFrame, silver_dir: str) -> None:
    path = join(silver_dir, QUARANTINE)
    write_layer(rebalance_for_write(quarantine), path)
    stored_df = read_layer(quarantine.sparkSession, path, quarantine.schema)
    write_layer(invalid_reason_counts(stored_df), join(silver_dir, REASON_COUNTS))
