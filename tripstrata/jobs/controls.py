"""Data quality jobs: user-defined rules, a quality gate, quarantine replay and reconciliation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripstrata.jobs.refresh import (
    CLEAN,
    DAILY_SUMMARY,
    QUARANTINE,
    REASON_COUNTS,
    publish_silver,
)
from tripstrata.operators.rulebook import load_rulebook, split_rows
from tripstrata.operators.rules import Rule, invalid_reason_counts
from tripstrata.session import run_together, create_local_df
from tripstrata.sources import updates
from tripstrata.sources.layers import rebalance_for_write, read_layer, write_layer
from tripstrata.sources.scratch import truncate_lineage, materialize
from tripstrata.sources.storage import join
from tripstrata.trips.reconciliation import (
    QUALITY_GATE_METRICS,
    evaluate_daily_quality_gate,
    reconcile_layers,
)
from tripstrata.trips.repairs import split_recoverable
from tripstrata.trips.screening import TRIP_DATE, TRIP_RULES, prepare_for_validation
from tripstrata.trips.summaries import DAILY_SUMMARY_METRICS

HELD_DATES = "held_dates"


def screen_by_rulebook(
    spark: SparkSession, bronze_dir: str, rules_path: str, silver_dir: str
) -> DataFrame:
    """Validate typed trips against a table of user-defined rules and write the three silver tables.

    Returns the skipped rules and the reason each was skipped.
    """
    trips_df = prepare_for_validation(read_layer(spark, bronze_dir))
    rulebook = load_rulebook(read_layer(spark, rules_path), trips_df)
    publish_silver(*split_rows(trips_df, rulebook), silver_dir)
    skipped = [
        (key, rulebook.rules[key].name, reason)
        for key, reason in rulebook.problems.items()
    ]
    return create_local_df(
        spark, skipped, "rule_id bigint, rule_name string, problem string"
    )


def publish_gated_summary(
    spark: SparkSession, bronze_dir: str, gold_dir: str, max_share: float = 0.1
) -> DataFrame:
    """Publish the daily summary for dates that pass the quality gate, and record those that fail.

    ``max_share`` is the quarantine rate threshold. Returns the gate result for every date, joined
    with its published metrics.
    """
    gate_df = truncate_lineage(
        evaluate_daily_quality_gate(read_layer(spark, bronze_dir), max_share)
    )
    summary_df = gate_df.filter("published").select(TRIP_DATE, *DAILY_SUMMARY_METRICS)
    failed_dates_df = gate_df.filter("NOT published").select(
        TRIP_DATE, *QUALITY_GATE_METRICS
    )
    run_together(
        spark,
        partial(write_layer, summary_df, join(gold_dir, DAILY_SUMMARY)),
        partial(write_layer, failed_dates_df, join(gold_dir, HELD_DATES)),
    )
    published_df = read_layer(spark, join(gold_dir, DAILY_SUMMARY), summary_df.schema)
    return gate_df.select(TRIP_DATE, *QUALITY_GATE_METRICS, "published").join(
        published_df.select(TRIP_DATE, "trip_count", "total_revenue"), TRIP_DATE, "left"
    )


def replay_quarantine(
    spark: SparkSession, silver_dir: str, rules: Sequence[Rule] = TRIP_RULES
) -> DataFrame:
    """Repair quarantined trips and move those that now pass validation into the clean table.

    ``rules`` must match the rules originally used to validate the trips. The append to the clean
    table is committed together with the quarantine and reason count updates. Returns the trips
    recovered by this call, with their repairs. Bronze is not repaired, so rerun after a refresh.
    """
    clean_path = join(silver_dir, CLEAN)
    quarantine_path = join(silver_dir, QUARANTINE)
    updates.recover_pending_commit(spark, clean_path)
    recoverable_df, remaining_df = split_recoverable(
        read_layer(spark, quarantine_path), rules
    )
    recovered_df = materialize(rebalance_for_write(recoverable_df))
    if not recovered_df.isEmpty():
        updates.commit(
            updates.append(recovered_df.drop("repairs"), clean_path),
            updates.replace(remaining_df, quarantine_path),
            updates.replace(
                invalid_reason_counts(remaining_df), join(silver_dir, REASON_COUNTS)
            ),
        )
    return recovered_df


def reconcile(
    spark: SparkSession, bronze_dir: str, silver_dir: str, gold_dir: str
) -> DataFrame:
    """Reconcile daily trip counts and amounts across layers to detect data loss or duplication."""
    return reconcile_layers(
        bronze=read_layer(spark, bronze_dir),
        clean=read_layer(spark, join(silver_dir, CLEAN)),
        quarantine=read_layer(spark, join(silver_dir, QUARANTINE)),
        summary=read_layer(spark, join(gold_dir, DAILY_SUMMARY)),
    )
