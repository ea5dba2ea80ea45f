"""Apply corrections to trips as upserts and deletes.

Trips have no ID, so corrections match on the composite ``TRIP_KEY``. The latest correction received
for a key replaces every trip with that key, or deletes them if it is a void.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lead,
    row_number,
    struct,
    to_date,
)

from tripstrata.functions.numbers import MONEY_TYPE, as_money, strict_sum
from tripstrata.functions.sql import named_exprs
from tripstrata.operators.duplicates import latest_per_key
from tripstrata.operators.joins import lookup_join
from tripstrata.schema import TRIP_COLUMNS
from tripstrata.sources.scratch import materialize
from tripstrata.trips.screening import TRIP_DATE, with_clean_flag, with_trip_date

TRIP_KEY = ["vendorid", "tpep_pickup_datetime", "pickup_longitude", "pickup_latitude"]
PRECEDENCE = ["received_at", "correction_id"]
HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in TRIP_KEY)


def rejected_corrections(corrections: DataFrame) -> DataFrame:
    """Return corrections with a null key column, deduplicated by ``correction_id``."""
    return corrections.filter(f"NOT ({HAS_KEY})").dropDuplicates(["correction_id"])


def latest_corrections(corrections: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest correction for each trip key, with optional per-key aggregates."""
    return latest_per_key(
        corrections.filter(HAS_KEY), TRIP_KEY, PRECEDENCE, *aggregates
    )


def filter_newer_corrections(latest_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Keep corrections that are newer than all those already applied to the same trip key."""
    last_applied_df = applied_df.groupBy(TRIP_KEY).agg(
        F.max(struct(*PRECEDENCE)).alias("applied")
    )
    return (
        latest_df.join(last_applied_df, TRIP_KEY, "left")
        .filter(f"applied IS NULL OR applied < struct({', '.join(PRECEDENCE)})")
        .select(latest_df.columns)
    )


def apply_corrections(trips: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Apply the latest corrections as upserts and deletes, keeping the columns of ``trips``."""
    unchanged_df = lookup_join(trips, latest_df.select(TRIP_KEY), TRIP_KEY, "left_anti")
    return unchanged_df.select(trips.columns).unionByName(
        latest_df.filter("NOT is_void").select(trips.columns)
    )


def restatement(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compare clean trip counts and revenue before and after corrections for each affected date.

    Clean trips are filtered to those dates and pre-aggregated, so the join has at most one row per
    key. Sums that overflow their column type are null.
    """

    def enrich_trips(df: DataFrame) -> DataFrame:
        return with_trip_date(with_clean_flag(df)).withColumn(
            "amount", as_money("total_amount")
        )

    latest_df = materialize(
        enrich_trips(latest_corrections(corrections)).selectExpr(
            *TRIP_KEY, TRIP_DATE, "amount", "is_clean AND NOT is_void AS after"
        )
    )
    # Safe to broadcast: there is only one row per date.
    affected_dates = broadcast(latest_df.select(TRIP_DATE).distinct())
    originals = (
        enrich_trips(trips)
        .filter("is_clean")
        .join(affected_dates, TRIP_DATE, "left_semi")
        .groupBy(TRIP_KEY)
        .agg(
            F.max(TRIP_DATE).alias(TRIP_DATE),
            *named_exprs(trips="count(*)", amount=strict_sum("amount")),
        )
        .join(latest_df.selectExpr(*TRIP_KEY, "true AS is_corrected"), TRIP_KEY, "left")
        .selectExpr(
            TRIP_DATE,
            "trips",
            "amount",
            "true AS before",
            "is_corrected IS NULL AS after",
        )
    )
    amendments = latest_df.selectExpr(
        TRIP_DATE, "1L AS trips", "amount", "false AS before", "after"
    )
    revenue_change_expr = strict_sum("if(after, amount, -amount)", "before != after")
    return (
        originals.unionByName(amendments)
        .groupBy(TRIP_DATE)
        .agg(
            *named_exprs(
                trips_before="sum(if(before, trips, 0))",
                trips_after="sum(if(after, trips, 0))",
                revenue_before=f"try_cast({strict_sum('amount', 'before')} AS {MONEY_TYPE})",
                revenue_after=f"try_cast({strict_sum('amount', 'after')} AS {MONEY_TYPE})",
                revenue_change=f"try_cast({revenue_change_expr} AS {MONEY_TYPE})",
            )
        )
    )


def version_history(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of every trip.

    Original trips have ``version_no`` 0. Each key's corrections are numbered from 1, with
    ``valid_from`` set to ``received_at``. ``valid_to`` is the start of the next version, and the
    latest version is marked ``is_current`` unless it is a void. Versions are numbered within each
    received date and then offset, to avoid skew from heavily corrected keys.
    """
    accepted_df = materialize(
        corrections.filter(HAS_KEY).dropDuplicates(["correction_id"])
    ).withColumn("night", to_date("received_at"))
    key_window = Window.partitionBy(TRIP_KEY).orderBy("night")
    daily_offsets = (
        accepted_df.groupBy(*TRIP_KEY, "night")
        .agg(*named_exprs(versions="count(*)", opens="min(received_at)"))
        .withColumn("earlier", F.sum("versions").over(key_window) - col("versions"))
        .withColumn("next_opens", lead("opens").over(key_window))
    )
    key_date_window = Window.partitionBy(*TRIP_KEY, "night").orderBy(PRECEDENCE)
    corrected_versions = accepted_df.join(daily_offsets, [*TRIP_KEY, "night"]).select(
        *TRIP_COLUMNS,
        (col("earlier") + row_number().over(key_date_window)).alias("version_no"),
        *named_exprs(
            correction_id="correction_id", is_void="is_void", valid_from="received_at"
        ),
        coalesce(lead("received_at").over(key_date_window), "next_opens").alias(
            "valid_to"
        ),
    )
    first_corrections = accepted_df.groupBy(TRIP_KEY).agg(
        F.min("received_at").alias("valid_to")
    )
    original_versions = lookup_join(
        trips, first_corrections, TRIP_KEY, "left"
    ).selectExpr(*TRIP_COLUMNS, "0L AS version_no", "false AS is_void", "valid_to")
    versions = corrected_versions.unionByName(
        original_versions, allowMissingColumns=True
    )
    return versions.withColumn("is_current", expr("valid_to IS NULL AND NOT is_void"))
