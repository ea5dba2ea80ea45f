"""Jobs that merge corrections into the trip table.

Three tables share a root directory: trips partitioned by date, the key and precedence of each
applied correction, and rejected corrections. Pickup time is part of the trip key, so a correction
affects a single date partition, and no other partition is read or rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripstrata.operators.columns import cast_columns, with_date
from tripstrata.schema import (
    CORRECTION_SCHEMA,
    DELIVERY_SCHEMA,
    TRIP_COLUMNS,
    TRIP_TYPES,
)
from tripstrata.session import run_together
from tripstrata.sources import updates
from tripstrata.sources.layers import (
    distinct_dates,
    create_empty_df,
    read_dates,
    read_layer,
    write_layer,
    write_partitioned,
)
from tripstrata.sources.scratch import Scratch
from tripstrata.sources.storage import join
from tripstrata.trips.corrections import (
    PRECEDENCE,
    TRIP_KEY,
    apply_corrections,
    filter_newer_corrections,
    rejected_corrections,
    latest_corrections,
)
from tripstrata.trips.screening import TRIP_DATE

TRIPS = "trips"
APPLIED = "applied_corrections"
REJECTED = "rejected_corrections"

_TRIP_TABLE_COLUMNS = (*TRIP_COLUMNS, "correction_id", "load_date", TRIP_DATE)
_APPLIED_COLUMNS = (*TRIP_KEY, *PRECEDENCE, TRIP_DATE)


def load_trip_table(spark: SparkSession, bronze_dir: str, root: str) -> None:
    """Rebuild the trip table from typed bronze and reset the applied and rejected corrections."""
    trips_df = cast_columns(read_layer(spark, bronze_dir), TRIP_TYPES)
    initial_df = trips_df.selectExpr(
        "*", "bigint(NULL) AS correction_id", "date(NULL) AS load_date"
    )
    table_df = _with_trip_date(initial_df).select(*_TRIP_TABLE_COLUMNS)
    empty_df = create_empty_df(spark, CORRECTION_SCHEMA)
    run_together(
        spark,
        partial(write_partitioned, table_df, join(root, TRIPS), TRIP_DATE),
        partial(
            write_layer,
            _with_trip_date(empty_df).select(*_APPLIED_COLUMNS),
            join(root, APPLIED),
        ),
        partial(write_layer, empty_df, join(root, REJECTED)),
    )


def merge_corrections(
    spark: SparkSession, corrections_path: str, root: str, load_date: str | None = None
) -> None:
    """Merge updates, inserts and deletes into the trip table.

    A correction is applied only if it takes precedence over those already applied to its trip, so
    batches can be replayed or arrive out of order. All three tables are committed together. Trips
    added by this batch are tagged with its ``load_date``.
    """
    _merge(read_layer(spark, corrections_path, CORRECTION_SCHEMA), root, load_date)


def merge_backlog(
    spark: SparkSession, corrections_path: str, deliveries_path: str, root: str
) -> None:
    """Merge corrections in one batch per delivery date, oldest first.

    Corrections with no delivery record form a final batch with a null load date. Deliveries with
    unknown correction IDs are ignored.
    """
    corrections_df = read_layer(spark, corrections_path, CORRECTION_SCHEMA)
    deliveries_df = read_layer(spark, deliveries_path, DELIVERY_SCHEMA)
    delivery_dates_df = deliveries_df.selectExpr(
        "correction_id", "to_date(delivered_at) AS night"
    ).distinct()
    backlog_df = corrections_df.dropDuplicates(["correction_id"]).join(
        delivery_dates_df, "correction_id", "left"
    )
    with Scratch() as scratch:
        batches_df = scratch.store(backlog_df.sortWithinPartitions("night"))
        for load_date in sorted(
            distinct_dates(batches_df, "night"), key=lambda day: (day is None, day)
        ):
            batch_df = batches_df.filter(
                col("night").eqNullSafe(lit(load_date).cast("date"))
            )
            _merge(batch_df.select(corrections_df.columns), root, load_date)


def _merge(corrections_df: DataFrame, root: str, load_date: str | None) -> None:
    spark = corrections_df.sparkSession
    trips_path, applied_path, rejected_path = (
        join(root, n) for n in (TRIPS, APPLIED, REJECTED)
    )
    updates.recover_pending_commit(spark, trips_path)
    prior_rejected_df = read_layer(spark, rejected_path, CORRECTION_SCHEMA)
    rejected_df = rejected_corrections(corrections_df).join(
        prior_rejected_df, "correction_id", "left_anti"
    )
    batch_df = _with_trip_date(corrections_df).withColumn(
        "load_date", lit(load_date).cast("date")
    )
    with Scratch() as scratch:
        changes_df = scratch.store(_get_new_winning_corrections(batch_df, applied_path))
        affected_dates = distinct_dates(changes_df, TRIP_DATE)
        if affected_dates or not rejected_df.isEmpty():
            schema = changes_df.select(*_TRIP_TABLE_COLUMNS).schema
            trips_df = read_dates(spark, trips_path, TRIP_DATE, affected_dates, schema)
            updates.commit(
                updates.replace_dates(
                    apply_corrections(trips_df, changes_df),
                    trips_path,
                    TRIP_DATE,
                    affected_dates,
                ),
                updates.append(changes_df.select(*_APPLIED_COLUMNS), applied_path),
                updates.append(rejected_df, rejected_path),
            )


def _get_new_winning_corrections(batch_df: DataFrame, applied_path: str) -> DataFrame:
    schema = batch_df.select(*_APPLIED_COLUMNS).schema
    applied_df = read_layer(batch_df.sparkSession, applied_path, schema)
    date_range = batch_df.selectExpr(
        f"string(min({TRIP_DATE}))", f"string(max({TRIP_DATE}))"
    ).first()
    applied_in_range_df = applied_df.filter(col(TRIP_DATE).between(*date_range))
    return filter_newer_corrections(latest_corrections(batch_df), applied_in_range_df)


def _with_trip_date(trips_df: DataFrame) -> DataFrame:
    return with_date(trips_df, "tpep_pickup_datetime", TRIP_DATE)
