"""Data quality monitoring for the live feed: spikes per failure reason and incidents per vendor."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, to_date, window
from pyspark.sql.streaming import StreamingQuery

from tripstrata.functions.sql import literal, named_exprs
from tripstrata.operators.columns import with_date
from tripstrata.operators.intervals import sessionize, aggregate_time_slots
from tripstrata.operators.rules import REASONS_COLUMN, apply_rules
from tripstrata.sources.layers import read_layer
from tripstrata.streaming.feed import MESSAGE_ID, read_feed
from tripstrata.streaming.runner import deduplicate_and_summarise
from tripstrata.trips.screening import TRIP_RULES, quarantined_trips, with_trip_times

WINDOW = "1 hour"
SLIDE = "15 minutes"
# Alert when a failure reason affects more than 1 in N messages.
ALERT_ONE_IN = 20
SESSION_GAP_SECONDS = 600

_WINDOW_DATE = "window_date"
_SLOT_DATE = "slot_date"


def stream_reason_monitor(
    spark: SparkSession,
    feed_dir: str,
    windows_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the failure rate per reason over sliding windows and flag spikes.

    A single aggregation computes a window's total and per-reason counts, so a late message
    updates all the rates in its windows together.
    """
    validated_df = apply_rules(with_trip_times(read_feed(spark, feed_dir)), TRIP_RULES)
    # Messages just after midnight also fall in the previous day's windows, so key by ID and date.
    input_df = validated_df.select(
        MESSAGE_ID,
        "received_at",
        REASONS_COLUMN,
        to_date(_window()["start"]).alias(_WINDOW_DATE),
    ).withColumn("entry", concat_ws(" ", MESSAGE_ID, _WINDOW_DATE))
    return deduplicate_and_summarise(
        input_df.drop(MESSAGE_ID),
        "entry",
        _WINDOW_DATE,
        _compute_window_shares,
        windows_path,
        checkpoint,
        interval,
    )


def stream_fault_slots(
    spark: SparkSession,
    feed_dir: str,
    slots_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain invalid message counts per vendor and time slot, for use by ``fault_bursts``.

    Session windows would shuffle all of a vendor's messages to one task and require a watermark.
    Time slots avoid skew from high-volume vendors and handle out-of-order messages.
    """
    faults = with_date(
        quarantined_trips(read_feed(spark, feed_dir)), "received_at", _SLOT_DATE
    )
    input_df = faults.select(MESSAGE_ID, _SLOT_DATE, "vendorid", "received_at")
    return deduplicate_and_summarise(
        input_df,
        MESSAGE_ID,
        _SLOT_DATE,
        _aggregate_fault_slots,
        slots_path,
        checkpoint,
        interval,
    )


def fault_bursts(spark: SparkSession, slots_path: str) -> DataFrame:
    """Sessionize each vendor's invalid messages into incidents, using a ten-minute gap."""
    bursts = sessionize(
        read_layer(spark, slots_path), ["vendorid"], SESSION_GAP_SECONDS
    )
    return bursts.withColumnRenamed("event_count", "fault_count")


def _window() -> Column:
    return window("received_at", WINDOW, SLIDE)


def _compute_window_shares(messages: DataFrame) -> DataFrame:
    reason_counts_sql = ", ".join(
        f"struct({literal(rule.name)} AS invalid_reason,"
        f" count_if(array_contains({REASONS_COLUMN}, {literal(rule.name)})) AS invalid_count)"
        for rule in TRIP_RULES
    )
    return (
        messages.withColumn("window_start", _window()["start"])
        .filter(f"to_date(window_start) = {_WINDOW_DATE}")
        .groupBy(_WINDOW_DATE, "window_start")
        .agg(
            *named_exprs(message_count="count(*)", counts=f"array({reason_counts_sql})")
        )
        .selectExpr(_WINDOW_DATE, "window_start", "inline(counts)", "message_count")
        .filter("invalid_count > 0")
        .selectExpr(
            "*",
            "invalid_count / message_count AS invalid_share",
            f"invalid_count * {ALERT_ONE_IN} > message_count AS alert",
        )
    )


def _aggregate_fault_slots(faults: DataFrame) -> DataFrame:
    return aggregate_time_slots(
        faults, [_SLOT_DATE, "vendorid"], "received_at", SESSION_GAP_SECONDS
    )
