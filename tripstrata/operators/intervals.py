"""Gap detection and sessionization for event time series.

Events are first aggregated into time slots as long as the gap threshold, since a longer gap cannot
fall within one slot. Only the slots are then sorted, and their number is bounded by the time span,
regardless of how many events a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_if, expr, lag

from tripstrata.functions.sql import named_exprs, quoted

_MICROS = 1_000_000


def aggregate_time_slots(
    events: DataFrame, keys: Sequence[str], time_column: str, slot_seconds: int
) -> DataFrame:
    """Compute ``first_at``, ``last_at`` and ``event_count`` for each key and time ``slot``."""
    event_time = quoted(time_column)
    return (
        events.filter(f"{event_time} IS NOT NULL")
        .groupBy(
            *keys,
            *named_exprs(slot=f"floor(unix_seconds({event_time}) / {slot_seconds})"),
        )
        .agg(
            *named_exprs(
                first_at=f"min({event_time})",
                last_at=f"max({event_time})",
                event_count="count(*)",
            )
        )
    )


def find_gaps(slots: DataFrame, keys: Sequence[str], max_gap_seconds: int) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between consecutive events for each key."""
    return (
        _with_preceding_gap(slots, keys, max_gap_seconds)
        .filter("follows_silence")
        .select(
            *keys,
            *named_exprs(
                gap_start="previous_at",
                gap_end="first_at",
                gap_seconds="unix_seconds(first_at) - unix_seconds(previous_at)",
            ),
        )
    )


def sessionize(
    slots: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Group each key's events into sessions separated by gaps longer than ``max_gap_seconds``."""
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    return (
        _with_preceding_gap(slots, keys, max_gap_seconds)
        .withColumn("burst", count_if("follows_silence").over(slot_window))
        .groupBy(*keys, "burst")
        .agg(
            *named_exprs(
                burst_start="min(first_at)",
                burst_end="max(last_at)",
                event_count="sum(event_count)",
            )
        )
        .drop("burst")
    )


def _with_preceding_gap(
    slots: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    previous_at = lag("last_at").over(Window.partitionBy(*keys).orderBy("slot"))
    follows_gap = expr(
        f"unix_micros(first_at) - unix_micros(previous_at) > {max_gap_seconds * _MICROS}"
    )
    return slots.withColumn("previous_at", previous_at).withColumn(
        "follows_silence", follows_gap
    )
