"""Test streaming jobs across restarts with duplicate, late and out-of-order input."""

import os
from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    HEADER,
    PICKUP,
    make_correction,
    make_csv_line,
    list_data_files,
    make_message,
    write_lines,
    write_table,
)
from tests.comparison import assert_same_rows, collect_column, rows
from tripstrata.jobs.refresh import CLEAN, QUARANTINE
from tripstrata.schema import CORRECTION_SCHEMA, FEED_SCHEMA
from tripstrata.sources.layers import read_layer
from tripstrata.streaming import corrections, feed, landing, monitoring, runner


class Stream:
    """Run streaming jobs on a shared input directory, each with its own output and checkpoint."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.inbox = root / "inbox"
        self.inbox.mkdir()
        self._numbers = count()

    def deliver(self, *records: dict) -> None:
        schema = FEED_SCHEMA if "message_id" in records[0] else CORRECTION_SCHEMA
        write_table(self.inbox / f"{next(self._numbers)}.parquet", records, schema)

    def start(self, job, **options):
        checkpoint = self.root / "checkpoints" / job.__name__
        return job(
            self.spark, str(self.inbox), self.output(job), str(checkpoint), **options
        )

    def output(self, job) -> str:
        return str(self.root / job.__name__)

    def finish(self, job) -> str:
        self.start(job).awaitTermination()
        return self.output(job)

    def run(self, job, table: str = ""):
        return read_layer(self.spark, f"{self.finish(job)}/{table}")


@pytest.fixture
def stream(spark, tmp_path) -> Stream:
    return Stream(spark, tmp_path)


def failing_after(func):
    def run_then_fail(*args, **kwargs):
        func(*args, **kwargs)
        raise RuntimeError("stopped before the batch was recorded as done")

    return run_then_fail


def test_each_file_is_ingested_once(stream):
    write_lines(stream.inbox / "a.csv", HEADER, make_csv_line())
    assert stream.run(landing.stream_bronze).count() == 1
    write_lines(stream.inbox / "b.csv", HEADER, make_csv_line(), "2" + "," * 21_000)
    stream.run(landing.stream_bronze)
    assert sorted(collect_column(stream.run(landing.stream_bronze), "vendorid")) == [
        "1",
        "1",
        "2",
    ]


def test_file_with_old_mtime_is_ingested_after_upload_completes(spark, stream):
    def ingest_and_count() -> int:
        stream.start(landing.stream_bronze, names="*.csv").awaitTermination()
        return read_layer(spark, stream.output(landing.stream_bronze)).count()

    write_lines(stream.inbox / "a.csv", HEADER, make_csv_line())
    upload_path = write_lines(stream.inbox / "b.csv.tmp", HEADER, make_csv_line())
    assert ingest_and_count() == 1
    os.utime(upload_path, (1e9, 1e9))
    os.rename(upload_path, stream.inbox / "b.csv")
    assert ingest_and_count() == 2


def test_batch_replay_after_failure_is_idempotent(stream, monkeypatch):
    stream.deliver(make_message(1), make_message(1), make_message(2, minutes=0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(runner, "run_together", failing_after(runner.run_together))
        stream.run(feed.stream_silver)
    stream.deliver(make_message(1), make_message(2, minutes=0), make_message(3))
    assert sorted(
        collect_column(stream.run(feed.stream_silver, CLEAN), "message_id")
    ) == [1, 3]
    assert collect_column(stream.run(feed.stream_silver, QUARANTINE), "message_id") == [
        2
    ]


def test_deduplicates_redeliveries_without_state_or_scanning_other_partitions(
    spark, stream
):
    adjacent_ids = 2**62, 2**62 + 1
    june_message = make_message(1, pickup=PICKUP + timedelta(days=92))
    stream.deliver(
        *[make_message(message_id) for message_id in adjacent_ids] * 1_000, june_message
    )
    stream.finish(feed.stream_summary)
    (june_file,) = stream.root.rglob(f"{runner.LEDGER}/trip_date=2024-06-01/*.parquet")
    june_file.write_bytes(b"damaged on purpose: reading this would fail the batch")

    stream.deliver(make_message(adjacent_ids[0]))
    query = stream.start(feed.stream_summary)
    query.awaitTermination()
    summary = read_layer(spark, stream.output(feed.stream_summary))
    assert sorted(collect_column(summary, "trip_count")) == [1, 2]
    assert not query.recentProgress[0].stateOperators


def test_future_event_time_does_not_drop_late_trips(stream):
    stream.deliver(make_message(1), make_message(2, pickup=datetime(2041, 6, 9)))
    stream.run(feed.stream_summary)
    future_files = {
        name
        for name in list_data_files(stream.output(feed.stream_summary))
        if "2041" in name
    }
    stream.deliver(
        make_message(1), make_message(3, received_at=PICKUP + timedelta(weeks=9))
    )
    summary = stream.run(feed.stream_summary).select("trip_date", "trip_count")
    assert_same_rows(summary, [(date(2024, 3, 1), 2), (date(2041, 6, 9), 1)])
    assert future_files < list_data_files(stream.output(feed.stream_summary))


def test_query_with_trigger_interval_stays_active(spark, stream):
    stream.deliver(make_message(1))
    query = stream.start(feed.stream_summary, interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert collect_column(
            read_layer(spark, stream.output(feed.stream_summary)), "trip_count"
        ) == [1]
    finally:
        query.stop()


def test_hourly_window_closes_six_hours_after_window_end(stream):
    close_time = PICKUP + timedelta(hours=7)
    stream.deliver(make_message(1, close_time - timedelta(milliseconds=1)))
    assert stream.run(feed.stream_late_trips).isEmpty()
    stream.deliver(make_message(2, close_time), make_message(2, close_time))
    paths = stream.finish(feed.stream_closed_hours), stream.finish(
        feed.stream_late_trips
    )
    assert rows(feed.hourly_close_report(stream.spark, *paths)) == [
        (PICKUP, 1, 12.8, 1, 12.8)
    ]


def test_later_valid_messages_clear_alert(stream):
    stream.deliver(make_message(0, minutes=0))
    assert (
        collect_column(stream.run(monitoring.stream_reason_monitor), "alert")
        == [True] * 4
    )
    stream.deliver(*(make_message(message_id) for message_id in range(1, 20)))
    windows = stream.run(monitoring.stream_reason_monitor)
    assert (
        rows(windows, "invalid_count", "message_count", "alert") == [(1, 20, False)] * 4
    )


def test_out_of_order_message_merges_two_bursts_after_batch_failure(
    stream, monkeypatch
):
    def make_invalid_message(message_id: int, minute: int) -> dict:
        return make_message(
            message_id, PICKUP + timedelta(minutes=minute), minutes=0, vendorid=None
        )

    def compute_bursts() -> list[tuple]:
        slots_path = stream.finish(monitoring.stream_fault_slots)
        return rows(monitoring.fault_bursts(stream.spark, slots_path))

    stream.deliver(
        make_invalid_message(1, 0),
        make_invalid_message(2, 20),
        make_message(3, PICKUP + timedelta(minutes=10)),
    )
    assert len(compute_bursts()) == 2

    stream.deliver(make_invalid_message(4, 10), make_invalid_message(2, 20))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            runner, "append_partitioned", failing_after(runner.append_partitioned)
        )
        compute_bursts()
    assert compute_bursts() == [(None, PICKUP, PICKUP + timedelta(minutes=20), 3)]


def test_out_of_order_correction_does_not_restore_voided_trip(stream):
    missing_key = make_correction(3, pickup_latitude=None)
    for batch in (
        [make_correction(1, night=2, is_void=True), missing_key],
        [make_correction(2), missing_key],
    ):
        stream.deliver(*batch)
        state = stream.run(corrections.stream_correction_state)
        rejected = stream.run(corrections.stream_rejected_corrections)
    assert rows(state, "correction_id", "is_void", "version_count") == [(1, True, 2)]
    assert collect_column(rejected, "correction_id") == [3]
