"""Tests for batch job output, including reruns and recovery from partial failures.

All trips and their data quality issues are synthetic.
"""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.builders import (
    HEADER,
    PICKUP,
    make_correction,
    make_csv_line,
    list_data_files,
    list_partition_dirs,
    make_message,
    make_bronze_trip,
    make_trip,
    write_lines,
    write_table,
)
from tests.comparison import assert_same_rows, collect_column, open_dataset, rows
from tripstrata.jobs import (
    chain,
    controls,
    export,
    incremental,
    landing,
    merge,
    refresh,
)
from tripstrata.plans.chain import silver_inspection
from tripstrata.plans.expected import expected_sql
from tripstrata.plans.upkeep import compact_clean_table
from tripstrata.schema import (
    BRONZE_SCHEMA,
    CORRECTION_SCHEMA,
    FEED_SCHEMA,
    RULE_SCHEMA,
    TYPED_SCHEMA,
)
from tripstrata.sources import layers, updates
from tripstrata.sources.layers import NULL_PARTITION, read_layer

MARCH_2 = datetime(2024, 3, 2, 10)
MARCH_3 = datetime(2024, 3, 3, 10)


class SimulatedFailure(Exception):
    pass


def stop(*args, **kwargs):
    raise SimulatedFailure


@pytest.fixture
def roots(tmp_path) -> refresh.Roots:
    return refresh.Roots.under(str(tmp_path / "lake"))


@pytest.fixture
def drop(tmp_path) -> str:
    invalid_lines = make_csv_line(trip_distance="0", total_amount="-1"), make_csv_line(
        tpep_pickup_datetime=None
    )
    write_lines(
        tmp_path / "drop" / "a.csv",
        HEADER,
        make_csv_line(),
        make_csv_line(vendorid="2"),
        *invalid_lines,
    )
    return str(tmp_path / "drop")


def write_bronze(roots: refresh.Roots, *trips: dict) -> None:
    write_table(Path(roots.bronze, "part.parquet"), trips, TYPED_SCHEMA)


def test_chain_partitions_layers_by_date(spark, drop, tmp_path):
    tables = chain.run_chain(spark, drop, str(tmp_path / "lake"))
    source_files = set(collect_column(read_layer(spark, tables.bronze), "_source_file"))
    assert source_files == {f"file://{drop}/a.csv"}
    assert list_partition_dirs(tables.audit) == [
        "pickup_date=2024-03-01",
        f"pickup_date={NULL_PARTITION}",
    ]
    assert (
        list_partition_dirs(tables.clean)
        == list_partition_dirs(tables.metrics)
        == ["pickup_date=2024-03-01"]
    )
    assert (
        read_layer(spark, tables.clean).dtypes == read_layer(spark, tables.audit).dtypes
    )
    assert rows(read_layer(spark, tables.metrics)) == [
        (2, 24, 12.0, 2.0, 15.0, date(2024, 3, 1))
    ]

    reports = chain.inspect_silver(spark, tables.audit, tables.clean)
    assert rows(reports["Row counts"]) == [(4, 2, 2, 0)]
    assert rows(reports["Invalid trips by date"]) == [(None, 1), (date(2024, 3, 1), 1)]


def test_chain_handles_reordered_csv_columns(spark, tmp_path):
    lines = (",".join(reversed(line.split(","))) for line in (HEADER, make_csv_line()))
    tables = chain.run_chain(
        spark, write_lines(tmp_path / "a.csv", *lines), str(tmp_path / "lake")
    )
    assert rows(read_layer(spark, tables.metrics), "trip_count", "total_revenue") == [
        (1, 12)
    ]


def test_chain_rerun_without_valid_trips_leaves_empty_readable_tables(
    spark, drop, tmp_path
):
    root = str(tmp_path / "lake")
    expected_dtypes = read_layer(
        spark, chain.run_chain(spark, drop, root).metrics
    ).dtypes
    short_trips_path = write_lines(
        tmp_path / "short.csv", HEADER, make_csv_line(trip_distance=".9")
    )
    metrics = spark.read.parquet(chain.run_chain(spark, short_trips_path, root).metrics)
    assert (metrics.dtypes, rows(metrics)) == (expected_dtypes, [])


EXPECTED_REFRESH_COUNTS = [
    ("bronze", 4, 4),
    ("trips_clean", 2, 2),
    ("investigation_trips", 2, 2),
    ("invalid_reason_counts", 5, 5),
    ("daily_summary", 1, 2),
    ("vendor_payment_summary", 2, 2),
]


@pytest.mark.parametrize("step", ["invalid_reason_counts", "vendor_payment_summary"])
def test_failed_refresh_recovers_on_rerun(
    spark, drop, roots, tmp_path, monkeypatch, step
):
    write_lines(
        tmp_path / "older" / "a.csv", HEADER, *[make_csv_line(vendorid="9")] * 7
    )
    refresh.full_refresh(spark, str(tmp_path / "older"), *roots, schema=TYPED_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(refresh, step, stop)
        refresh.full_refresh(spark, drop, *roots)
    refresh.full_refresh(spark, drop, *roots)
    assert_same_rows(refresh.count_tables(spark, *roots), EXPECTED_REFRESH_COUNTS)


def test_refresh_resumes_from_bronze_without_source_files(spark, drop, roots):
    refresh.full_refresh(spark, drop, *roots, last_layer="bronze")
    refresh.full_refresh(spark, "no-longer-there", *roots, first_layer="silver")
    assert_same_rows(refresh.count_tables(spark, *roots), EXPECTED_REFRESH_COUNTS)


def test_malformed_input_preserves_existing_bronze(spark, drop, roots):
    refresh.load_strict_bronze(spark, drop, roots.bronze)
    write_lines(Path(drop, "b.csv"), HEADER, make_csv_line() + ",one too many")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        refresh.load_strict_bronze(spark, drop, roots.bronze)
    assert read_layer(spark, roots.bronze).count() == 4


def test_jobs_reject_overwriting_their_input(spark, drop, tmp_path):
    bronze_path = str(tmp_path / "text bronze")
    chain.ingest_bronze(spark, drop, bronze_path)
    for job, source, target in [
        (chain.ingest_bronze, drop, str(tmp_path)),
        (refresh.load_strict_bronze, drop, f"file://{drop}"),
        (landing.deduplicate_bronze, bronze_path, f"{bronze_path}/"),
    ]:
        with pytest.raises(ValueError, match="own input"):
            job(spark, source, target)
    assert Path(drop, "a.csv").exists() and read_layer(spark, bronze_path).count() == 4


def test_unparseable_value_quarantines_only_affected_trip(spark, drop, roots):
    invalid_lines = make_csv_line(total_amount="N/A"), make_csv_line(
        tpep_dropoff_datetime="no clock"
    )
    write_lines(Path(drop, "b.csv"), HEADER, *invalid_lines)
    refresh.full_refresh(spark, drop, *roots)
    summary = read_layer(spark, f"{roots.gold}/{refresh.DAILY_SUMMARY}")
    assert rows(summary, "trip_count", "total_revenue") == [(2, 25.6)]
    assert all(collect_column(controls.reconcile(spark, *roots), "balanced"))


def test_reconciliation_detects_duplicate_rows(spark, drop, roots):
    refresh.full_refresh(spark, drop, *roots)
    clean_path = f"{roots.silver}/{refresh.CLEAN}"
    read_layer(spark, clean_path).limit(1).write.parquet(clean_path, mode="append")
    report = controls.reconcile(spark, *roots).select(
        "trip_date", "clean_rows", "balanced"
    )
    assert_same_rows(report, [(date(2024, 3, 1), 3, False), (None, 0, True)])


def test_quality_gate_publishes_date_with_exactly_ten_percent_quarantined(spark, roots):
    at_threshold = [make_trip()] * 9 + [make_trip(minutes=0)]
    above_threshold = [make_trip(MARCH_2)] * 8 + [make_trip(MARCH_2, minutes=0)]
    write_bronze(roots, *at_threshold, *above_threshold)
    controls.publish_gated_summary(spark, roots.bronze, roots.gold)
    summary = read_layer(spark, f"{roots.gold}/{refresh.DAILY_SUMMARY}")
    assert rows(summary, "trip_date", "trip_count") == [(date(2024, 3, 1), 9)]
    held_dates = read_layer(spark, f"{roots.gold}/{controls.HELD_DATES}")
    assert rows(held_dates) == [(date(2024, 3, 2), 9, 1, 1 / 9)]


def test_rulebook_validation_reports_skipped_rules(spark, roots, tmp_path):
    write_bronze(roots, make_trip(), make_trip(minutes=0), make_trip(minutes=1))
    rules = [
        {
            "rule_id": 1,
            "rule_name": "fast",
            "rule_condition": "trip_distance / trip_duration_min > 2",
        },
        {"rule_id": 2, "rule_name": "typo", "rule_condition": "distance > 9"},
    ]
    rules_path = write_table(tmp_path / "rules.parquet", rules, RULE_SCHEMA)
    skipped = controls.screen_by_rulebook(spark, roots.bronze, rules_path, roots.silver)
    assert collect_column(skipped, "rule_name") == ["typo"]
    assert rows(read_layer(spark, f"{roots.silver}/{refresh.REASON_COUNTS}")) == [
        ("fast", 1)
    ]
    assert read_layer(spark, f"{roots.silver}/{refresh.CLEAN}").count() == 2


@pytest.mark.parametrize("is_stopped", [False, True])
def test_replay_moves_each_repaired_trip_exactly_once(
    spark, roots, monkeypatch, is_stopped
):
    repairable = [make_trip(minutes=-15, total_amount=None)] * 2
    write_bronze(
        roots, make_trip(), *repairable, make_trip(minutes=-15, trip_distance=0.0)
    )
    refresh.refresh_silver(spark, roots.bronze, roots.silver)

    if is_stopped:
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            # Fail the quarantine overwrite, which runs after the append to the clean table.
            patch.setattr(updates, "_swap_files", stop)
            controls.replay_quarantine(spark, roots.silver)
    else:
        recovered = controls.replay_quarantine(spark, roots.silver)
        assert (
            collect_column(recovered, "repairs")
            == [["swap_times", "rebuild_total"]] * 2
        )
    assert controls.replay_quarantine(spark, roots.silver).isEmpty()

    clean, quarantine, reason_counts = (
        read_layer(spark, f"{roots.silver}/{name}")
        for name in (refresh.CLEAN, refresh.QUARANTINE, refresh.REASON_COUNTS)
    )
    assert rows(clean, "trip_duration_min", "total_amount") == [(15.0, 12.8)] * 3
    assert rows(quarantine, "trip_duration_min", "trip_distance") == [(-15.0, 0.0)]
    assert_same_rows(reason_counts, [("duration_le_0", 1), ("trip_distance_le_0", 1)])


def test_replay_rejects_partitioned_tables_without_modifying_them(spark, roots):
    write_bronze(roots, make_trip(), make_trip(minutes=-15))
    incremental.load_history(spark, *roots)
    files_before = list_data_files(roots.silver)
    with pytest.raises(ValueError, match="is partitioned"):
        controls.replay_quarantine(spark, roots.silver)
    assert list_data_files(roots.silver) == files_before


def test_add_feed_rewrites_only_affected_partitions_and_is_idempotent(
    spark, roots, tmp_path, monkeypatch
):
    write_bronze(roots, make_trip(), make_trip(MARCH_2))
    incremental.load_history(spark, *roots)
    lake = tmp_path / "lake"
    march_1_files = {name for name in list_data_files(lake) if "2024-03-01" in name}
    messages = [make_message(n, pickup=MARCH_2) for n in (1, 1, 2)]
    messages += [
        make_message(3, pickup=MARCH_3),
        make_message(4, tpep_pickup_datetime=None),
    ]
    feed_path = write_table(tmp_path / "feed.parquet", messages, FEED_SCHEMA)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(incremental, "overwrite_dates", stop)
        incremental.add_feed(spark, feed_path, roots.silver, roots.gold)
    incremental.add_feed(spark, feed_path, roots.silver, roots.gold)

    summary = read_layer(spark, f"{roots.gold}/{refresh.DAILY_SUMMARY}").orderBy(
        "trip_date"
    )
    assert rows(summary, "trip_count", "refreshed") == [
        (1, False),
        (3, True),
        (1, True),
    ]
    assert collect_column(
        read_layer(spark, f"{roots.silver}/{refresh.QUARANTINE}"), "message_id"
    ) == [4]
    assert {
        name for name in list_data_files(lake) if "2024-03-01" in name
    } == march_1_files

    files_after_load = list_data_files(lake)
    incremental.add_feed(spark, feed_path, roots.silver, roots.gold)
    assert list_data_files(lake) == files_after_load


def test_merge_handles_duplicate_and_out_of_order_corrections(spark, roots, tmp_path):
    root = str(tmp_path / "correctable")
    write_bronze(
        roots,
        make_trip(),
        make_trip(),
        make_trip(MARCH_2),
        make_trip(MARCH_3),
        make_trip(MARCH_3, vendorid=None),
    )
    merge.load_trip_table(spark, roots.bronze, root)
    march_3_files = {name for name in list_data_files(root) if "2024-03-03" in name}

    def merge_and_collect(*corrections: dict) -> list[tuple]:
        path = write_table(
            tmp_path / "corrections.parquet", corrections, CORRECTION_SCHEMA
        )
        merge.merge_corrections(spark, path, root)
        trips = read_layer(spark, f"{root}/{merge.TRIPS}").filter(
            "trip_date < '2024-03-03'"
        )
        return sorted(
            rows(trips, "tpep_pickup_datetime", "total_amount", "correction_id")
        )

    second_night_batch = (
        make_correction(5, night=2, total_amount=20.0),
        make_correction(4, night=2, total_amount=19.0),
        make_correction(6, night=2, pickup=MARCH_2, is_void=True),
        make_correction(7, night=2, pickup=MARCH_3, vendorid=None),
    )
    assert merge_and_collect(*second_night_batch) == [(PICKUP, 20.0, 5)]
    files_after_merge = list_data_files(root)
    assert merge_and_collect(
        *second_night_batch, make_correction(9, night=1, pickup=MARCH_2)
    ) == [(PICKUP, 20.0, 5)]
    assert list_data_files(root) == files_after_merge
    assert merge_and_collect(make_correction(8, night=3, pickup=MARCH_2)) == [
        (PICKUP, 20.0, 5),
        (MARCH_2, 12.8, 8),
    ]
    assert collect_column(
        read_layer(spark, f"{root}/{merge.REJECTED}"), "correction_id"
    ) == [7]
    assert march_3_files < list_data_files(root)


def test_compaction_of_daily_loads_preserves_trips(spark, data_dir):
    report = compact_clean_table(spark, data_dir)
    with open_dataset(data_dir) as database:
        expected = database.sql(f"""
            SELECT pickup_ts::DATE, count(*), sum(routed.total_amount),
                   count(DISTINCT received_at::DATE), 1
            FROM ({expected_sql("stream_silver_split")}) AS routed
            JOIN (SELECT DISTINCT message_id, received_at FROM trip_feed) USING (message_id)
            WHERE destination = 'clean' GROUP BY 1""").fetchall()
    assert_same_rows(report, expected)


def test_drop_folders_on_disk_can_be_archived_validated_and_ingested(spark, tmp_path):
    drops_dir, archive_path, output_path = (
        str(tmp_path / name) for name in ("drops", "archive", "out")
    )
    write_lines(Path(drops_dir, "good", "a.csv"), HEADER, make_csv_line())
    write_lines(
        Path(drops_dir, "odd", "a.csv"), "total_amount, VendorID,fee", "9.5,2,1", "7"
    )
    landing.archive_drop_folders(spark, drops_dir, archive_path)

    assert_same_rows(
        landing.validate_drop_folders(spark, archive_path),
        [("good", 1, 1, 0, 0, "ok"), ("odd", 1, 2, 1, 1, "bad_header")],
    )
    landing.quarantine_malformed_lines(spark, archive_path, output_path)
    assert rows(read_layer(spark, output_path)) == [
        ("odd", "a.csv", 3, "too_few_fields", 1, "7")
    ]
    landing.ingest_by_header(spark, archive_path, output_path)
    assert_same_rows(
        read_layer(spark, output_path).select(
            "vendorid", "total_amount", "unknown_fields"
        ),
        [("1", "12.8", []), ("2", "9.5", ["fee=1"]), (None, "7", [])],
    )


def test_reload_merge_and_compaction_write_each_row_once(
    spark, drop, roots, tmp_path, monkeypatch
):
    root = str(tmp_path / "correctable")
    trips_path = str(tmp_path / "correctable" / merge.TRIPS)
    refresh.load_strict_bronze(spark, drop, roots.bronze)
    merge.load_trip_table(spark, roots.bronze, root)
    layers.append_partitioned(
        read_layer(spark, trips_path).filter("vendorid = 2"), trips_path, "trip_date"
    )
    original_write, row_counts = layers._write, []

    def count_and_write(df, path, *args, **options):
        row_counts.append(df.count() if "total_amount" in df.columns else 0)
        original_write(df, path, *args, **options)

    def count_rows_written(job, *paths) -> int:
        row_counts.clear()
        job(spark, *paths)
        return sum(row_counts)

    monkeypatch.setattr(layers, "_write", count_and_write)
    corrections_path = write_table(
        tmp_path / "c.parquet", [make_correction(1, vendorid=7)], CORRECTION_SCHEMA
    )
    assert count_rows_written(refresh.load_strict_bronze, drop, roots.bronze) == 4
    assert count_rows_written(incremental.compact_table, trips_path) == 4
    assert count_rows_written(merge.merge_corrections, corrections_path, root) == 5
    assert (
        read_layer(spark, roots.bronze).count() == 4
        and read_layer(spark, trips_path).count() == 6
    )


def test_refresh_reads_export_with_backslash_escapes(spark, roots, tmp_path):
    flags = ['a "b", \\c\\', '\\"', " é ", "two\r\nlines", ""]
    bronze_path = write_table(
        tmp_path / "b.parquet",
        [make_bronze_trip(store_and_fwd_flag=f) for f in flags],
        BRONZE_SCHEMA,
    )
    export.export_valid_trips(
        spark, bronze_path, str(tmp_path / "export"), str(tmp_path / "reloaded")
    )
    (file,) = (tmp_path / "export").glob("*.csv")
    assert r'"a \"b\", \\c\\"' in file.read_text("utf-8")
    refresh.full_refresh(
        spark, str(tmp_path / "export"), *roots, last_layer="bronze", escape="\\"
    )
    loaded_flags = collect_column(read_layer(spark, roots.bronze), "store_and_fwd_flag")
    assert loaded_flags == [*flags[:3], "two  lines", None]
