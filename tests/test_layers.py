import shutil
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest

from tests.builders import list_data_files, list_partition_dirs
from tests.comparison import assert_same_rows, rows
from tripstrata.session import (
    run_together,
    session_defaults,
    session_settings,
    create_local_df,
)
from tripstrata.sources import layers, scratch, updates
from tripstrata.sources.layers import read_layer

MARCH_1, MARCH_2, MARCH_3 = (date(2024, 3, day) for day in (1, 2, 3))
SCHEMA = "n int, day date"
ROWS = [(1, MARCH_1), (1, MARCH_1), (2, MARCH_2), (3, None)]


class SimulatedFailure(Exception):
    pass


def stop(*args, **kwargs):
    raise SimulatedFailure


@pytest.fixture
def table(spark, tmp_path) -> str:
    path = str(tmp_path / "table")
    layers.write_partitioned(create_local_df(spark, ROWS, SCHEMA), path, "day")
    return path


def make_skewed_day_df(spark, num_rows: int):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "hash(id) AS n", "date'2024-03-01' AS day"
    )


def test_date_partitions_round_trip(spark, table):
    assert list_partition_dirs(table) == [
        "day=2024-03-01",
        "day=2024-03-02",
        f"day={layers.NULL_PARTITION}",
    ]
    assert_same_rows(read_layer(spark, table), ROWS)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_overwrite_drops_old_partitions_regardless_of_session_mode(spark, table, mode):
    with session_settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        layers.write_partitioned(
            create_local_df(spark, [(9, MARCH_3)], SCHEMA), table, "day"
        )
    assert list_partition_dirs(table) == ["day=2024-03-03"]


@pytest.mark.parametrize("remaining", [[], [(3, None)]])
def test_table_without_non_null_partitions_preserves_schema(spark, table, remaining):
    layers.write_partitioned(create_local_df(spark, remaining, SCHEMA), table, "day")
    stored = read_layer(spark, table)
    assert (stored.dtypes, rows(stored)) == ([("n", "int"), ("day", "date")], remaining)


def test_skewed_partition_is_written_by_multiple_tasks_unless_compact(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        layers.write_partitioned(
            make_skewed_day_df(spark, 100_000), str(tmp_path / "wide"), "day"
        )
        layers.write_compact(
            make_skewed_day_df(spark, 100_000), str(tmp_path / "compact"), "day"
        )
    assert len(list_data_files(tmp_path / "wide")) > 1
    assert len(list_data_files(tmp_path / "compact")) == 1


def test_reading_dates_prunes_other_partitions(spark, table):
    week_df = layers.read_date_range(spark, table, "day", "2024-03-02", "2024-03-08")
    assert rows(week_df) == [(2, MARCH_2)]
    assert all("day=2024-03-02" in name for name in week_df.inputFiles())
    missing_date_df = layers.read_dates(spark, table, "day", [MARCH_3])
    assert (missing_date_df.columns, rows(missing_date_df)) == (["n", "day"], [])


def test_replace_dates_overwrites_or_clears_only_listed_partitions(spark, table):
    null_partition_files = {
        name for name in list_data_files(table) if layers.NULL_PARTITION in name
    }
    updated_df = (
        read_layer(spark, table).filter("n = 1").selectExpr("n * 2 AS n", "day")
    )
    updates.commit(
        updates.replace_dates(updated_df, table, "day", ["2024-03-01", "2024-03-02"])
    )
    assert_same_rows(read_layer(spark, table), [(2, MARCH_1), (2, MARCH_1), (3, None)])
    assert null_partition_files < list_data_files(table)


def test_failure_during_staging_leaves_table_unchanged(spark, table, monkeypatch):
    change = updates.replace_dates(
        create_local_df(spark, [], SCHEMA), table, "day", ["2024-03-01"]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(updates.Storage, "write_text", stop)
        updates.commit(change)
    updates.recover_pending_commit(spark, table)
    assert_same_rows(read_layer(spark, table), ROWS)


def test_failure_during_compaction_loses_no_rows(spark, table, monkeypatch):
    layers.append_partitioned(create_local_df(spark, ROWS, SCHEMA), table, "day")

    original_move = updates.Storage.move

    def fail_during_partition_swap(storage, source: str, target: str):
        if target == f"{table}/day=2024-03-01":
            raise SimulatedFailure
        original_move(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(updates.Storage, "move", fail_during_partition_swap)
        updates.compact(spark, table, "day")
    updates.compact(spark, table, "day")
    assert_same_rows(read_layer(spark, table), ROWS * 2)

    layers.append_partitioned(create_local_df(spark, ROWS, SCHEMA), table, "day")
    updates.recover_pending_commit(spark, table)
    assert_same_rows(read_layer(spark, table), ROWS * 3)


def test_recovering_copied_pending_commit_leaves_original_tables_unchanged(
    spark, tmp_path, monkeypatch
):
    first_path, second_path = (
        str(tmp_path / "lake" / name) for name in ("first", "second")
    )
    for path in (first_path, second_path):
        layers.write_layer(spark.range(1), path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(updates.Storage, "read_text", stop)
        new_df = spark.range(5, 6)
        updates.commit(
            updates.append(new_df, first_path), updates.replace(new_df, second_path)
        )

    copy_root = shutil.copytree(tmp_path / "lake", tmp_path / "copy")
    updates.recover_pending_commit(spark, f"{copy_root}/first")
    assert_same_rows(read_layer(spark, f"{copy_root}/first"), [(0,), (5,)])
    assert rows(read_layer(spark, f"{copy_root}/second")) == [(5,)]
    assert (
        rows(read_layer(spark, first_path))
        == rows(read_layer(spark, second_path))
        == [(0,)]
    )


def test_replace_recovers_from_failure_between_file_moves_without_rewriting(
    spark, tmp_path, monkeypatch
):
    first_path, second_path = (str(tmp_path / name) for name in ("first", "second"))
    for path in (first_path, second_path):
        layers.write_layer(spark.range(1), path)
    original_move = updates.Storage.move

    def fail_on_second_file(storage, source: str, target: str):
        if target.startswith(f"{second_path}/part-00001"):
            raise SimulatedFailure
        original_move(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(updates.Storage, "move", fail_on_second_file)
        new_df = spark.range(5, 7, numPartitions=2)
        updates.commit(
            updates.append(new_df, first_path), updates.replace(new_df, second_path)
        )
    written_files = {file.name for file in tmp_path.rglob("*.parquet")}

    updates.recover_pending_commit(spark, first_path)
    assert_same_rows(read_layer(spark, second_path), [(5,), (6,)])
    assert {file.name for file in tmp_path.rglob("*.parquet")} == written_files


def test_compaction_merges_schemas_across_files(spark, table):
    extra_column_df = create_local_df(
        spark, [(4, "new", MARCH_2)], "n int, note string, day date"
    )
    layers.append_partitioned(extra_column_df, table, "day")
    updates.compact(spark, table, "day")
    compacted = layers.read_dates(spark, table, "day", [MARCH_2])
    assert_same_rows(compacted, [(2, None, MARCH_2), (4, "new", MARCH_2)])


def test_compaction_splits_skewed_partition_of_identical_rows(spark, table):
    unaffected_files = {
        name for name in list_data_files(table) if "2024-03-01" not in name
    }
    duplicates = make_skewed_day_df(spark, 2_498).selectExpr("1 AS n", "day")
    duplicates.write.parquet(table, mode="append", partitionBy="day")

    report = updates.compact(spark, table, "day", rows_per_file=1_000)
    assert_same_rows(report, [(MARCH_1, 9, 3), (MARCH_2, 1, 1), (None, 1, 1)])
    assert Counter(rows(read_layer(spark, table))) == {
        ROWS[0]: 2_500,
        ROWS[2]: 1,
        ROWS[3]: 1,
    }
    assert unaffected_files < list_data_files(table)


def test_table_stays_readable_after_clearing_all_partitions(spark, table):
    dates = ["2024-03-01", "2024-03-02", None]
    updates.commit(
        updates.replace_dates(create_local_df(spark, [], SCHEMA), table, "day", dates)
    )
    assert (read_layer(spark, table).columns, rows(read_layer(spark, table))) == (
        ["n", "day"],
        [],
    )


def test_scratch_tables_are_deleted_unless_retained(spark):
    with scratch.Scratch() as tables:
        temp_df = tables.store(spark.range(3))
        retained_df = tables.keep(tables.store(spark.range(4)))
        files = temp_df.inputFiles()
    assert retained_df.count() == 4
    assert files and not any(map(updates.Storage(spark, files[0]).exists, files))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        scratch.shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_cluster_session({}))


def test_workspaces_are_unique_paths_under_shared_folder(spark):
    first = scratch.new_workspace(spark)
    second = scratch.new_workspace(spark)
    assert first != second and first.startswith(scratch.shared_folder(spark))


def test_session_settings_are_restored_and_take_precedence_over_defaults(spark):
    key = "spark.sql.parquet.outputTimestampType"
    with pytest.raises(SimulatedFailure), session_settings(spark, {key: "INT96"}):
        with session_defaults(spark, {key: "TIMESTAMP_MICROS"}):
            assert spark.conf.get(key) == "INT96"
        raise SimulatedFailure
    assert spark.conf.get(key, None) is None


def test_parallel_actions_all_finish_before_failure_is_raised(spark):
    counts = []
    with pytest.raises(SimulatedFailure):
        run_together(spark, stop, lambda: counts.append(spark.range(5).count()))
    assert counts == [5]
