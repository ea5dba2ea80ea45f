"""Crash-safe in-place table updates that neither lose nor duplicate rows.

Directly overwriting a directory with rows read from it is unsafe. New rows are therefore fully
staged, in their final layout, in a journal directory that readers ignore, and only then moved into
place. The move is idempotent, and any job that modifies a table first calls
``recover_pending_commit``. Replaced date partitions are backed up under ``_replaced``, where the
table's owner can restore them or let them expire.

A table may have only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.types import StructType

from tripstrata.session import run_together
from tripstrata.sources.layers import (
    date_partition_name,
    create_empty_df,
    check_not_overwriting_input,
    read_dates,
    read_layer,
    repartition_by_date,
    write_layer,
    write_partitioned,
)
from tripstrata.sources.scratch import truncate_lineage
from tripstrata.sources.storage import Storage, join, split

ROWS_PER_FILE = 500_000

_JOURNAL = "_journal"
_REPLACED = "_replaced"
_CLEARED_MARKER = "_emptied"
_PENDING_MANIFEST = "pending.json"
_FINISHED_MANIFEST = "finished.json"
_MAX_CONCURRENT_MOVES = 32

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableChange:
    """A pending table write: the new rows and how to apply them."""

    rows: DataFrame
    path: str
    action: Literal["append", "replace", "replace_dates"]
    by: str | None = None
    dates: Sequence[str | None] = ()
    clustered: bool = False


def append(rows: DataFrame, path: str) -> TableChange:
    """Build a change that appends rows to an unpartitioned table."""
    return TableChange(rows, path, "append")


def replace(rows: DataFrame, path: str) -> TableChange:
    """Build a change that overwrites an unpartitioned table."""
    return TableChange(rows, path, "replace")


def replace_dates(
    rows: DataFrame,
    path: str,
    by: str,
    dates: Sequence[str | None],
    clustered: bool = False,
) -> TableChange:
    """Build a change that overwrites date partitions, dropping listed dates that have no rows.

    Pass ``clustered`` if the rows are already partitioned to match the output file layout.
    """
    return TableChange(rows, path, "replace_dates", by, dates, clustered)


def commit(first: TableChange, *others: TableChange) -> None:
    """Commit changes to sibling tables so that, after ``recover_pending_commit``, all or none apply.

    The journal is stored inside the first table, so rebuilding that table also discards its
    pending changes. It references tables by name rather than by full path, so copied tables
    recover independently and never write to the originals.
    """
    spark = first.rows.sparkSession
    changes = (first, *others)
    storage = Storage(spark, first.path)
    _validate_changes(storage, changes)
    journal = storage.new_folder(join(first.path, _JOURNAL), "change")
    staging_dirs = [
        _staging_path(journal.location, index) for index in range(len(changes))
    ]
    run_together(
        spark, *(partial(_stage_change, *pair) for pair in zip(changes, staging_dirs))
    )
    journal_entries = [
        _build_journal_entry(storage, change, staging_dir, change is first)
        for change, staging_dir in zip(changes, staging_dirs)
    ]
    storage.write_text(
        join(journal.location, _PENDING_MANIFEST), json.dumps(journal_entries)
    )
    _apply_staged_changes(spark, storage, first.path, journal.location)
    journal.remove()


def recover_pending_commit(spark: SparkSession, path: str) -> None:
    """Roll forward any changes that an interrupted job fully staged in the table's journal."""
    storage = Storage(spark, path)
    for entry in storage.entries(join(path, _JOURNAL)):
        journal = join(path, _JOURNAL, entry.name)
        if storage.exists(join(journal, _PENDING_MANIFEST)):
            log.warning("Finishing the interrupted change in %s", journal)
            _apply_staged_changes(spark, storage, path, journal)


def overwrite_via_staging(rows: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned table, leaving it unchanged if computing the rows fails.

    Rows are written once to a sibling staging directory, then the files are moved into the table.
    """
    spark = rows.sparkSession
    storage = Storage(spark, path)
    if not storage.exists(path):
        write_layer(rows, path)
        return
    check_not_overwriting_input(rows, path)
    staging_dir = storage.new_folder(split(path)[0], "staged")
    try:
        write_layer(rows, staging_dir.location)
        write_layer(create_empty_df(spark, rows.schema), path)
        _move_data_files(storage, staging_dir.location, path)
    finally:
        staging_dir.remove()


def compact(
    spark: SparkSession, path: str, by: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact date partitions that have more files than their row count requires.

    Returns the number of data files per date before and after compaction.
    """
    recover_pending_commit(spark, path)
    # Merge schemas so the rewrite preserves columns that exist in only some files.
    table_df = read_layer(spark, path, mergeSchema="true")
    counts_before_df = truncate_lineage(
        _count_files_by_date(table_df, by, "files_before")
    )
    fragmented_df = counts_before_df.filter(
        f"files_before > ceil(row_count / {rows_per_file})"
    )
    if row_counts := dict(
        fragmented_df.select(col(by).cast("string"), "row_count").collect()
    ):
        rows = read_dates(spark, path, by, row_counts, table_df.schema)
        # Hash the file name and row index rather than the values to distinguish exact duplicates.
        salt = xxhash64("_metadata.file_name", "_metadata.row_index")
        compacted_df = repartition_by_date(rows, by, row_counts, rows_per_file, salt)
        commit(replace_dates(compacted_df, path, by, list(row_counts), clustered=True))
    counts_after_df = _count_files_by_date(
        read_layer(spark, path, table_df.schema), by, "files_after"
    )
    return (
        counts_before_df.unionByName(counts_after_df, allowMissingColumns=True)
        .groupBy(by)
        .agg(*(F.max(name).alias(name) for name in ("files_before", "files_after")))
    )


def _count_files_by_date(df: DataFrame, by: str, count_column: str) -> DataFrame:
    files_df = df.groupBy(by, col("_metadata.file_path")).count()
    return files_df.groupBy(by).agg(
        count("*").alias(count_column), F.sum("count").alias("row_count")
    )


def _validate_changes(storage: Storage, changes: Sequence[TableChange]) -> None:
    parent_dirs, names = zip(*(split(change.path) for change in changes))
    if len(set(parent_dirs)) > 1 or len(set(names)) < len(names):
        raise ValueError("Each change must be to a different table in the same folder")
    if changes[0].action == "replace":
        raise ValueError("The table that holds the journal cannot be replaced whole")
    for change in changes:
        # Spark would ignore data files placed alongside a table's partition directories.
        if change.action != "replace_dates" and storage.has_partitions(change.path):
            raise ValueError(
                f"{change.path} is partitioned, and this job needs a plain table"
            )


def _staging_path(journal: str, change_index: int) -> str:
    return join(journal, f"rows-{change_index}")


def _stage_change(change: TableChange, folder: str) -> None:
    if change.by:
        write_partitioned(change.rows, folder, change.by, clustered=change.clustered)
    else:
        write_layer(change.rows, folder)


def _build_journal_entry(
    storage: Storage, change: TableChange, staging_dir: str, owns_journal: bool
) -> dict:
    """Build the journal entry that describes a staged change."""
    staged_partitions = [
        entry.name for entry in storage.entries(staging_dir) if entry.is_folder
    ]
    return {
        "sibling": None if owns_journal else split(change.path)[1],
        "action": change.action,
        "by": change.by,
        "filled": staged_partitions,
        "emptied": sorted(
            {date_partition_name(change.by, day) for day in change.dates}
            - set(staged_partitions)
        ),
        "schema": change.rows.schema.jsonValue(),
    }


def _apply_staged_changes(
    spark: SparkSession, storage: Storage, home: str, journal: str
) -> None:
    for index, journal_entry in enumerate(
        json.loads(storage.read_text(join(journal, _PENDING_MANIFEST)))
    ):
        staging_dir = _staging_path(journal, index)
        schema = StructType.fromJson(journal_entry["schema"])
        path = (
            join(split(home)[0], journal_entry["sibling"])
            if journal_entry["sibling"]
            else home
        )
        if journal_entry["action"] == "append":
            _move_data_files(storage, staging_dir, path)
        elif journal_entry["action"] == "replace":
            _swap_files(storage, create_empty_df(spark, schema), staging_dir, path)
        else:
            _swap_date_partitions(
                storage,
                journal_entry,
                staging_dir,
                path,
                join(path, _REPLACED, split(journal)[1]),
            )
            if not storage.has_partitions(path):
                empty_df = create_empty_df(spark, schema).drop(journal_entry["by"])
                write_layer(
                    empty_df, join(path, date_partition_name(journal_entry["by"], None))
                )
    storage.move(join(journal, _PENDING_MANIFEST), join(journal, _FINISHED_MANIFEST))


def _move_data_files(storage: Storage, staging_dir: str, path: str) -> None:
    """Move staged Parquet files into the table. Idempotent, as moved files are no longer staged."""
    names = [
        entry.name
        for entry in storage.entries(staging_dir)
        if entry.name.endswith(".parquet")
    ]
    _run_in_parallel(
        lambda name: storage.move(join(staging_dir, name), join(path, name)), names
    )


def _swap_files(
    storage: Storage, nothing: DataFrame, staging_dir: str, path: str
) -> None:
    """Truncate a table and move the staged files in. Retries preserve files already moved."""
    marker_path = join(staging_dir, _CLEARED_MARKER)
    if not storage.exists(marker_path):
        write_layer(nothing, path)
        storage.make_folder(marker_path)
    _move_data_files(storage, staging_dir, path)


def _swap_date_partitions(
    storage: Storage, journal_entry: dict, staging_dir: str, path: str, backup_dir: str
) -> None:
    """Back up each affected partition and move in any replacement. Retries skip completed swaps."""
    staged_names, existing_names, backed_up_names = (
        {entry.name for entry in storage.entries(directory)}
        for directory in (staging_dir, path, backup_dir)
    )

    def swap_partition(name: str) -> None:
        if name in existing_names and name not in backed_up_names:
            storage.move(join(path, name), join(backup_dir, name))
        if name in staged_names:
            storage.move(join(staging_dir, name), join(path, name))

    _run_in_parallel(
        swap_partition,
        [
            *staged_names.intersection(journal_entry["filled"]),
            *journal_entry["emptied"],
        ],
    )


def _run_in_parallel(action: Callable[[str], None], names: Iterable[str]) -> None:
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(action, names))
