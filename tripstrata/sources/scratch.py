"""Scratch space on the cluster's shared storage, which survives executor loss."""

import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tripstrata.session import session_defaults
from tripstrata.sources.layers import WRITE_SETTINGS, read_layer
from tripstrata.sources.storage import OwnFolder, Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_root = f"file://{tempfile.gettempdir()}"
    temp_dir = Storage(spark, temp_root).new_folder(temp_root, "tripstrata")
    temp_dir.remove_at_exit()
    sc.setCheckpointDir(temp_dir.location)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession) -> str:
    """Create an empty directory on shared storage, deleted when the Spark application ends."""
    shared_dir = shared_folder(spark)
    workspace_dir = Storage(spark, shared_dir).new_folder(shared_dir, "workspace")
    workspace_dir.remove_at_exit()
    return workspace_dir.location


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint a small aggregate to shared storage and return the checkpointed DataFrame.

    Partitioning is preserved. Use ``Scratch`` for results that grow with the input row count.
    """
    spark = df.sparkSession
    shared_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet for reuse until the Spark application ends."""
    return _copy_to_parquet(df, new_workspace(df.sparkSession))


class Scratch:
    """Context manager that materializes intermediate results as Parquet and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, OwnFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to shared storage and return a DataFrame backed by the written files."""
        shared_dir = shared_folder(df.sparkSession)
        staging_dir = Storage(df.sparkSession, shared_dir).new_folder(
            shared_dir, "staged"
        )
        try:
            stored_df = _copy_to_parquet(df, staging_dir.location)
        except BaseException:
            staging_dir.remove()
            raise
        self._folders[stored_df] = staging_dir
        return stored_df

    def release(self, *stored_dfs: DataFrame) -> None:
        """Delete the files of stored DataFrames that will not be read again."""
        for stored_df in stored_dfs:
            self._folders.pop(stored_df).remove()

    def keep(self, stored_df: DataFrame) -> DataFrame:
        """Retain a stored DataFrame beyond the ``with`` block, until the Spark application ends."""
        self._folders.pop(stored_df).remove_at_exit()
        return stored_df


def _copy_to_parquet(df: DataFrame, path: str) -> DataFrame:
    with session_defaults(df.sparkSession, WRITE_SETTINGS):
        df.write.parquet(path, mode="append", compression="zstd")
    return read_layer(df.sparkSession, path, df.schema)
