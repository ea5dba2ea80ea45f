"""Helpers for running vectorised code in Spark tasks on size-bounded Arrow slices."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstrata.session import shuffle_partitions
from tripstrata.sources.shipping import ship_package

# Vectorised code uses tens of bytes of memory per byte of text, so limit the input per call.
SLICE_SIZE = 2 << 20
_ROW_OVERHEAD = 256


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce("text", lit("")))


def doc_id_ddl(docs: DataFrame) -> str:
    """Return the DDL field definition for ``doc_id``, using its type in ``docs``."""
    return f"doc_id {docs.select('doc_id').dtypes[0][1]}"


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    size: int = SLICE_SIZE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each slice, with one array per argument."""
    ship_package(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(columns[0], size)
        results = [
            func(*(column[row_slice] for column in columns)) for row_slice in slices
        ]
        _release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)


def map_slices(
    df: DataFrame,
    func: Callable[..., Iterator[list]],
    schema: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func``, which takes one Arrow array per column and yields lists of output columns.

    Input batches are sliced by the size of the last column.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch.columns[-1], size):
                for columns in func(*batch[row_slice].columns):
                    yield pa.record_batch(columns, schema=arrow_schema)
        _release_memory()

    return df.toDF(*(f"_{i}" for i in range(len(df.columns)))).mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], list], schema: str
) -> DataFrame:
    """Apply ``func``, which returns output columns, to each group. Group size must be bounded.

    Groups are expensive to process relative to their size, so their partitions are never coalesced.
    """
    spark = df.sparkSession
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(func(group), schema=arrow_schema)

    repartitioned = df.repartition(shuffle_partitions(spark), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(apply, schema)


def slice_by_size(column: pa.Array, size: int = SLICE_SIZE) -> list[slice]:
    """Return row slices of about ``size`` bytes or list elements, without splitting any value."""
    row_sizes = np.full(len(column), _ROW_OVERHEAD)
    if pa.types.is_list(column.type):
        row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
    elif not pa.types.is_primitive(column.type):
        row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(row_sizes) // size)) + 1
    return [slice(start, end) for start, end in pairwise([0, *boundaries, len(column)])]


def _release_memory() -> None:
    """Release freed memory to the OS so the executor can use it while the worker is idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
