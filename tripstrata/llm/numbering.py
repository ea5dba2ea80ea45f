"""Global row numbering by sort key, without an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tripstrata.operators.joins import broadcast_if_small, helper_column
from tripstrata.session import create_local_df
from tripstrata.sources.scratch import Scratch, materialize

# monotonically_increasing_id stores the row offset in this many low bits and the partition id above.
_ROW_OFFSET_BITS = 33
_KEY, _TIE, _ID, _PART, _START = map(
    helper_column, ("key", "tie", "id", "part", "start")
)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add contiguous zero-based row numbers, and return the DataFrame and its row count.

    The result is independent of the input partitioning. Nulls sort first, and ties are broken by
    row contents. If the keys are unique, only the keys are sorted, and the row numbers are joined
    back to the rows.
    """
    keyed = df.withColumn(_KEY, struct(*order_by)).drop(output_col)
    if keyed.groupBy(_KEY).count().filter("count > 1").isEmpty():
        with Scratch() as scratch:
            row_numbers, row_count = _assign_contiguous_ids(
                scratch.store(_sort_with_monotonic_id(keyed.select(_KEY), _KEY)),
                output_col,
            )
            return (
                keyed.join(broadcast_if_small(row_numbers), _KEY).drop(_KEY),
                row_count,
            )

    # Exact duplicates are interchangeable, so the source partition id can split up a skewed group.
    tiebreaker = struct(xxhash64(to_json(struct("*"))), spark_partition_id())
    sorted_df = _sort_with_monotonic_id(
        keyed.withColumn(_TIE, tiebreaker), _KEY, _TIE
    ).drop(_KEY, _TIE)
    return _assign_contiguous_ids(materialize(sorted_df), output_col)


def _sort_with_monotonic_id(df: DataFrame, *order_by: str) -> DataFrame:
    return df.orderBy(*order_by).withColumn(_ID, monotonically_increasing_id())


def _assign_contiguous_ids(
    sorted_df: DataFrame, output_col: str
) -> tuple[DataFrame, int]:
    """Make the monotonic ids of a materialised DataFrame contiguous across partitions."""
    with_partition_id = sorted_df.withColumn(_PART, shiftright(_ID, _ROW_OFFSET_BITS))
    partition_sizes = dict(sorted(with_partition_id.groupBy(_PART).count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets_df = create_local_df(
        sorted_df.sparkSession, offsets, f"{_PART} bigint, {_START} bigint"
    )
    row_number = col(_START) + col(_ID) % (1 << _ROW_OFFSET_BITS)
    numbered = with_partition_id.join(broadcast(offsets_df), _PART).withColumn(
        output_col, row_number
    )
    return numbered.drop(_ID, _PART, _START), sum(partition_sizes.values())
