"""Deterministic corpus shuffling and sharding using a Feistel permutation of row numbers.

Row ``r`` maps to position ``p = permutation(r)``, which is slot ``p // n_shards`` of shard
``p % n_shards``. Given the seed and row count, the mapping can be computed in either direction
without an index. Shard sizes differ by at most one row.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripstrata.llm.arrays import splitmix64_mix
from tripstrata.llm.numbering import add_row_numbers
from tripstrata.llm.tasks import make_arrow_udf
from tripstrata.operators.joins import helper_column
from tripstrata.session import shuffle_partitions
from tripstrata.sources.layers import read_layer

ROUNDS = 6
ROWS_PER_FILE = 50_000


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``range(size)``.

    The Feistel network's domain is ``size`` rounded up to a power of four. Out-of-range outputs are
    permuted again until they are in range (cycle walking), which takes under four passes on average
    (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    seed: int = 0

    def apply(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seeds = np.full(ROUNDS, self.seed % 2**64, np.uint64)
        return splitmix64_mix(
            splitmix64_mix(seeds) + np.arange(1, ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(math.ceil((self.size - 1).bit_length() / 2), 1)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64_mix(right + key) & mask)
            # Undo the final swap so that the same rounds with reversed keys compute the inverse.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def with_shard(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based, contiguous ``shard`` and ``slot`` columns. Rows are numbered by ``doc_id``.

    Assignments are independent of input partitioning and order. Every row gets its own slot, even
    if its id is null or duplicated. Duplicate texts are shuffled like any other rows.
    """
    return _assign_shard_slots(docs, n_shards, seed)[0]


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write ``with_shard`` output to a new Parquet table partitioned by shard, and read it back.

    Each file holds a sorted, contiguous range of one shard's slots and is written by its own task.
    """
    spark = docs.sparkSession
    sharded, n_rows = _assign_shard_slots(docs, n_shards, seed)
    slots_per_shard = max(math.ceil(n_rows / n_shards), 1)
    files_per_shard = max(
        math.ceil(slots_per_shard / rows_per_file),
        shuffle_partitions(spark) // n_shards,
    )
    partition_id = expr(
        f"int(shard * {files_per_shard} + slot * {files_per_shard} div {slots_per_shard})"
    )
    sorted_docs = sharded.repartitionById(
        n_shards * files_per_shard, partition_id
    ).sortWithinPartitions("shard", "slot")
    sorted_docs.write.parquet(path, partitionBy="shard", compression="zstd")
    return read_layer(spark, path, sharded.schema)


def _assign_shard_slots(
    docs: DataFrame, n_shards: int, seed: int
) -> tuple[DataFrame, int]:
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    row_col = helper_column("row")
    numbered, n_rows = add_row_numbers(docs, ["doc_id"], row_col)
    permutation = FeistelPermutation(n_rows, seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    permuted = numbered.withColumn(
        row_col, make_arrow_udf(docs.sparkSession, permute, "bigint")(row_col)
    )
    shard_columns = {
        "shard": expr(f"int({row_col} % {n_shards})"),
        "slot": expr(f"{row_col} div {n_shards}"),
    }
    return permuted.withColumns(shard_columns).drop(row_col), n_rows
