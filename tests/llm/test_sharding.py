"""Test the Feistel permutation and the shard assignment based on it."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_from_rows,
    with_conflicting_columns,
)
from tripstrata.llm.queries import read_table, shard_manifest
from tripstrata.llm.sharding import FeistelPermutation, with_shard, write_shards
from tripstrata.session import session_settings

MANY_PARTITIONS_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_invertible_at_any_size(size):
    permutation = FeistelPermutation(size, seed=7)
    indices = np.arange(size)
    positions = permutation.apply(indices)
    assert sorted(positions) == list(indices) == list(permutation.invert(positions))


def test_different_seeds_give_uncorrelated_permutations():
    indices = np.arange(20_000)
    permutations = [
        FeistelPermutation(10**12, seed).apply(indices) for seed in (0, 1, -1)
    ]
    assert np.abs(np.corrcoef([indices, *permutations]) - np.eye(4)).max() < 0.03
    with pytest.raises(ValueError):
        FeistelPermutation(10).apply([10])


def test_sample_manifest_matches_permutation(spark, sample_dir):
    docs = sorted(rows(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    positions = FeistelPermutation(len(docs)).apply(np.arange(len(docs))).tolist()
    expected = [
        (
            doc_id,
            len(text.encode()) + 8,
            crc32(text.encode()),
            "rows",
            pos % 24,
            pos // 24,
            None,
        )
        for (doc_id, text), pos in zip(docs, positions)
    ]
    assert_same_rows(shard_manifest(spark, sample_dir), expected)


def test_edge_case_rows_get_unique_slots_independent_of_partitioning(spark, tmp_path):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(3, "again")] * 20,
        (None, "a"),
        (None, "b"),
    ]
    docs = with_conflicting_columns(
        make_documents_from_rows(spark, [(*row, None) for row in input_rows])
    )
    columns = ("shard", "slot", "doc_id", "text")
    assignments = rows(with_shard(docs, 5, seed=3), *columns)
    assert sorted(slot * 5 + shard for shard, slot, *_ in assignments) == list(
        range(len(input_rows))
    )
    assert Counter(row[2:] for row in assignments) == Counter(input_rows)

    with session_settings(spark, MANY_PARTITIONS_NO_BROADCAST_CONF):
        written_df = write_shards(
            docs.repartition(3), str(tmp_path / "out"), 5, 3, rows_per_file=4
        )
    assert_same_rows(rows(written_df, *columns), assignments)
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [[0, 1, 2, 3], [4, 5, 6]]


def test_empty_input(spark, tmp_path):
    assert write_shards(make_documents(spark, []), str(tmp_path / "out"), 24).isEmpty()
