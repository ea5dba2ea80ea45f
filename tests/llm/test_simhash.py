"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    reference_component_ids,
    make_documents_from_rows,
    with_conflicting_columns,
)
from tripstrata.llm.covering import anchors, find_hamming_pairs
from tripstrata.llm.groups import dense_connected_components
from tripstrata.llm.queries import read_table, simhash_groups
from tripstrata.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    near_duplicate_groups,
)
from tripstrata.session import session_settings, create_local_df


def reference_fingerprint(text: str | None, size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + size] for i in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    simhashes = {doc_id: reference_fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 2
    ]
    return [
        (doc_id, simhashes[doc_id], group_id)
        for doc_id, group_id in reference_component_ids(simhashes, edges).items()
    ]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def flip_random_bits(rng: random.Random, value: int, num_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_on_edge_case_texts(size):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [signed(reference_fingerprint(text, size)) for text in texts]
    assert fingerprints(pa.array(texts), size).to_pylist() == expected
    assert fingerprints(pa.array(texts)[1:3], size).to_pylist() == [0, 0]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_one_neighbour_in_each_pair_probes_the_others_primary_anchor(distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(3000)]
    neighbours = [flip_random_bits(rng, value, distance) for value in values]
    left_anchors, right_anchors = (
        anchors(pa.array(map(signed, side)), distance) for side in (values, neighbours)
    )
    assert all(
        a[0] in b or b[0] in a
        for a, b in zip(left_anchors.to_pylist(), right_anchors.to_pylist())
    )


def test_tiling_a_skewed_anchor_returns_each_pair_exactly_once(spark):
    rng = random.Random(0)
    clustered_values = [
        flip_random_bits(rng, 0, rng.randint(0, 3)) for _ in range(1500)
    ]
    fingerprints_df = create_local_df(
        spark, [(signed(value),) for value in clustered_values], "fingerprint bigint"
    )
    expected = [
        pair
        for pair in combinations(set(clustered_values), 2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    ]
    actual = rows(find_hamming_pairs(fingerprints_df, 2, tile=20))
    assert sorted(map(sorted, actual)) == sorted(
        sorted(map(signed, pair)) for pair in expected
    )


def test_connected_components_merge_across_arrow_batches(spark):
    edges = spark.range(300).filter("id != 149").selectExpr("id", "id + 1")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        groups = dense_connected_components(edges)
    assert_same_rows(groups, [(n, 150 * (n > 150)) for n in range(1, 301) if n != 150])


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = reference_groups(
        dict(rows(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    )
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    expected_hex = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    ]
    assert_same_rows(simhash_groups(spark, sample_dir), expected_hex)


def test_groups_match_reference_when_a_third_of_rows_are_duplicates(spark):
    original = prose(1, 400)
    near_duplicates = [f"{original} {prose(seed, 2)}" for seed in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[prose(2)] * 200,
        *map(prose, range(3, 200)),
    ]
    groups = near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, texts))
    )
    expected = reference_groups(dict(enumerate(texts)))
    assert_same_rows(
        groups,
        [(doc_id, signed(value), group_id) for doc_id, value, group_id in expected],
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = map(prose, range(4))
    input_rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, a.upper()),
        (5, b),
        (None, c),
        (None, c),
        (2, d),
        (5, d),
    ]
    docs = with_conflicting_columns(
        make_documents_from_rows(
            spark, [(*row, None) for row in [*input_rows, (9, None), (8, "")]]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        rows(deduplicated_df, "doc_id", "text"),
        [(5, a), (5, b), (None, c), (2, d), (8, "")],
    )


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()
