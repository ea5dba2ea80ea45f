"""Test graph-based search for near-duplicate embeddings against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import reference_component_ids, with_conflicting_columns
from tripstrata.llm import embedding_dedup
from tripstrata.llm.embedding_dedup import GraphSearchConfig, group_similar_embeddings
from tripstrata.llm.queries import embedding_duplicates, read_table
from tripstrata.llm.vector_graph import (
    Graph,
    build_edges,
    greedy_search,
    robust_prune,
    normalize_rows,
)
from tripstrata.session import create_local_df

SCHEMA = "vec_id bigint, embedding array<float>"
COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    noise = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * noise


def brute_force_groups(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_rows(vectors.astype(np.float32))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = reference_component_ids(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, root, n == root)
        for n, root in component_ids.items()
    ]


def test_robust_prune_drops_edge_with_closer_neighbour_in_same_direction():
    angles = np.radians([0, 10, 20, -30])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    edges = robust_prune(
        vectors, np.tile([3, 2, 1, 1, 0, -1], (4, 1)), degree=3, alpha=1.2
    )
    assert [edge for edge in edges[0] if edge >= 0] == [1, 3]


def test_greedy_search_finds_near_duplicates_of_unseen_queries():
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.normal(size=(2000, 32))).astype(np.float32)
    graph = Graph(vectors, build_edges(vectors, degree=24, alpha=1.2))
    nodes, _ = greedy_search(
        graph, rotate_vectors(rng, vectors[:300], 0.92).astype(np.float32), beam=16
    )
    assert np.mean(nodes[:, 0] == np.arange(300)) >= 0.95


def test_recall_at_threshold_recovers_after_failed_first_attempt(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_vectors(rng, base[:500], 0.9001),
            rotate_vectors(rng, base[500:900], 0.8999),
        ]
    )
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    actual = sorted(
        rows(
            group_similar_embeddings(
                df, search=GraphSearchConfig(shard_size=500, overlap=2)
            )
        )
    )
    degrees, expected = (
        np.array([row[1] for row in result])
        for result in (actual, brute_force_groups(vectors))
    )
    assert (degrees <= expected).all() and degrees.sum() >= 0.93 * expected.sum() > 900
    assert actual[0][-1] == pytest.approx(degrees.sum() / expected.sum(), abs=0.03)
    assert sum(not is_kept for *_, is_kept, _ in actual) == degrees.sum() // 2


def test_clusters_larger_than_shard_size_retain_edges(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(600, 48)))
    dense_cluster, border_points, sparse_cluster = (
        rotate_vectors(rng, np.tile(base[centre], (count, 1)), cosine)
        for centre, count, cosine in ((0, 500, 0.99), (0, 60, 0.93), (1, 350, 0.955))
    )
    vectors = np.vstack(
        [
            base,
            dense_cluster,
            border_points,
            sparse_cluster,
            np.tile(3 * dense_cluster[0], (400, 1)),
        ]
    )
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    actual = sorted(
        rows(
            group_similar_embeddings(df, search=GraphSearchConfig(shard_size=200)),
            *COLUMNS
        )
    )
    expected = brute_force_groups(vectors)
    assert [row[2:] for row in actual] == [row[2:] for row in expected]
    assert all(
        0.97 * want[1] <= got[1] <= want[1] for got, want in zip(actual, expected)
    )


def test_finds_all_edges_when_too_sparse_to_estimate_recall(spark):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(2000, 64)))
    vectors = np.vstack([base, rotate_vectors(rng, base[:12], 0.905)])
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    config = GraphSearchConfig(shard_size=200, overlap=1, audit_size=10)
    actual = sorted(rows(group_similar_embeddings(df, search=config)))
    assert actual == [(*row, 1.0) for row in brute_force_groups(vectors)]


def test_dense_cluster_does_not_mask_low_recall_on_isolated_pairs(spark):
    rng = np.random.default_rng(4)
    base = normalize_rows(rng.normal(size=(1000, 64)))
    dense_cluster = rotate_vectors(rng, np.tile(base[-1], (900, 1)), 0.999)
    vectors = np.vstack([rotate_vectors(rng, base[:30], 0.905), base, dense_cluster])
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    config = GraphSearchConfig(shard_size=400, overlap=1, attempts=1)
    actual = sorted(rows(group_similar_embeddings(df, search=config)))
    assert actual == [(*row, 1.0) for row in brute_force_groups(vectors)]


def test_multi_pass_comparison_counts_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "NUMBERS_PER_PASS", 600)
    base = np.random.default_rng(5).normal(size=(300, 6))
    vectors = np.vstack([base, base[:40], base[:10]])
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    actual = group_similar_embeddings(
        df, search=GraphSearchConfig(audit_size=0, audit_share=0.5)
    )
    assert sorted(rows(actual, *COLUMNS)) == brute_force_groups(vectors)


def test_invalid_and_dissimilar_vectors_have_no_edges(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    duplicates = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (12, [3e38, 1e37]),
        (None, [1e-40, -0.0]),
    ]
    singletons = [(20, [1.0, 0.0, 0.0]), (21, [-1.0, 0.0]), *enumerate(invalid)]
    groups = group_similar_embeddings(
        with_conflicting_columns(
            create_local_df(spark, duplicates + singletons, SCHEMA)
        )
    )
    expected = [(n, 3, 10, n == 10) for n, _ in duplicates] + [
        (n, 0, n, True) for n, _ in singletons
    ]
    assert_same_rows(rows(groups, *COLUMNS), expected)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    embeddings = sorted(
        rows(read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding")
    )
    groups = brute_force_groups(np.array([vector for _, vector in embeddings]))
    expected = [
        (embeddings[n][0], degree, embeddings[root][0], is_kept)
        for n, degree, root, is_kept in groups
    ]
    assert_same_rows(rows(embedding_duplicates(spark, sample_dir), *COLUMNS), expected)


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(create_local_df(spark, [], SCHEMA)).isEmpty()
