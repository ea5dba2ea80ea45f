"""Test distributed algorithms against brute-force references on adversarial inputs."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_column, rows
from tripstrata.operators import duplicates, quantiles, reports, sketches
from tripstrata.operators.clipping import sigma_clip
from tripstrata.operators.components import connected_components
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.operators.kmeans import fit_centres
from tripstrata.operators.profiling import profile_columns
from tripstrata.operators.ranking import top_with_ties
from tripstrata.operators.regression import fit_linear, fit_grouped_ols
from tripstrata.operators.sampling import sample_per_group
from tripstrata.session import session_settings, create_local_df


def reference_components(nodes, edges) -> list[set]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return list({id(group): group for group in groups.values()}.values())


def test_connected_components_handles_long_shuffled_chains_and_hubs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, n) for n in range(400, 450)]
        + [(7, 7), (7, 7)]
    )
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    groups = reference_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert_same_rows(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint")),
        expected,
    )


def test_cluster_nearby_points_matches_pairwise_reference(spark):
    rng, tolerance = random.Random(0), 3
    points = [
        (rng.randrange(2), rng.randrange(-40, 560), rng.randrange(-9, 9))
        for _ in range(700)
    ]
    points += points[:20] + [(5, 511, 0), (5, 514, 3), (6, 511, 0), (6, 515, 0)]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(points), 2)
        if a[0] == b[0]
        and abs(a[1] - b[1]) <= tolerance
        and abs(a[2] - b[2]) <= tolerance
    ]
    expected = []
    for group in reference_components(range(len(points)), edges):
        keys, xs, ys = zip(*(points[i] for i in group))
        if len(group) > 1:
            expected.append((keys[0], min(xs), max(xs), min(ys), len(group)))
    df = create_local_df(spark, points, "key int, x bigint, y bigint")
    assert_same_rows(duplicates.cluster_nearby_points(df, ["key"], tolerance), expected)


def test_deduplication_does_not_merge_rows_on_hash_collision(spark):
    # Spark's hash skips nulls, so the first two rows have the same hash.
    data = [
        ("x", None, "f1"),
        (None, "x", "f1"),
        ("y", None, "f2"),
        ("y", None, "f1"),
    ] * 2
    deduplicated = duplicates.deduplicate_with_counts(
        create_local_df(
            spark, [*data, ("z", "z", "f3")], "a string, b string, f string"
        ),
        "ab",
        "f",
    )
    assert_same_rows(
        deduplicated,
        [
            ("x", None, "f1", 2, 1),
            (None, "x", "f1", 2, 1),
            ("y", None, "f1", 4, 2),
            ("z", "z", "f3", 1, 1),
        ],
    )


def test_ranks_are_exact_when_groups_span_many_range_partitions(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.gauss(0, 1) for _ in range(2001)] + [0.5] * 900,
        "one": [3.0],
    }
    df = create_local_df(
        spark, [(k, v) for k in groups for v in groups[k]], "k string, value double"
    )
    probabilities = [0, 0.1, 0.3, 0.5, 0.7, 1]
    ranks = {
        f"at_{i}": quantiles.quantile_rank_sql(p) for i, p in enumerate(probabilities)
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sliced = quantiles.slice_by_range(quantiles.count_values(df, ["k"]), ["k"])
    assert len(set(collect_column(sliced, "slice"))) > 4
    expected = [
        (k, len(v), *np.quantile(v, probabilities, method="inverted_cdf").tolist())
        for k, v in groups.items()
    ]
    assert_same_rows(quantiles.values_at_ranks(sliced, ["k"], ranks), expected)
    assert_same_rows(
        quantiles.low_cardinality_values_at_ranks(sliced, ["k"], ranks), expected
    )


def test_profile_is_numerically_stable_and_includes_all_nan_columns(spark):
    values = [1e9 + step / 8 for step in range(6)]
    df = create_local_df(
        spark, [(value, math.nan) for value in values], "far double, void double"
    )
    mean = statistics.fmean(values)
    stddev = statistics.pstdev(values)
    assert_same_rows(
        profile_columns(df, ["far", "void"]),
        [
            ("far", 0, 0, 0, 0, 6, values[0], values[-1], mean, stddev, mean),
            ("void", 0, 6, 0, 0, 0, None, None, None, None, None),
        ],
    )


def test_sigma_clipping_matches_iterative_reference(spark):
    rng = np.random.default_rng(0)
    groups = {
        "heavy_tails": rng.standard_cauchy(20_000),
        "narrow": 1e6 + rng.standard_t(3, 5_000) / 1000,
        "one_giant": np.append(rng.lognormal(2, 0.5, 5_000), 1e15),
        "constant": np.full(50, 0.1),
    }
    expected = []
    for name, values in groups.items():
        inliers, iterations = values, 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        stats = float(inliers.mean()), float(inliers.std())
        expected.append(
            (name, len(inliers), len(values) - len(inliers), iterations, *stats)
        )
    data = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    assert_same_rows(
        sigma_clip(create_local_df(spark, data, "k string, value double"), "k"),
        expected,
    )


def test_top_n_includes_ties_at_cutoff(spark):
    df = create_local_df(
        spark, [("a", v) for v in (9, 8, 8, 8, 7)] + [("b", 1)], "k string, v int"
    )
    expected = [("a", 9, 1, 40), *[("a", 8, 2, 40)] * 3, ("b", 1, 1, 1)]
    assert_same_rows(top_with_ties(df, "k", "v", 3), expected)


def test_sample_represents_duplicates_proportionally_and_ignores_partitioning(spark):
    # In each of 40 groups, half of the 400 rows are duplicates of one record.
    df = spark.range(16_000).selectExpr(
        "id div 400 AS k", "greatest(id % 400 - 199, 0) AS v"
    )
    sample = rows(sample_per_group(df, "k", 50))
    assert Counter((k, size) for k, size, _ in sample) == {
        (k, 400): 50 for k in range(40)
    }
    assert sum(v == 0 for *_, v in sample) / len(sample) == pytest.approx(0.5, abs=0.04)
    assert max(Counter(row for row in sample if row[2]).values()) == 1
    assert_same_rows(sample_per_group(df.repartition(5), "k", 50), sample)
    assert sorted(rows(sample_per_group(df, "k", 50, seed=1))) != sorted(sample)


def test_frequent_values_threshold_is_inclusive(spark):
    df = spark.range(700).selectExpr(
        "if(id < 7, '', if(id < 13, 'rare', string(id))) AS a"
    )
    assert rows(sketches.frequent_values(df, ["a"], 0.01)) == [("a", "", 7)]


def test_grouped_ols_returns_null_for_rank_deficient_groups(spark):
    grid = [(x / 10, y / 10) for x in range(5) for y in range(5)]
    data = [("exact", x, y, 1 + 2 * x - 3 * y) for x, y in grid]
    data += [("constant", 0.1, y, y) for _, y in grid] + [
        ("line", x, 3 * x + 1, x) for x, _ in grid
    ]
    points = create_local_df(
        spark, data, "k string, x double, y double, t double"
    ).repartition(4)
    fitted = fit_grouped_ols(points, ["k"], "t", "x", "y")
    assert_same_rows(
        fitted.selectExpr("k", "intercept", "slope_x", "slope_y", "round(rmse, 6)"),
        [
            ("exact", 1.0, 2.0, -3.0, 0.0),
            ("constant", *[None] * 4),
            ("line", *[None] * 4),
        ],
    )


def test_linear_fit_is_robust_to_outliers_and_falls_back_on_missing_features(spark):
    rng = random.Random(0)
    features = [(rng.random(), rng.random()) for _ in range(500)]
    data = [(a, b, 1 + 2 * a + 4 * b) for a, b in features] + [(0.9, 0.9, 100.0)] * 10
    train_df = create_local_df(spark, data, "a double, b double, t double")
    model = fit_linear(train_df, "t", [("a", "b"), ("a",)], usual_error=0.1, passes=4)
    test_df = create_local_df(
        spark, [(0.5, 1.0), (0.5, None), (None, 1.0)], "a double, b double"
    )
    both, only_a, missing_a = collect_column(
        test_df.selectExpr(f"{model.sql} AS t"), "t"
    )
    assert (both, only_a, missing_a) == (
        pytest.approx(6, abs=0.05),
        pytest.approx(4, abs=0.3),
        None,
    )


def test_kmeans_separates_tight_clusters_in_same_grid_cell(spark):
    rng = random.Random(0)
    true_centres = [(0.5, 0.5), (0.5001, 0.5), (0.9, 0.1)]
    points = [(x + rng.gauss(0, 1e-6), y) for x, y in true_centres for _ in range(100)]
    centres = fit_centres(
        create_local_df(spark, points, "x double, y double"), 3, 1.0, 1e-3
    )
    assert np.allclose(centres, true_centres, atol=1e-6, rtol=0)


def test_kmeans_returns_no_more_centres_than_distinct_points(spark):
    distinct = [(0.1, 0.1), (0.1 + 1e-12, 0.1), (0.7, 0.3)]
    points = create_local_df(spark, distinct * 7, "x double, y double")
    assert fit_centres(points, 12, 1.0, 1e-3) == distinct


@pytest.mark.parametrize(
    "max_bytes, strategy", [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcasts_only_within_size_threshold(spark, capsys, max_bytes, strategy):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_bytes), "id"
        )
        joined.explain()
        assert strategy in capsys.readouterr().out
        assert joined.count() == 10


def test_sort_order_of_nulls_and_nan(spark):
    data = [(1.0, "b"), (None, "c"), (math.nan, "d"), (1.0, "a"), (2.0, None)]
    df = create_local_df(spark, data, "v double, name string")
    descending = reports.sort_by_metric(df, "v", ["name"])
    assert collect_column(descending, "name") == ["d", None, "a", "b", "c"]
    assert collect_column(reports.preview(df, 2, order_by=["name"]), "name") == [
        None,
        "a",
    ]
    assert rows(reports.row_count(reports.preview(df, 3))) == [(3,)]


def test_kmeans_separates_tight_clusters_among_many_sparse_cells(spark):
    background = spark.range(90_000).selectExpr(
        "id % 300 / 300 AS x", "id div 300 / 300 AS y"
    )
    clusters = spark.range(2_000).selectExpr("1e4 + id % 2 * 20 AS x", "0D AS y")
    centres = fit_centres(background.union(clusters), 3, 3e4, 1e-3)
    assert np.allclose(centres, [(0.5, 0.5), (1e4, 0), (1e4 + 20, 0)], atol=0.01)
