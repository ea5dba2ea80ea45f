"""Assign vectors to overlapping clusters and split the clusters into shards of bounded size.

Oversized clusters are split recursively by spherical k-means, each fitted on its own sample, so
the full set of centres never has to be collected in one place. Each vector is assigned to the few
nearest clusters that could contain a near-duplicate of it.

A dense cluster keeps a single centre, since any split would lose similarity edges. If oversized,
it is partitioned into several shards, which then require a cross-shard search. Its *core* vectors,
those within half the threshold angle of the centre, are all connected and need no such search.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from tripstrata.llm.arrays import to_list_array, to_matrix, lengths_to_offsets
from tripstrata.llm.tasks import map_groups
from tripstrata.llm.vector_graph import normalize_rows
from tripstrata.operators.joins import lookup_join
from tripstrata.sources.scratch import Scratch

# Maximum child clusters per split, and the approximate number of vectors sampled per child.
MAX_BRANCHES = 256
SAMPLE_PER_BRANCH = 32
KMEANS_PASSES = 8

# A cluster with more than this fraction of its parent's vectors is dense and is not split again.
_DOMINANT_SHARE = 0.75
_CHOICES_SCHEMA = "choices array<struct<branch: bigint, closeness: double>>"


def shard_vectors(
    nodes: DataFrame, threshold: float, shard_size: int, overlap: int, scratch: Scratch
) -> DataFrame:
    """Assign each ``node`` and ``vector`` to up to ``overlap`` clusters, one row per assignment.

    ``cluster`` and ``shard`` identify a shard of about ``shard_size`` vectors or fewer. The first
    ``rim_shards`` of a cluster's ``shards`` hold the vectors that are not ``in_core``. Vectors of
    different dimensions never share a cluster.
    """
    members = nodes.selectExpr(
        "node",
        "vector",
        "bigint(size(vector)) AS cluster",
        "double(-1) AS closeness",
        "double('inf') AS parent_size",
    )
    replication_factor = overlap
    while True:
        sizes = members.groupBy("cluster", "parent_size").agg(count("*").alias("size"))
        branches = least(
            ceil(2 * replication_factor * col("size") / shard_size), lit(MAX_BRANCHES)
        )
        oversized = scratch.store(
            sizes.filter(
                f"size > {shard_size} AND size <= {_DOMINANT_SHARE} * parent_size"
            ).select("cluster", "size", branches.alias("branches"))
        )
        if oversized.isEmpty():
            return _assign_shards(members, threshold, shard_size)
        members = scratch.store(
            _split_large_clusters(members, oversized, threshold, shard_size, overlap)
        )
        replication_factor = 1


def _split_large_clusters(
    members: DataFrame,
    oversized: DataFrame,
    threshold: float,
    shard_size: int,
    overlap: int,
) -> DataFrame:
    """Split oversized clusters and keep up to ``overlap`` nearest clusters for each vector."""
    with_sizes = lookup_join(members, oversized, ["cluster"], "left").withColumns(
        {"draw": xxhash64("cluster", "vector"), "parts": ceil(col("size") / shard_size)}
    )
    sample = with_sizes.filter(f"pmod(draw, size) < branches * {SAMPLE_PER_BRANCH}")
    fit = partial(_fit_centres, threshold=threshold)
    centres = map_groups(
        sample, ["cluster"], fit, "cluster bigint, parts bigint, centres binary"
    )

    # Append one extra row to each partition of a cluster to carry the fitted centres.
    partitions = (
        with_sizes.filter("size IS NOT NULL")
        .selectExpr("cluster", "pmod(draw, parts) AS part", "size", "node", "vector")
        .unionByName(
            centres.selectExpr(
                "cluster", "explode(sequence(0, parts - 1)) AS part", "centres"
            ),
            allowMissingColumns=True,
        )
    )
    vector_type = members.schema["vector"].dataType.simpleString()
    assignments = map_groups(
        partitions,
        ["cluster", "part"],
        partial(_choose_branches, threshold=threshold, overlap=overlap),
        f"node bigint, vector {vector_type}, cluster bigint, size bigint, {_CHOICES_SCHEMA}",
    )
    reassigned = assignments.selectExpr("*", "inline(choices)").selectExpr(
        "node", "vector", "xxhash64(cluster, branch) AS cluster", "closeness", "size"
    )
    nearest_first = Window.partitionBy("node").orderBy(desc("closeness"), "cluster")
    return (
        with_sizes.filter("size IS NULL")
        .select(members.columns)
        .union(reassigned)
        .withColumn("place", row_number().over(nearest_first))
        .filter(f"place <= {overlap}")
        .drop("place")
    )


def _assign_shards(members: DataFrame, threshold: float, shard_size: int) -> DataFrame:
    """Add the shard columns, each vector's list of ``clusters``, and its ``core`` cluster."""
    # Cosine of half the threshold angle, plus an epsilon so rounding cannot create a false edge.
    is_central = col("closeness") >= math.sqrt((1 + threshold) / 2) + 1e-9
    dense_clusters = members.groupBy("cluster").count().filter(f"count > {shard_size}")
    node_window = Window.partitionBy("node")
    is_core_candidate = is_central & col("count").isNotNull()
    annotated = (
        lookup_join(members, dense_clusters, ["cluster"], "left")
        .withColumn("clusters", collect_list("cluster").over(node_window))
        .withColumn(
            "core", F.min(when(is_core_candidate, col("cluster"))).over(node_window)
        )
        .withColumn("in_core", expr("core <=> cluster"))
    )
    shard_counts = (
        annotated.filter("count IS NOT NULL")
        .groupBy("cluster")
        .agg(
            expr(f"ceil(count_if(NOT in_core) / {shard_size}) AS rim"),
            expr(f"ceil(count_if(in_core) / {shard_size}) AS inner"),
        )
    )
    return (
        lookup_join(annotated, shard_counts, ["cluster"], "left")
        .fillna({"rim": 1, "inner": 0})
        .selectExpr(
            *("node", "vector", "cluster", "clusters", "core"),
            "if(in_core, rim, 0) + pmod(xxhash64(vector), if(in_core, inner, rim)) AS shard",
            "rim + inner AS shards",
            "rim AS rim_shards",
        )
    )


def _fit_centres(sample: pa.Table, threshold: float) -> list:
    vectors = normalize_rows(to_matrix(sample.sort_by("draw")["vector"]))
    centres = vectors[: sample["branches"][0].as_py()]
    for _ in range(KMEANS_PASSES):
        centres = centres[~np.tril(centres @ centres.T >= threshold, -1).any(axis=1)]
        sums = np.zeros_like(centres)
        np.add.at(sums, (vectors @ centres.T).argmax(axis=1), vectors)
        centres = normalize_rows(
            np.where(sums.any(axis=1, keepdims=True), sums, centres)
        )
    return [sample["cluster"][:1], sample["parts"][:1], [centres.tobytes()]]


def _choose_branches(part: pa.Table, threshold: float, overlap: int) -> list:
    """Select each vector's nearest centres, skipping those whose cluster boundary is too far away.

    If two similar vectors have different nearest centres, one of them lies within half the
    threshold angle of the boundary between those centres.
    """
    rows = part.filter(part["centres"].is_null())
    if not len(rows):
        return [[]] * 5
    vectors = normalize_rows(to_matrix(rows["vector"]))
    centres = np.frombuffer(part["centres"].drop_null()[0].as_py()).reshape(
        -1, vectors.shape[1]
    )
    cosines = vectors @ centres.T
    nearest = np.argsort(-cosines, axis=1)[:, :overlap]
    similarity = np.take_along_axis(cosines, nearest, axis=1)
    centre_dists = np.sqrt(
        (2 - 2 * (centres @ centres.T)[nearest[:, :1], nearest]).clip(0)
    )
    mask = (
        similarity[:, :1] - similarity
        <= centre_dists * math.sqrt((1 - threshold) / 2) + 1e-9
    )
    choices = pa.StructArray.from_arrays(
        [nearest[mask], similarity[mask]], ["branch", "closeness"]
    )
    passthrough_columns = rows.select(["node", "vector", "cluster", "size"]).columns
    return [
        *passthrough_columns,
        to_list_array(choices, lengths_to_offsets(mask.sum(axis=1))),
    ]
