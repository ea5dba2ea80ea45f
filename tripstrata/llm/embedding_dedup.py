"""Near-duplicate detection for embeddings, using range search on a nearest-neighbour graph.

1. Vectors are deduplicated and partitioned into overlapping cluster shards.
2. Each shard builds a robustly pruned graph, and adjacency lists are merged across shards.
3. Within each shard, every vector queries the merged graph from the shard's medoid, widening the
   beam while it keeps finding near-duplicates. Candidates are verified in double precision.
4. An audit sample is compared with all other vectors. If recall on the sample is too low, the
   search is retried with twice the overlap and beam width.
5. If the sample has too few links to estimate recall, or no attempt reaches the target, the
   remaining vectors are also compared by brute force, which finds every link.

Links are counted and reduced to components within each shard, so pairs are never materialised.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tripstrata.llm.arrays import to_list_array, to_matrix, lengths_to_offsets
from tripstrata.llm.groups import dense_connected_components, merge_labels
from tripstrata.llm.tasks import map_groups, map_slices
from tripstrata.llm.vector_graph import (
    NO_EDGE,
    Graph,
    build_edges,
    edge_table,
    range_search,
    rescale_vectors,
    row_blocks,
    normalize_rows,
)
from tripstrata.llm.vector_shards import shard_vectors
from tripstrata.operators.joins import salted_join
from tripstrata.sources.scratch import Scratch, materialize

log = logging.getLogger(__name__)

# Searches run in single precision, so they accept candidates this far below the threshold.
_COSINE_TOLERANCE = 1e-4
# Approximate number of vector elements per broadcast. Larger inputs take multiple passes.
NUMBERS_PER_PASS = 4 << 20
# The audit buckets vectors by neighbour count, in powers of this base: 1, 2 to 4, 5 to 16...
_FEW_NEIGHBOURS = 4
_IS_VALID_EMBEDDING = (
    "exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)


@dataclass(frozen=True)
class GraphSearchConfig:
    """Configuration for the index, the search and the recall audit.

    The audit samples ``audit_share`` of the vectors (at least about ``audit_size``) and compares
    them with all others. It measures both micro-averaged recall (over links) and macro-averaged
    recall (over vectors). Both are stratified by neighbour count, so that dense clusters cannot
    mask missed pairs, and the lowest value is reported.

    An audit of only part of the table is inconclusive unless at least ``min_linked`` sampled
    vectors have one to four neighbours.
    """

    shard_size: int = 4096
    overlap: int = 4
    degree: int = 24
    alpha: float = 1.2
    beam: int = 8
    audit_size: int = 2000
    min_recall: float = 0.95
    attempts: int = 4
    audit_share: float = 0.05
    min_linked: int = 200


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    search: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` with cosine similarity of at least ``threshold``.

    Returns, per input row, ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id in its connected component), ``kept`` (whether it has that id) and the audited
    ``recall``. Pairs below the threshold are never linked. If the target recall cannot be verified,
    all pairs are compared, in time quadratic in the number of distinct vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Nor are vectors of different dimensions. Duplicate rows are preserved and linked to each other.
    """
    content_hash = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    keyed_df = vectors.select(
        "vec_id",
        "embedding",
        when(expr(_IS_VALID_EMBEDDING), content_hash).alias("key"),
    )
    with Scratch() as scratch:
        nodes = scratch.store(
            keyed_df.filter("key IS NOT NULL")
            .groupBy("key", col("embedding").alias("vector"))
            .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        link_stats, recall = _find_links_with_audit(nodes, threshold, search, scratch)
        components = dense_connected_components(link_stats.select("node", "root"))
        grouped_df = scratch.store(
            _with_link_counts(nodes.drop("vector"), link_stats)
            .join(components, "node", "left")
            .withColumn("component", coalesce("component", "node"))
        )
        component_ids = grouped_df.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        labelled_df = salted_join(
            grouped_df, component_ids, ["component"], spread=xxhash64("node")
        )
        return materialize(
            salted_join(
                keyed_df.drop("embedding"),
                labelled_df,
                ["key"],
                "left",
                xxhash64("vec_id"),
            )
            .withColumn("component_id", coalesce("component_id", "vec_id"))
            .selectExpr(
                "vec_id",
                "coalesce(links + copies - 1, 0) AS n_links",
                "component_id",
                "vec_id <=> component_id AS kept",
                f"double({recall}) AS recall",
            )
        )


def _find_links_with_audit(
    nodes: DataFrame, threshold: float, search: GraphSearchConfig, scratch: Scratch
) -> tuple[DataFrame, float]:
    fraction = max(search.audit_share, search.audit_size / max(nodes.count(), 1))
    is_audited = xxhash64("vector") <= (2 * fraction - 1) * 2.0**63
    audit_stats = _find_exact_links(nodes, is_audited, threshold, scratch)
    ground_truth = scratch.store(
        audit_stats.filter("is_probe")
        .groupBy("node")
        .agg(
            F.sum("links").alias("true_links"), F.sum("neighbours").alias("neighbours")
        )
    )
    if (
        fraction >= 1
        or ground_truth.filter(f"neighbours <= {_FEW_NEIGHBOURS}").count()
        >= search.min_linked
    ):
        for _ in range(search.attempts):
            with Scratch() as attempt_scratch:
                link_stats = scratch.store(
                    _find_approximate_links(nodes, threshold, search, attempt_scratch)
                )
            recall = _min_recall(ground_truth, link_stats)
            log.info("Recall %.4f with an overlap of %d", recall, search.overlap)
            if recall >= search.min_recall:
                return link_stats, recall
            search = replace(search, overlap=2 * search.overlap, beam=2 * search.beam)
    log.info("The audit vouches for no search, so all pairs are compared")
    remaining_stats = _find_exact_links(
        nodes.filter(~is_audited), lit(True), threshold, scratch
    )
    return audit_stats.union(remaining_stats), 1.0


def _min_recall(ground_truth: DataFrame, link_stats: DataFrame) -> float:
    """Return the lowest recall across neighbour-count buckets, or 1 if there are no true links."""
    (recall,) = (
        _with_link_counts(ground_truth, link_stats)
        .groupBy(ceil(F.log(float(_FEW_NEIGHBOURS), "neighbours")))
        .agg(
            expr(
                "least(sum(links) / sum(true_links), avg(links / true_links)) AS share"
            )
        )
        .selectExpr("least(min(share), 1)")
        .first()
    )
    return recall


def _find_approximate_links(
    nodes: DataFrame, threshold: float, search: GraphSearchConfig, scratch: Scratch
) -> DataFrame:
    """Return rows of ``node``, a partial ``links`` count and a local component ``root``."""
    members = shard_vectors(
        nodes, threshold, search.shard_size, search.overlap, scratch
    )
    members = scratch.store(
        members.join(nodes.select("node", "copies"), "node").withColumn(
            "draw", xxhash64("vector")
        )
    )
    shard_edges = map_groups(
        members.select("cluster", "shard", "node", "draw", "vector"),
        ["cluster", "shard"],
        partial(_build_shard, search=search),
        "node bigint, edges array<bigint>",
    )
    merged_edges = shard_edges.groupBy("node").agg(
        array_distinct(flatten(collect_list("edges"))).alias("edges")
    )
    # Pair a cluster's shards, skipping core-core pairs. The lower shard queries the higher one.
    num_partners = expr("if(shard < rim_shards, shards, rim_shards)")
    shard_pairs = (
        members.join(merged_edges, "node")
        .filter("rim_shards > 0")
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumn("guest", least("shard", "partner"))
        .withColumn("host", greatest("shard", "partner"))
    )
    search_results = map_groups(
        shard_pairs.drop("partner", "shards", "rim_shards"),
        ["cluster", "guest", "host"],
        partial(_search_shard, threshold=threshold, beam=search.beam),
        "node bigint, links bigint, root bigint",
    )

    core_members = members.filter("core = cluster").select("core", "node", "copies")
    cores = core_members.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    core_links = salted_join(core_members, cores, ["core"], spread=xxhash64("node"))
    return search_results.union(core_links.selectExpr("node", "rows - copies", "root"))


def _with_link_counts(nodes: DataFrame, link_stats: DataFrame) -> DataFrame:
    counts = link_stats.groupBy("node").agg(F.sum("links").alias("links"))
    return nodes.join(counts, "node", "left").fillna({"links": 0})


def _find_exact_links(
    nodes: DataFrame, is_probe: Column, threshold: float, scratch: Scratch
) -> DataFrame:
    """Compute per-node statistics by brute force for all links with a probe at either endpoint.

    ``neighbours`` counts links to distinct vectors, ignoring duplicates. Probes are broadcast one
    block at a time, and each block is compared with itself, later blocks and non-probe vectors.
    """
    (num_elements,) = nodes.filter(is_probe).agg(F.sum(size("vector"))).first()
    num_blocks = math.ceil((num_elements or 1) / NUMBERS_PER_PASS)
    block = when(is_probe, pmod(xxhash64("vector"), lit(num_blocks))).otherwise(
        num_blocks
    )
    schema = (
        "node bigint, is_probe boolean, neighbours bigint, links bigint, root bigint"
    )
    results = []
    for block_id in range(num_blocks):
        probe_df = nodes.filter(block == block_id).select("node", "copies", "vector")
        probes = nodes.sparkSession.sparkContext.broadcast(probe_df.toArrow())
        target_df = nodes.filter(block >= block_id).select(
            "node", "copies", is_probe, block > block_id, "vector"
        )
        compare_fn = partial(_compare_all, probes=probes, threshold=threshold)
        results.append(scratch.store(map_slices(target_df, compare_fn, schema)))
        probes.destroy()
    return reduce(DataFrame.union, results)


def _compare_all(
    *columns: pa.Array, probes: Broadcast, threshold: float
) -> Iterator[list]:
    """Count each link between the probes and a slice of vectors once per endpoint."""
    batch = pa.table(
        list(columns), ["node", "copies", "is_probe", "is_later", "vector"]
    )
    for dim in pc.list_value_length(batch["vector"]).unique():
        has_dim = pc.list_value_length(pc.field("vector")) == dim
        queries, targets = probes.value.filter(has_dim), batch.filter(has_dim)
        if not len(queries):
            continue
        nodes, copies = (
            np.concatenate([targets[key], queries[key]]) for key in ("node", "copies")
        )
        is_probe = np.concatenate([targets["is_probe"], np.ones(len(queries), bool)])
        is_later, labels = targets["is_later"].to_numpy(), np.arange(len(nodes))
        neighbours, links = np.zeros((2, len(nodes)), np.int64)
        for rows, right, linked in _iter_link_blocks(queries, targets, threshold):
            left = len(targets) + rows
            linked &= is_later[right] | (nodes[left, None] < nodes[right])
            for src, dst, mask in ((left, right, linked), (right, left, linked.T)):
                neighbours[src] += mask.sum(axis=1)
                links[src] += mask @ copies[dst]
            row, column = np.nonzero(linked & (labels[left, None] != labels[right]))
            labels = merge_labels(labels, left[row], right[column])
        yield [
            values[links > 0]
            for values in (nodes, is_probe, neighbours, links, nodes[labels])
        ]


def _iter_link_blocks(
    left: pa.Table, right: pa.Table, threshold: float
) -> Iterator[tuple]:
    """Yield all links between two tables in blocks of (left indices, right indices, link mask)."""
    left_vectors = to_matrix(left["vector"])
    right_vectors = to_matrix(right["vector"])
    left_unit = _unit_vectors(left)
    right_unit = _unit_vectors(right)
    for rows in row_blocks(len(left)):
        is_candidate = left_unit[rows] @ right_unit.T >= threshold - _COSINE_TOLERANCE
        rows = rows[is_candidate.any(axis=1)]
        columns = np.flatnonzero(is_candidate.any(axis=0))
        if len(rows):
            yield rows, columns, _cosine_similarities(
                left_vectors[rows], right_vectors[columns]
            ) >= threshold


def _build_shard(shard: pa.Table, search: GraphSearchConfig) -> list:
    shard = shard.sort_by("draw")
    edges = build_edges(_unit_vectors(shard), search.degree, search.alpha)
    nodes = shard["node"].to_numpy()
    is_edge = edges != NO_EDGE
    return [
        nodes,
        to_list_array(nodes[edges[is_edge]], lengths_to_offsets(is_edge.sum(axis=1))),
    ]


def _search_shard(meeting: pa.Table, threshold: float, beam: int) -> list:
    """Count links between a query (``guest``) and an index (``host``) shard, for both endpoints."""
    meeting = meeting.sort_by("draw")
    shard = meeting["shard"].to_numpy()
    query_rows, index_rows = (
        np.flatnonzero(shard == meeting[side].to_numpy()) for side in ("guest", "host")
    )
    if not (len(query_rows) and len(index_rows)):
        return [[], [], []]
    is_candidate = _candidate_mask(meeting, query_rows, index_rows, threshold, beam)

    vectors = to_matrix(meeting["vector"])
    copies = meeting["copies"].to_numpy()
    nodes = meeting["node"].to_numpy()
    prior_clusters = _prior_cluster_ids(meeting)
    links, labels = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for rows in row_blocks(len(query_rows)):
        columns = np.flatnonzero(is_candidate[rows].any(axis=0))
        verified = (
            _cosine_similarities(
                vectors[query_rows[rows]], vectors[index_rows[columns]]
            )
            >= threshold
        )
        row, column = np.nonzero(is_candidate[rows][:, columns] & verified)
        left = query_rows[rows[row]]
        right = index_rows[columns[column]]
        for cluster_ids in prior_clusters.T:
            keep_mask = (cluster_ids[left] == NO_EDGE) | (
                cluster_ids[left, None] != prior_clusters[right]
            ).all(axis=1)
            left, right = left[keep_mask], right[keep_mask]
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        labels = merge_labels(labels, left, right)
    return [values[links > 0] for values in (nodes, links, nodes[labels])]


def _candidate_mask(
    meeting: pa.Table,
    query_rows: np.ndarray,
    index_rows: np.ndarray,
    threshold: float,
    beam: int,
) -> np.ndarray:
    """Search the merged graph and return a query-by-index candidate mask, with each pair once."""
    indexed = meeting.take(index_rows)
    unit_vectors = _unit_vectors(meeting)
    target_indices = pc.index_in(
        pc.list_flatten(indexed["edges"]), indexed["node"].combine_chunks()
    )
    targets = target_indices.fill_null(NO_EDGE).to_numpy()
    local_edges = np.argsort(targets)[np.count_nonzero(targets == NO_EDGE) :]
    sources = pc.list_parent_indices(indexed["edges"]).to_numpy()
    edges = edge_table(
        sources[local_edges],
        targets[local_edges],
        len(index_rows),
        limit=len(index_rows),
    )

    graph = Graph(unit_vectors[index_rows], edges)
    is_self_join = query_rows[0] == index_rows[0]
    search = partial(
        range_search, graph, threshold=threshold - _COSINE_TOLERANCE, beam=beam
    )
    is_candidate = np.vstack(
        [
            search(unit_vectors[query_rows[rows]], rows if is_self_join else None)
            for rows in row_blocks(len(query_rows))
        ]
    )
    return np.triu(is_candidate | is_candidate.T, 1) if is_self_join else is_candidate


def _prior_cluster_ids(meeting: pa.Table) -> np.ndarray:
    """Return a row per vector of local ids for its core and its clusters preceding this one by id.

    A pair that shares any of these is counted there, and skipped here to avoid double counting.
    """
    clusters = pc.list_flatten(meeting["clusters"]).to_numpy()
    is_prior = clusters < meeting["cluster"][0].as_py()
    row_indices = pc.list_parent_indices(meeting["clusters"]).to_numpy()[is_prior]
    _, local_ids = np.unique(clusters[is_prior], return_inverse=True)
    _, core_ids = np.unique(meeting["core"].drop_null().to_numpy(), return_inverse=True)
    row_indices = np.concatenate(
        [row_indices, np.flatnonzero(meeting["core"].is_valid())]
    )
    local_ids = np.concatenate([local_ids, len(local_ids) + core_ids])
    return edge_table(row_indices, local_ids, len(meeting), limit=len(local_ids))


def _unit_vectors(table: pa.Table) -> np.ndarray:
    return normalize_rows(to_matrix(table["vector"])).astype(np.float32)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
