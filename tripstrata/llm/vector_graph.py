"""Construction and search of a single-layer nearest-neighbour graph over a shard of unit vectors.

The graph uses robust pruning from Subramanya et al., "DiskANN" (2019). All functions are vectorised
over nodes or queries. Each node's adjacency list is a row of node indices padded with ``NO_EDGE``.
"""

from typing import NamedTuple

import numpy as np

from tripstrata.llm.arrays import lengths_to_offsets

NO_EDGE = -1
BLOCK_ROWS = 256


class Graph(NamedTuple):
    """Float32 unit vectors and their adjacency lists."""

    vectors: np.ndarray
    edges: np.ndarray


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in float64. Rows must be non-zero."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row losslessly by a power of two, in float64, so that squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def row_blocks(n_rows: int) -> list[np.ndarray]:
    """Split ``range(n_rows)`` into blocks of at most ``BLOCK_ROWS`` indices."""
    return np.split(np.arange(n_rows), range(BLOCK_ROWS, n_rows, BLOCK_ROWS))


def build_edges(vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Build edges by pruning nearest and random candidates, adding reverse edges and re-pruning."""
    n_nodes = len(vectors)
    n_nearest = min(degree * 3 // 2, n_nodes - 1)
    nearest = [
        np.argpartition(vectors[rows] @ -vectors.T, n_nearest, axis=1)[
            :, : n_nearest + 1
        ].copy()
        for rows in row_blocks(n_nodes)
    ]
    random_nodes = np.random.default_rng(n_nodes).integers(
        n_nodes, size=(n_nodes, degree // 2)
    )
    edges = robust_prune(
        vectors, np.hstack([np.vstack(nearest), random_nodes]), degree, alpha
    )
    sources, cols = np.nonzero(edges != NO_EDGE)
    reverse_edges = edge_table(edges[sources, cols], sources, n_nodes, limit=degree)
    return robust_prune(vectors, np.hstack([edges, reverse_edges]), degree, alpha)


def robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each node's candidates, nearest first.

    A candidate is pruned if a selected neighbour is ``alpha`` times closer to it than the node is.
    """
    edge_blocks = []
    for nodes in row_blocks(len(vectors)):
        pool = candidates[nodes]
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        distances = 1 - (vectors[pool] @ vectors[nodes, :, None])[..., 0]
        order = np.argsort(distances, axis=1)
        pool, distances = (
            np.take_along_axis(values, order, axis=1) for values in (pool, distances)
        )
        pool_vectors = vectors[pool]
        occludes = (
            alpha**2 * (1 - pool_vectors @ pool_vectors.transpose(0, 2, 1))
            <= distances[:, None, :]
        )
        occludes |= pool[:, :, None] == pool[:, None, :]
        keep_mask = (pool != NO_EDGE) & (pool != nodes[:, None])
        for col in range(pool.shape[1]):
            keep_mask[:, col + 1 :] &= ~(
                keep_mask[:, col, None] & occludes[:, col, col + 1 :]
            )
        rows, cols = np.nonzero(keep_mask)
        edge_blocks.append(np.stack([nodes[rows], pool[rows, cols]]))
    return edge_table(*np.hstack(edge_blocks), len(vectors), limit=degree)


def edge_table(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int, limit: int
) -> np.ndarray:
    """Convert an edge list to padded adjacency lists, keeping each node's first ``limit`` edges."""
    order = np.argsort(sources, kind="stable")
    sources, targets = sources[order], targets[order]
    cols = (
        np.arange(len(sources))
        - lengths_to_offsets(np.bincount(sources, minlength=n_nodes))[sources]
    )
    within_limit = cols < limit
    adjacency = np.full((n_nodes, cols[within_limit].max(initial=0) + 1), NO_EDGE)
    adjacency[sources[within_limit], cols[within_limit]] = targets[within_limit]
    return adjacency


def range_search(
    graph: Graph,
    queries: np.ndarray,
    own_nodes: np.ndarray | None,
    threshold: float,
    beam: int,
) -> np.ndarray:
    """Return a mask per query of the nodes found with cosine similarity of at least ``threshold``.

    A query's beam width doubles while over half of its results meet the threshold, or while a query
    that is in the graph has not found its own node. Falls back to brute-force search once the beam
    is wide enough to visit every node.
    """
    matches = np.zeros((len(queries), len(graph.vectors)), bool)
    pending = np.arange(len(queries))
    while len(pending):
        nodes, similarities = greedy_search(graph, queries[pending], beam)
        rows, cols = np.nonzero(similarities >= threshold)
        matches[pending[rows], nodes[rows, cols]] = True
        needs_wider_beam = similarities[:, beam // 2] >= threshold
        if own_nodes is not None:
            needs_wider_beam |= ~matches[pending, own_nodes[pending]]
        pending = pending[needs_wider_beam]
        beam = 2 * beam
        if beam * graph.edges.shape[1] >= len(graph.vectors):
            matches[pending] = queries[pending] @ graph.vectors.T >= threshold
            break
    return matches


def greedy_search(
    graph: Graph, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search best-first from the medoid and return the nearest nodes and cosine similarities."""
    vectors, edges = graph
    medoid = (vectors @ vectors.sum(axis=0)).argmax()
    nodes = np.full((len(queries), beam), NO_EDGE)
    similarities = np.full(nodes.shape, -np.inf, np.float32)
    nodes[:, 0], similarities[:, 0] = medoid, queries @ vectors[medoid]
    in_frontier = nodes != NO_EDGE
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, [medoid, NO_EDGE]] = True

    while len(rows := np.flatnonzero(in_frontier.any(axis=1))):
        best = in_frontier[rows].argmax(axis=1)
        in_frontier[rows, best] = False
        neighbours = edges[nodes[rows, best]]
        is_new = ~seen[rows[:, None], neighbours]
        seen[rows[:, None], neighbours] = True
        new_similarities = np.where(
            is_new, (vectors[neighbours] @ queries[rows, :, None])[..., 0], -np.inf
        )
        order = np.argsort(-np.hstack([similarities[rows], new_similarities]), axis=1)[
            :, :beam
        ]
        for current, added in (
            (nodes, neighbours),
            (similarities, new_similarities),
            (in_frontier, is_new),
        ):
            current[rows] = np.take_along_axis(
                np.hstack([current[rows], added]), order, axis=1
            )
    return nodes, similarities
