"""Connected components for grouping near-duplicate pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripstrata.llm.tasks import map_slices
from tripstrata.operators.components import connected_components


def dense_connected_components(edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` on a locally dense graph given as two ``bigint`` columns.

    Each batch of edges is first reduced to star graphs, leaving far fewer edges to iterate over.
    """
    sorted_edges = edges.toDF("a", "b").hint("rebalance").sortWithinPartitions("a")
    return connected_components(
        map_slices(sorted_edges, _reduce_to_stars, "a bigint, b bigint", size=1 << 30)
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components along new edges, labelling each node with its smallest reachable node."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _reduce_to_stars(left: pa.Array, right: pa.Array) -> Iterator[list]:
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    yield [nodes, nodes[merge_labels(np.arange(len(nodes)), *endpoints.reshape(2, -1))]]
