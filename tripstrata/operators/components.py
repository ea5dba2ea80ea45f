"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a chain of ``n`` nodes takes about ``log n`` iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from tripstrata.operators.joins import salted_join
from tripstrata.sources.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``'s smallest node.

    The smallest node itself is omitted from the output.
    """
    with Scratch() as scratch:
        current_edges = scratch.store(
            edges.toDF("a", "b")
            .filter("a != b")
            .selectExpr("greatest(a, b) AS child", "least(a, b) AS parent")
        )
        while not _is_star_forest(current_edges):
            previous_edges, current_edges = current_edges, scratch.store(
                _small_star(_large_star(current_edges), current_edges)
            )
            scratch.release(previous_edges)
        return scratch.keep(current_edges).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's smallest parent."""
    min_parents = _smallest_parents(edges).withColumnRenamed("child", "parent")
    joined = salted_join(
        edges, min_parents, ["parent"], "left", spread=xxhash64("child")
    )
    return joined.selectExpr("child", "coalesce(smallest, parent) AS parent")


def _small_star(edges: DataFrame, child_keys: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and reattach its other parents to that one.

    ``child_keys`` is a materialized table with the child of every edge, used to detect skew cheaply.
    """
    min_parents = _smallest_parents(edges)
    return (
        salted_join(
            edges,
            min_parents,
            ["child"],
            spread=xxhash64("parent"),
            row_keys=child_keys,
        )
        .selectExpr(
            "if(parent = smallest, child, parent) AS child", "smallest AS parent"
        )
        .distinct()
    )


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    return (
        edges.selectExpr("stack(2, child, true, parent, false) AS (node, is_child)")
        .groupBy("node")
        .agg(expr("any(is_child) AND count(*) > 1 AS is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )
