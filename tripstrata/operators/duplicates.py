"""Deduplicate rows and detect near-duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lag, lead, monotonically_increasing_id

from tripstrata.functions.sql import named_exprs, quoted
from tripstrata.operators.components import connected_components
from tripstrata.sources.scratch import materialize

_CELLS_PER_BLOCK = 128


def deduplicate_with_counts(
    df: DataFrame, columns: Sequence[str], source_column: str
) -> DataFrame:
    """Deduplicate on ``columns``, adding the minimum source, ``copies`` and ``file_count``.

    Nulls compare equal. The table is scanned once, and both steps use partial aggregation, so a
    heavily duplicated record is shuffled as one row per task and source.
    """
    return (
        df.groupBy(*columns, source_column)
        .count()
        .groupBy(*columns)
        .agg(
            F.min(source_column).alias(source_column),
            *named_exprs(copies="sum(count)", file_count="count(*)"),
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, followed by any per-key ``aggregates``.

    Uses an aggregation instead of a window so that rows are reduced map-side.
    """
    row_fields, order_fields = (
        ", ".join(map(quoted, names)) for names in (df.columns, order_by)
    )
    latest = named_exprs(
        _latest=f"max_by(struct({row_fields}), struct({order_fields}))"
    )
    grouped = df.groupBy(*keys).agg(*latest, *aggregates)
    return grouped.select("_latest.*", *grouped.columns[len(keys) + 1 :])


def cluster_nearby_points(
    points: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Group integer points ``x``, ``y`` by single-linkage clustering.

    Two points are linked if their non-null keys are equal and neither coordinate differs by
    more than ``max_distance``. Returns ``min_x``, ``max_x``, ``min_y`` and ``row_count`` for each
    cluster of at least two rows.

    To avoid pairwise row comparisons, points are binned into square grid cells small enough that
    all points in a cell are linked. Each cell is compared with its neighbours, and linked cells
    are merged using connected components.
    """
    cells = materialize(_occupied_cells(points, keys, max_distance))
    components = connected_components(_linked_cells(cells, keys, max_distance))
    return (
        cells.join(components, "node", "left")
        .groupBy(*keys, coalesce("component", "node").alias("component"))
        .agg(
            *named_exprs(
                min_x="min(array_min(strips.x))",
                max_x="max(array_max(strips.x))",
                min_y="min(array_min(strips.low))",
                row_count="sum(copies)",
            )
        )
        .filter("row_count > 1")
        .drop("component")
    )


def _occupied_cells(
    points: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Summarise each cell as at most ``max_distance + 1`` strips, each an ``x`` and its ``y`` range."""
    cell_size = max_distance + 1
    block_size = cell_size * _CELLS_PER_BLOCK
    strips = points.groupBy(
        *keys, "x", *named_exprs(cell_y=f"floor(y / {cell_size})")
    ).agg(*named_exprs(low="min(y)", high="max(y)", copies="count(*)"))
    # Most points have no neighbour along x and are pruned here. Points near a block boundary are
    # kept because their neighbour may be in another window partition.
    x_window = Window.partitionBy(*keys, expr(f"floor(x / {block_size})")).orderBy("x")
    may_be_linked = f"""
        copies > 1 OR x - previous_x <= {max_distance} OR next_x - x <= {max_distance}
        OR floor((x - {max_distance}) / {block_size}) != floor((x + {max_distance}) / {block_size})"""
    return (
        strips.withColumn("previous_x", lag("x").over(x_window))
        .withColumn("next_x", lead("x").over(x_window))
        .filter(may_be_linked)
        .groupBy(*keys, *named_exprs(cell_x=f"floor(x / {cell_size})"), "cell_y")
        .agg(
            *named_exprs(
                strips="collect_list(struct(x, low, high))", copies="sum(copies)"
            )
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _linked_cells(
    cells: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Return edges between linked cells. By symmetry, only four of eight neighbours are checked."""
    offsets_sql = "inline(array((0, 1), (1, -1), (1, 0), (1, 1))) AS (step_x, step_y)"
    shifted_cells = cells.selectExpr("*", offsets_sql).selectExpr(
        *map(quoted, keys),
        "cell_x + step_x AS cell_x",
        "cell_y + step_y AS cell_y",
        "strips AS own_strips",
        "node AS own_node",
    )
    is_linked = f"""
        exists(own_strips, a -> exists(strips, b ->
            abs(a.x - b.x) <= {max_distance} AND greatest(a.low - b.high, b.low - a.high) <= {max_distance}))"""
    return (
        shifted_cells.join(cells, [*keys, "cell_x", "cell_y"])
        .filter(is_linked)
        .select("own_node", "node")
    )
