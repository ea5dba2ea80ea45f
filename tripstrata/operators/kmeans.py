"""k-means clustering for bounded 2D points.

Plain Lloyd iterations need many scans and converge to a local optimum that depends on the
initialisation. Instead, one scan aggregates the points into a weighted grid of bounded size, and
multiple initialisations run on that grid. While within-cell cost is a large share of the total,
the highest-cost cells are split. The best result is then refined on the full dataset, which
usually takes one more scan.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, desc, expr

from tripstrata.functions.sql import literal, named_exprs
from tripstrata.session import create_local_df

NUM_STARTS = 10

_INITIAL_GRID_SIZE = 300
# Each refinement splits up to _SPLITS cells into _PARTS buckets along each axis.
_SPLITS = 256
_PARTS = 8
# Stop refining once the within-cell cost is at most this fraction of the clustering cost.
_MAX_WITHIN_CELL_COST_SHARE = 0.1

Centre = tuple[float, float]


def fit_centres(
    points: DataFrame, num_clusters: int, extent: float, tolerance: float, seed: int = 0
) -> list[Centre]:
    """Return sorted cluster centres for finite points ``x``, ``y`` spanning at most ``extent``.

    Every cluster is non-empty, and its centre lies within ``tolerance`` of its points' mean.
    Fewer than ``num_clusters`` centres are returned only if there are fewer distinct points.
    """
    centres = _centres_from_grid(
        points, num_clusters, extent, np.random.default_rng(seed)
    )
    while centres:
        assigned = with_nearest_centre(points, centres)
        mean_rows = assigned.groupBy("cluster_id").agg(avg("x"), avg("y")).collect()
        means = {cluster_id: (x, y) for cluster_id, x, y in mean_rows}
        if len(means) < len(centres):
            farthest = assigned.orderBy(desc("squared_distance"), "x", "y").first()
            centres[min(set(range(len(centres))) - {n - 1 for n in means})] = (
                farthest.x,
                farthest.y,
            )
        elif all(
            math.dist(mean, centres[n - 1]) <= tolerance for n, mean in means.items()
        ):
            break
        else:
            centres = list(means.values())
        centres.sort()
    return centres


def with_nearest_centre(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the nearest centre's 1-based ``cluster_id`` (lowest on ties) and ``squared_distance``."""
    distances_sql = ", ".join(
        f"(x - {literal(x)}) * (x - {literal(x)}) + (y - {literal(y)}) * (y - {literal(y)})"
        for x, y in centres
    )
    return (
        points.selectExpr(
            "*", f"cast(array({distances_sql}) AS array<double>) AS _squares"
        )
        .selectExpr("*", "array_min(_squares) AS squared_distance")
        .selectExpr(
            "*", "int(array_position(_squares, squared_distance)) AS cluster_id"
        )
        .drop("_squares")
    )


def _centres_from_grid(
    points: DataFrame, num_clusters: int, extent: float, rng: np.random.Generator
) -> list[Centre]:
    """Cluster a weighted grid of the points, refining the cells with high within-cell cost."""
    step = literal(extent / _INITIAL_GRID_SIZE)
    binned = points.selectExpr(
        "x", "y", f"rint(x / {step}) AS column", f"rint(y / {step}) AS row"
    )
    cells = _summarise_cells(binned)
    while True:
        coords, weights = (
            cells[["mean_x", "mean_y"]].to_numpy(),
            cells["weight"].to_numpy(),
        )
        if len(coords) <= num_clusters:
            centres, cost = coords, 0.0
        else:
            runs = [
                _lloyd(coords, weights, num_clusters, rng) for _ in range(NUM_STARTS)
            ]
            centres, cost = min(runs, key=lambda run: run[1])
        if cells["spread"].sum() <= _MAX_WITHIN_CELL_COST_SHARE * cost:
            return sorted(map(tuple, centres.tolist()))
        coarse = cells[cells["spread"] > 0].nlargest(_SPLITS, "spread")
        cells = pd.concat(
            [cells.drop(coarse.index), _split_cells(binned, coarse)], ignore_index=True
        )


def _split_cells(binned: DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    """Split cells into subcells. Each cell is its points' bounding box and overlaps no other."""
    columns = ["column", "row", "west", "east", "south", "north"]
    schema = ", ".join(f"{name} double" for name in columns)
    bounds = create_local_df(
        binned.sparkSession, cells[columns].to_numpy().tolist(), schema
    )
    in_bounds = binned.join(broadcast(bounds), ["column", "row"]).where(
        "x BETWEEN west AND east AND y BETWEEN south AND north"
    )
    buckets = (
        f"width_bucket({axis}, {_PARTS})"
        for axis in ("x, west, east", "y, south, north")
    )
    return _summarise_cells(
        in_bounds, expr(f"struct(west, south, {', '.join(buckets)}) AS part")
    )


def _summarise_cells(binned: DataFrame, *subcell_keys: Column) -> pd.DataFrame:
    """Return the centroid, weight, within-cell sum of squares and bounds of each non-empty cell."""
    single_point = "min(x) = max(x) AND min(y) = max(y)"
    cells = binned.groupBy("column", "row", *subcell_keys).agg(
        *named_exprs(
            mean_x=f"if({single_point}, min(x), avg(x))",
            mean_y=f"if({single_point}, min(y), avg(y))",
            weight="double(count(*))",
            spread=f"if({single_point}, 0, count(*) * (var_pop(x) + var_pop(y)))",
        ),
        *named_exprs(west="min(x)", east="max(x)", south="min(y)", north="max(y)"),
    )
    return cells.drop("part").toArrow().to_pandas().sort_values(["west", "south"])


def _lloyd(
    coords: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Run weighted k-means from one k-means++ initialisation and return the centres and cost."""
    centres = coords[[rng.choice(len(coords), p=weights / weights.sum())]]
    while len(centres) < num_clusters:
        scores = weights * _squared_distances(coords, centres).min(axis=1)
        centres = np.vstack(
            [centres, coords[rng.choice(len(coords), p=scores / scores.sum())]]
        )

    previous_cost = math.inf
    while True:
        sq_dists = _squared_distances(coords, centres)
        labels = sq_dists.argmin(axis=1)
        cost = float((weights * sq_dists.min(axis=1)).sum())
        if cost >= previous_cost * (1 - 1e-5):
            return centres, cost
        previous_cost = cost
        total_weights = np.bincount(labels, weights, num_clusters)
        for axis in (0, 1):
            weighted_sums = np.bincount(labels, weights * coords[:, axis], num_clusters)
            np.divide(
                weighted_sums,
                total_weights,
                out=centres[:, axis],
                where=total_weights > 0,
            )


def _squared_distances(coords: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (coords[:, :1] - centres[:, 0]) ** 2 + (coords[:, 1:] - centres[:, 1]) ** 2
