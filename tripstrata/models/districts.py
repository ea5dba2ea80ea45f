"""Derive pickup districts by k-means clustering of pickup locations."""

from pyspark.sql import DataFrame

from tripstrata.functions.geo import BoundingBox
from tripstrata.functions.sql import array_literal
from tripstrata.operators.kmeans import fit_centres, with_nearest_centre
from tripstrata.trips.positions import PICKUP, SERVICE_AREA
from tripstrata.trips.summaries import metric_aggregates

# About a hundred metres.
CENTRE_TOLERANCE_DEGREES = 0.001


def pickup_districts(
    trips: DataFrame, n_districts: int = 12, area: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Cluster an area's pickups and aggregate trip metrics per district, numbered west to east."""
    points = trips.filter(area.contains(*PICKUP)).selectExpr(
        "pickup_longitude AS x", "pickup_latitude AS y", "trip_duration_min"
    )
    extent = max(area.east - area.west, area.north - area.south)
    centres = fit_centres(points, n_districts, extent, CENTRE_TOLERANCE_DEGREES)

    def build_coordinate_sql(axis: int) -> str:
        return f"double(element_at({array_literal(centre[axis] for centre in centres)}, cluster_id))"

    return (
        with_nearest_centre(points, centres)
        .groupBy("cluster_id")
        .agg(*metric_aggregates("trip_count", "avg_duration_min"))
        .selectExpr(
            "cluster_id",
            f"{build_coordinate_sql(0)} AS centre_longitude",
            f"{build_coordinate_sql(1)} AS centre_latitude",
            "trip_count",
            "avg_duration_min",
        )
    )
