"""Geospatial transformations for pickup and dropoff locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tripstrata.functions.geo import (
    COORDINATE_TYPE,
    BoundingBox,
    point_wkt,
    equirectangular_miles,
)
from tripstrata.functions.sql import named_exprs
from tripstrata.operators.columns import cast_columns
from tripstrata.schema import COORDINATE_COLUMNS, SOURCE_FILE
from tripstrata.trips.analytics import billed_trips
from tripstrata.trips.summaries import metric_aggregates

SERVICE_AREA = BoundingBox(west=-42, east=-41, south=36, north=37)
PICKUP = ("pickup_longitude", "pickup_latitude")
DROPOFF = ("dropoff_longitude", "dropoff_latitude")


def is_within_area(area: BoundingBox) -> Column:
    """Check whether both pickup and dropoff are inside the bounding box."""
    return area.contains(*PICKUP) & area.contains(*DROPOFF)


def straight_line_miles(area: BoundingBox) -> Column:
    """Return the straight-line pickup-to-dropoff distance, or null unless both are in the area."""
    return when(is_within_area(area), equirectangular_miles(*PICKUP, *DROPOFF))


def trip_points(bronze_df: DataFrame) -> DataFrame:
    """Convert raw pickup and dropoff coordinates to six-decimal WKT points for GIS tools."""
    return cast_columns(
        bronze_df, dict.fromkeys(COORDINATE_COLUMNS, COORDINATE_TYPE)
    ).select(
        "vendorid",
        "tpep_pickup_datetime",
        SOURCE_FILE,
        point_wkt(*PICKUP).alias("pickup_wkt"),
        point_wkt(*DROPOFF).alias("dropoff_wkt"),
    )


def origin_destination_flows(
    clean_df: DataFrame, area: BoundingBox = SERVICE_AREA, cells_per_degree: int = 100
) -> DataFrame:
    """Aggregate trips between grid cells, with each destination's share of its origin's trips."""
    coordinate_columns = dict(
        zip(("origin_x", "origin_y", "dest_x", "dest_y"), PICKUP + DROPOFF)
    )
    cell_exprs = {
        name: f"int(floor({column} * {cells_per_degree}))"
        for name, column in coordinate_columns.items()
    }
    # Each window partition has at most one row per grid cell, regardless of trip volume.
    origin_total = F.sum("trip_count").over(Window.partitionBy("origin_x", "origin_y"))
    return (
        billed_trips(clean_df)
        .filter(is_within_area(area))
        .groupBy(*named_exprs(**cell_exprs))
        .agg(*metric_aggregates("trip_count", "total_revenue", "avg_duration_min"))
        .withColumn("origin_share", col("trip_count") / origin_total)
    )
