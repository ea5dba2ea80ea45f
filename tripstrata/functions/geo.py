"""Geospatial expressions: bounding boxes, distances and well-known text (WKT)."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripstrata.functions.sql import quoted

MILES_PER_DEGREE = 69.09
COORDINATE_TYPE = "decimal(9,6)"


@dataclass(frozen=True)
class BoundingBox:
    """A longitude/latitude bounding box in degrees, with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    @property
    def centre(self) -> tuple[float, float]:
        """The centre of the box as (longitude, latitude)."""
        return (self.west + self.east) / 2, (self.south + self.north) / 2

    def contains(self, longitude: str, latitude: str) -> Column:
        """Return whether a point is within the box; never true for null or NaN coordinates."""
        return expr(
            f"{quoted(longitude)} BETWEEN {self.west} AND {self.east}"
            f" AND {quoted(latitude)} BETWEEN {self.south} AND {self.north}"
        )


def equirectangular_miles(
    from_lon: str, from_lat: str, to_lon: str, to_lat: str
) -> Column:
    """Approximate the distance in miles between nearby points by equirectangular projection."""
    x0, y0, x1, y1 = map(quoted, (from_lon, from_lat, to_lon, to_lat))
    dx = f"(({x1} - {x0}) * cos(radians({y0} + {y1}) / 2))"
    dy = f"({y1} - {y0})"
    return expr(f"{MILES_PER_DEGREE} * sqrt({dx} * {dx} + {dy} * {dy})")


def point_wkt(longitude: str, latitude: str) -> Column:
    """Format two decimal columns as a WKT ``POINT (longitude latitude)``.

    Return null for out-of-range coordinates and for (0, 0), which GPS receivers report with no fix.
    """
    x, y = quoted(longitude), quoted(latitude)
    is_valid = f"abs({x}) <= 180 AND abs({y}) <= 90 AND ({x} != 0 OR {y} != 0)"
    return expr(f"CASE WHEN {is_valid} THEN concat('POINT (', {x}, ' ', {y}, ')') END")
