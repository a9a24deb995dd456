"""Geospatial helpers for service area bounds, grid cells and distances."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounding box of the service area in degrees, inclusive.
LATITUDE_BOUNDS = (40.4, 41.0)
LONGITUDE_BOUNDS = (-74.3, -73.6)

# Miles per degree. The service area is small enough for a planar approximation.
MILES_PER_LATITUDE = 69.0
MILES_PER_LONGITUDE = 52.3

TRIP_ENDS = ("pickup", "dropoff")

_MAX_BROADCAST_CELLS = 500_000


def coordinate_columns(trip_end: str) -> tuple[Column, Column]:
    """Return the latitude and longitude columns for a trip's pickup or dropoff."""
    return F.col(f"{trip_end}_latitude"), F.col(f"{trip_end}_longitude")


def in_service_area(latitude: Column, longitude: Column) -> Column:
    """Return whether a point is in the service area. False for NaN and never true for null."""
    return latitude.between(*LATITUDE_BOUNDS) & longitude.between(*LONGITUDE_BOUNDS)


def squared_miles(delta_lat: Column, delta_lon: Column) -> Column:
    """Return the squared Euclidean distance in miles for coordinate offsets given in degrees."""
    dy = delta_lat * MILES_PER_LATITUDE
    dx = delta_lon * MILES_PER_LONGITUDE
    return dy * dy + dx * dx


@dataclass(frozen=True)
class Grid:
    """A uniform latitude/longitude grid.

    Valid trips fall within the service area, so a table with one row per cell has at most
    ``max_cells`` rows, regardless of the number of trips.
    """

    cells_per_degree: int

    @property
    def max_cells(self) -> int:
        """The number of cells that intersect the service area."""
        return math.prod(
            math.floor(high * self.cells_per_degree)
            - math.floor(low * self.cells_per_degree)
            + 1
            for low, high in (LATITUDE_BOUNDS, LONGITUDE_BOUNDS)
        )

    def broadcast(self, cells_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a narrow per-cell DataFrame unless the grid has too many cells."""
        return (
            F.broadcast(cells_df)
            if self.max_cells <= _MAX_BROADCAST_CELLS
            else cells_df
        )

    def cell(self, trip_end: str, name: str = "cell") -> list[Column]:
        """Return the pickup or dropoff cell indices as columns ``<name>_y`` and ``<name>_x``."""
        return [
            F.floor(degrees * self.cells_per_degree).cast("int").alias(f"{name}_{axis}")
            for degrees, axis in zip(coordinate_columns(trip_end), "yx")
        ]
