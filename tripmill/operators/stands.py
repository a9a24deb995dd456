"""Placing waiting stands near pickups, by k-means.

Each pass is one aggregation that returns a row per stand. Nearly all passes run on pickups pooled
into fine map cells, whose number does not grow with the trips. The pickups themselves are usually
read just twice: to pool them, and to confirm the result. MLlib's k-means is not used because it
cannot start from given positions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripmill.functions.geo import (
    MILES_PER_LATITUDE,
    MILES_PER_LONGITUDE,
    Grid,
    squared_miles,
)
from tripmill.sources.workspace import materialize

Position = tuple[float, float]

SEED_GRID = Grid(50)
POOLING_GRID = Grid(1000)

# A stand is settled once it lies this close to the mean of its pickups. The pooled passes aim a
# little closer, so that the pickups themselves rarely ask for another pass.
SETTLED_MILES = 0.095
_POOLED_SETTLED_MILES = 0.08

# Any step short of twice the way to the mean lowers the cost; overshooting saves passes.
_STEP = 1.6


@dataclass(frozen=True)
class _Layout:
    """Stands in order of position, with one row of figures for each that has pickups."""

    stands: list[Position]
    table: DataFrame
    rows: list[Row]

    @property
    def rms_miles(self) -> float:
        pickups = sum(row.trip_count for row in self.rows)
        return math.sqrt(sum(row.squared_miles for row in self.rows) / pickups)


def place_stands(trips: DataFrame, count: int = 20) -> DataFrame:
    """``count`` stands, or one per distinct pickup point if there are fewer.

    Each row has the stand's position, and the number and mean distance of the pickups nearest to
    it. The summed squared distance is never above that of stands in the busiest seed cells.
    """
    pickups = trips.select(
        "pickup_latitude", "pickup_longitude", F.lit(1).alias("pickups")
    )
    cell = [*SEED_GRID.cell("pickup", "seed"), *POOLING_GRID.cell("pickup")]
    pooled = materialize(pickups.groupBy(*cell).agg(*_pooling()))

    seed_cells = pooled.groupBy("seed_y", "seed_x").agg(*_pooling())
    busiest = seed_cells.orderBy(F.desc("pickups"), "seed_y", "seed_x").limit(count)
    seeds = [
        (cell.pickup_latitude, cell.pickup_longitude) for cell in busiest.collect()
    ]
    if not seeds:
        return _report(_figures(pooled, [(0.0, 0.0)]))

    rough = _settle(pooled, seeds, count, _POOLED_SETTLED_MILES)
    best = _settle(pickups, rough.stands, count, SETTLED_MILES, keep=True)

    # Pooling moves no pickup by more than a cell's diagonal, so a larger gain is certain.
    diagonal = _miles_apart((0, 0), (1, 1)) / POOLING_GRID.cells_per_degree
    if best.rms_miles > _lay_out(pooled, seeds).rms_miles - diagonal:
        from_seeds = _settle(pickups, seeds, count, SETTLED_MILES, keep=True)
        best = min(best, from_seeds, key=lambda layout: layout.rms_miles)
    return _report(best.table)


def _report(figures: DataFrame) -> DataFrame:
    return figures.select(
        "stand_id", "latitude", "longitude", "trip_count", "avg_miles"
    )


def _settle(
    points: DataFrame,
    stands: list[Position],
    count: int,
    tolerance: float,
    keep: bool = False,
) -> _Layout:
    """Move stands towards the mean of their points, and replace those left without any."""
    while True:
        layout = _lay_out(points, stands, keep)
        stands = [(row.latitude, row.longitude) for row in layout.rows]
        means = [(row.pickup_latitude, row.pickup_longitude) for row in layout.rows]
        added = _farthest_points(points, stands, count - len(stands))
        if added or len(stands) < len(layout.stands):
            stands += added
        elif max(map(_miles_apart, stands, means)) <= tolerance:
            return layout
        else:
            stands = [
                (y + (mean_y - y) * _STEP, x + (mean_x - x) * _STEP)
                for (y, x), (mean_y, mean_x) in zip(stands, means)
            ]


def _lay_out(
    points: DataFrame, stands: Sequence[Position], keep: bool = False
) -> _Layout:
    """One pass over the points. With ``keep``, its table can be read again without another."""
    stands = sorted(stands)
    table = _figures(points, stands)
    table = materialize(table) if keep else table
    return _Layout(stands, table, table.collect())


def _figures(points: DataFrame, stands: Sequence[Position]) -> DataFrame:
    squared = F.col("squared_miles")
    weight = F.col("pickups")
    served = (
        _nearest(points, stands)
        .groupBy("stand_id")
        .agg(
            *_pooling(),
            F.sum(squared * weight).alias("squared_miles"),
            _weighted_mean(F.sqrt(squared)).alias("avg_miles"),
        )
    )
    own = {
        axis: F.element_at(values, F.col("stand_id"))
        for axis, values in _axes(stands).items()
    }
    return served.withColumns(own).withColumnRenamed("pickups", "trip_count")


def _farthest_points(
    points: DataFrame, stands: Sequence[Position], count: int
) -> list[Position]:
    if count == 0:
        return []
    position = ["pickup_latitude", "pickup_longitude"]
    away = _nearest(points, stands).filter(F.col("squared_miles") > 0)
    distinct = away.select("squared_miles", *position).distinct()
    farthest = distinct.orderBy(F.desc("squared_miles"), *position).limit(count)
    return [
        (point.pickup_latitude, point.pickup_longitude) for point in farthest.collect()
    ]


def _nearest(points: DataFrame, stands: Sequence[Position]) -> DataFrame:
    """The points with the ``stand_id`` of the first nearest stand and ``squared_miles`` to it."""
    measured = points.withColumns(_axes(stands)).withColumn(
        "all", _distances(len(stands))
    )
    least = F.array_min("all")
    return measured.withColumns(
        {"squared_miles": least, "stand_id": F.array_position("all", least).cast("int")}
    )


def _axes(stands: Sequence[Position]) -> dict[str, Column]:
    latitudes, longitudes = zip(*stands)
    return {"latitude": F.lit(list(latitudes)), "longitude": F.lit(list(longitudes))}


@cache
def _distances(count: int) -> Column:
    def offset(axis: str, stand: int) -> Column:
        return F.col(f"pickup_{axis}") - F.col(axis)[stand]

    return F.array(
        *(
            squared_miles(offset("latitude", i), offset("longitude", i))
            for i in range(count)
        )
    )


@cache
def _pooling() -> tuple[Column, ...]:
    """Aggregates that pool weighted points into their mean point."""
    means = [
        _weighted_mean(F.col(n)).alias(n)
        for n in ("pickup_latitude", "pickup_longitude")
    ]
    return (*means, F.sum("pickups").alias("pickups"))


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("pickups")) / F.sum("pickups")


def _miles_apart(one: Position, other: Position) -> float:
    north, east = one[0] - other[0], one[1] - other[1]
    return math.hypot(north * MILES_PER_LATITUDE, east * MILES_PER_LONGITUDE)
