"""Hourly fleet rebalancing: move idle vehicles to areas with forecast pickup demand."""

import operator
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions import clock
from tripmill.functions.geo import Grid, squared_miles
from tripmill.operators.flows import count_pickups_and_dropoffs

# Areas of about 1.4 by 1 miles.
AREA_GRID = Grid(50)
HISTORY_WEEKS = 8

# Widths, in areas, of the blocks within which vehicles are matched. They are pairwise coprime, so
# neighbours split by one block boundary soon share another block. The last spans the city.
_BLOCK_WIDTHS = (2, 3, 7, 13, 100_003)


def deployment_plan(
    trips: DataFrame, plan_date: date | None = None, weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Plan how many vehicles to move between areas at the start of each hour of a day.

    ``plan_date`` defaults to today. See ``forecast_balance`` and ``match_vehicles``.
    """
    plan_date = clock.date_or_today(plan_date)
    moves = match_vehicles(forecast_balance(trips, plan_date, weeks))
    return moves.select(F.lit(plan_date).alias("plan_date"), "*")


def plan_history_filter(
    plan_date: date, weeks: int = HISTORY_WEEKS, *, unparsed: bool = False
) -> Column:
    """Build a predicate for the trips relevant to a plan, suitable for pushdown to the scan.

    It matches trips that overlap the same weekday in any of the previous ``weeks``, or the hour
    before it. Set ``unparsed`` for bronze rows, whose valid datetime strings sort chronologically.
    """

    def to_bound(timestamp: datetime) -> datetime | str:
        return str(timestamp) if unparsed else timestamp.replace(tzinfo=UTC)

    def overlaps_day(day_start: datetime) -> Column:
        has_started = F.col("pickup_datetime") < to_bound(day_start + timedelta(days=1))
        return has_started & (
            F.col("dropoff_datetime") >= to_bound(day_start - timedelta(hours=1))
        )

    history_days = (
        datetime.combine(plan_date, time()) - timedelta(weeks=offset + 1)
        for offset in range(weeks)
    )
    return reduce(operator.or_, map(overlaps_day, history_days))


def forecast_balance(
    trips: DataFrame, plan_date: date, weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Forecast vehicle demand (``needed``) and supply (``idle``) per area and ``plan_hour``.

    Demand is the number of pickups in the hour, and supply is the number of dropoffs in the
    previous hour. Both are averaged over the same weekday in the previous ``weeks``.
    """

    def build_group_keys(trip_end: str) -> list[Column]:
        offset_seconds = clock.HOUR if trip_end == "dropoff" else 0
        timestamp = F.timestamp_seconds(
            F.unix_seconds(f"{trip_end}_datetime") + offset_seconds
        )
        days_back = F.datediff(F.lit(plan_date), clock.utc_date(timestamp))
        is_history_day = days_back.between(7, 7 * weeks) & (days_back % 7 == 0)
        hour = F.when(is_history_day, clock.utc_hour(timestamp))
        return [hour.alias("plan_hour"), *AREA_GRID.cell(trip_end)]

    history = trips.filter(plan_history_filter(plan_date, weeks))
    counts = count_pickups_and_dropoffs(history, build_group_keys).filter(
        F.col("plan_hour").isNotNull()
    )
    return counts.select(
        "plan_hour",
        "cell_y",
        "cell_x",
        _round_largest_remainder(F.col("pickups"), weeks).alias("needed"),
        _round_largest_remainder(F.col("dropoffs"), weeks).alias("idle"),
    )


def _round_largest_remainder(total: Column, weeks: int) -> Column:
    """Round the weekly mean to whole vehicles using the largest remainder method. This preserves
    each hour's total, so that sparse demand across many areas is not lost to rounding.
    """
    hour_window = Window.partitionBy("plan_hour")
    remainder = total % weeks
    unallocated = F.round(F.sum(remainder).over(hour_window) / weeks)
    remainder_rank = F.row_number().over(
        hour_window.orderBy(remainder.desc(), "cell_y", "cell_x")
    )
    return F.floor(total / weeks) + (remainder_rank <= unallocated).cast("long")


def match_vehicles(balance: DataFrame) -> DataFrame:
    """Compute moves from surplus areas (more ``idle`` than ``needed`` vehicles) to deficit areas.

    Matching is greedy: neighbours first, then progressively wider blocks, until an hour has no
    surplus or no deficit. This keeps moves short without a cross join of areas; total distance is
    typically 20% above the optimum. Window partitions hold at most one row per area.
    """
    areas = balance.withColumn("surplus", F.col("idle") - F.col("needed"))
    for width in _BLOCK_WIDTHS:
        areas = _allocate_within_blocks(areas, width)
    allocations = areas.select(
        "plan_hour",
        F.struct("cell_y", "cell_x").alias("area"),
        F.inline(F.array(*(f"claim_{width}" for width in _BLOCK_WIDTHS))),
    ).filter(F.col("sent") != 0)

    # Origin and destination allocations cover the same range of vehicle indices. Each interval
    # between consecutive allocation ends has exactly one origin and destination, so it is one move.
    desc_window = Window.partitionBy("plan_hour", "block").orderBy(
        F.desc("last_vehicle")
    )
    origin, destination = (
        F.last(F.when(condition, F.col("area")), ignorenulls=True).over(desc_window)
        for condition in (F.col("sent") > 0, F.col("sent") < 0)
    )
    vehicle_count = F.col("last_vehicle") - F.lead("last_vehicle", default=0).over(
        desc_window
    )
    moves = allocations.select("plan_hour", origin, destination, vehicle_count).toDF(
        "plan_hour", "from", "to", "vehicles"
    )
    coords = {
        f"{end}_{axis}": F.col(end)[f"cell_{axis}"]
        for end in ("from", "to")
        for axis in "yx"
    }
    distance_sq = squared_miles(
        coords["to_y"] - coords["from_y"], coords["to_x"] - coords["from_x"]
    )
    return moves.filter(F.col("vehicles") > 0).select(
        "plan_hour",
        *(column.alias(name) for name, column in coords.items()),
        "vehicles",
        (F.sqrt(distance_sq) / AREA_GRID.cells_per_degree).alias("miles"),
    )


def _allocate_within_blocks(areas: DataFrame, width: int) -> DataFrame:
    """Index the movable vehicles in each block and allocate a contiguous range to each area.

    Surplus areas nearest the deficit centroid take priority, and vice versa. Each area's allocation
    is added as ``claim_<width>`` and subtracted from its ``surplus``.
    """
    surplus = F.col("surplus")
    axes = [F.col("cell_y"), F.col("cell_x")]
    block_key = F.array(F.lit(width), *(F.floor(axis / width) for axis in axes))
    block_window = Window.partitionBy("plan_hour", "block")
    excess = F.greatest(surplus, F.lit(0))
    deficit = F.greatest(-surplus, F.lit(0))

    def centroid_dist_sq(weight: Column) -> Column:
        total = F.sum(weight).over(block_window)
        centroid = [
            F.try_divide(F.sum(axis * weight).over(block_window), total)
            for axis in axes
        ]
        return squared_miles(axes[0] - centroid[0], axes[1] - centroid[1])

    block_areas = areas.withColumn("block", block_key).withColumns(
        {
            "side": F.signum(surplus).cast("long"),
            "movable": F.least(
                F.sum(excess).over(block_window), F.sum(deficit).over(block_window)
            ),
            "gap": F.when(surplus > 0, centroid_dist_sq(deficit)).otherwise(
                centroid_dist_sq(excess)
            ),
        }
    )
    priority_window = Window.partitionBy("plan_hour", "block", "side").orderBy(
        "gap", *axes
    )
    indexed = block_areas.withColumn(
        "queue_end", F.sum(F.abs(surplus)).over(priority_window)
    )

    range_end = F.least("queue_end", "movable")
    outflow = (
        range_end - F.least(F.col("queue_end") - F.abs(surplus), F.col("movable"))
    ) * F.col("side")
    allocation = F.struct(
        "block", range_end.alias("last_vehicle"), outflow.alias("sent")
    )
    return indexed.withColumns(
        {f"claim_{width}": allocation, "surplus": surplus - outflow}
    )
