"""Origin-destination flows of valid trips and their effect on the fleet's distribution."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.clock import HOUR, MINUTE, truncate_to_period, utc_date
from tripmill.functions.exact import exact_mean, exact_sum
from tripmill.functions.geo import TRIP_ENDS, Grid
from tripmill.functions.trips import duration_seconds, is_rush_hour_pickup
from tripmill.sources.workspace import cached, materialize

# Cells of about a third and two thirds of a mile.
BLOCK_GRID = Grid(200)
ROUTE_GRID = Grid(100)


def count_pickups_and_dropoffs(
    trips: DataFrame, key_fn: Callable[[str], list[Column]]
) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` per grouping key in one pass over the trips.

    ``key_fn`` is called with "pickup" and "dropoff" and must give the same column names for both.
    """
    ends = [
        F.struct(*key_fn(end), F.lit(end == "pickup").alias("is_pickup"))
        for end in TRIP_ENDS
    ]
    events = trips.select(F.inline(F.array(*ends)))
    return events.groupBy(*events.columns[:-1]).agg(
        F.count_if("is_pickup").alias("pickups"),
        F.count_if(~F.col("is_pickup")).alias("dropoffs"),
    )


def borough_pair_flows(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, mean fare and speed per borough pair and rush-hour flag."""
    total_minutes = F.sum(duration_seconds()) / MINUTE
    pair_stats = trips.groupBy(
        "pickup_borough", "dropoff_borough", is_rush_hour_pickup().alias("is_rush_hour")
    ).agg(
        F.count("*").alias("trip_count"),
        exact_mean("fare_amount").alias("avg_fare"),
        (exact_sum("trip_distance") / total_minutes).alias("speed_miles_per_min"),
    )
    origin_total = F.sum("trip_count").over(
        Window.partitionBy("pickup_borough", "is_rush_hour")
    )
    return pair_stats.withColumn("share_of_origin", F.col("trip_count") / origin_total)


def borough_hourly_imbalance(trips: DataFrame) -> DataFrame:
    """Compute hourly net inflow (dropoffs - pickups) per borough and its daily running total."""
    hourly_counts = count_pickups_and_dropoffs(
        trips,
        lambda end: [
            F.col(f"{end}_borough").alias("borough"),
            truncate_to_period(f"{end}_datetime", HOUR).alias("hour_start"),
        ],
    )
    net_inflow = F.col("dropoffs") - F.col("pickups")
    day_window = Window.partitionBy("borough", utc_date("hour_start")).orderBy(
        "hour_start"
    )
    return hourly_counts.withColumns(
        {
            "net_inflow": net_inflow,
            "running_net_inflow": F.sum(net_inflow).over(day_window),
        }
    )


def pickup_hotspots(
    trips: DataFrame, top_n: int = 20, grid: Grid = BLOCK_GRID
) -> DataFrame:
    """Return the ``top_n`` pickup cells by trip count for each day type and time of day."""
    period_keys = ["day_type", "time_of_day"]
    cell_stats = trips.groupBy(*period_keys, *grid.cell("pickup")).agg(
        F.count("*").alias("trip_count"), exact_mean("fare_amount").alias("avg_fare")
    )
    period_window = Window.partitionBy(*period_keys)
    rank_window = period_window.orderBy(F.desc("trip_count"), "cell_y", "cell_x")
    return cell_stats.select(
        *period_keys,
        F.row_number().over(rank_window).alias("position"),
        "cell_y",
        "cell_x",
        "trip_count",
        "avg_fare",
        (F.col("trip_count") / F.sum("trip_count").over(period_window)).alias(
            "trip_share"
        ),
    ).filter(F.col("position") <= top_n)


def _route_counts(trips: DataFrame, grid: Grid) -> DataFrame:
    route_keys = [axis for end in TRIP_ENDS for axis in grid.cell(end, name=end)]
    return trips.groupBy(*route_keys).agg(F.count("*").alias("trips"))


def frequent_routes(
    trips: DataFrame, one_in_n: int = 1000, grid: Grid = ROUTE_GRID
) -> DataFrame:
    """Return the cell-to-cell routes that account for at least ``1 / one_in_n`` of all trips.

    The grid bounds route cardinality, so exact counts cost no more than an approximate sketch.
    """
    routes = _route_counts(trips, grid)
    total_trips = routes.agg(F.sum("trips")).scalar()
    frequent = routes.withColumn("all_trips", total_trips).filter(
        F.col("trips") * one_in_n >= F.col("all_trips")
    )
    return frequent.drop("all_trips").withColumnRenamed("trips", "estimated_trips")


def fleet_drift(
    trips: DataFrame, trips_per_shift: int = 12, grid: Grid = BLOCK_GRID
) -> DataFrame:
    """Estimate the fleet's distribution after a shift, starting from the demand distribution.

    Each trip is one step of a Markov chain from pickup cells to dropoff cells. Cells without
    pickups are absorbing states. The trips are scanned once to build the transition probabilities.
    """
    routes = materialize(_route_counts(trips, grid))
    origin = ["pickup_y", "pickup_x"]
    destination = ["dropoff_y", "dropoff_x"]
    endpoints = routes.select(*origin, "trips").union(
        routes.select(*destination, F.lit(0))
    )
    cells = materialize(endpoints.groupBy(*origin).agg(F.sum("trips").alias("pickups")))
    pickup_share = F.col("pickups") / cells.agg(F.sum("pickups")).scalar()
    fleet = demand = cells.select(*origin, pickup_share.alias("share"))

    probability = (F.col("trips") / F.col("pickups")).alias("chance")
    edges = routes.join(grid.broadcast(cells), origin).select(
        *origin, *destination, probability
    )
    # Give every cell a self-loop, even with probability 0, so none is dropped from the result.
    self_loops = cells.select(*origin, *origin, (F.col("pickups") == 0).cast("double"))
    # Pre-partition the transitions by destination to avoid shuffling them in each iteration.
    num_partitions = trips.sparkSession.sparkContext.defaultParallelism
    with cached(
        edges.union(self_loops).repartition(num_partitions, *destination)
    ) as transitions:
        for _ in range(trips_per_shift):
            arrivals = transitions.join(grid.broadcast(fleet), origin).groupBy(
                *destination
            )
            fleet = arrivals.agg(F.sum(F.col("share") * F.col("chance"))).toDF(
                *origin, "share"
            )
        shares = fleet.toDF(*origin, "fleet_share").join(grid.broadcast(demand), origin)
        result = materialize(shares.select(*origin, "share", "fleet_share"))
    return result.toDF("cell_y", "cell_x", "demand_share", "fleet_share")
