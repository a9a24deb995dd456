"""Geospatial queries on demand and vehicle positioning over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import deployment, flows, regions, stands
from tripmill.operators.silver import valid_trips
from tripmill.queries import dataset


def borough_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borough origin-destination matrix, split into rush hour and off-peak.

    Comparing a pair's rush-hour and off-peak speeds shows where congestion is worst.
    """
    return flows.borough_pair_flows(dataset.trips(spark, data_dir))


def borough_hourly_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's net vehicle flow, per hour and cumulative since midnight.

    A borough with a sustained net outflow needs empty vehicles repositioned to it.
    """
    return flows.borough_hourly_imbalance(dataset.trips(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 city blocks by pickups for each of the eight time-of-week buckets.

    Borough-level data is too coarse to tell drivers where to wait.
    """
    return flows.pickup_hotspots(dataset.trips(spark, data_dir))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes between grid cells that each account for at least 0.1% of trips.

    These are candidates for flat fares and shared rides.
    """
    return flows.frequent_routes(dataset.trips(spark, data_dir))


def fleet_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each grid cell's demand share with its fleet share after 12 consecutive trips.

    The difference is the repositioning needed over a shift.
    """
    return flows.fleet_drift(dataset.trips(spark, data_dir))


def demand_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each high-demand grid cell with its connected component.

    The components form dispatch zones based on demand instead of borough boundaries.
    """
    return regions.demand_regions(dataset.trips(spark, data_dir))


def pickup_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations for 20 taxi stands, with the pickups each would serve and their distance.

    Vehicles waiting at these locations have a short empty drive to their next pickup.
    """
    return stands.place_stands(dataset.trips(spark, data_dir))


def driver_deployment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of idle vehicles to move between areas in each hour of the snapshot date.

    Derives dispatch instructions from the typical pickups and dropoffs for that day of the week.
    """
    history_filter = deployment.plan_history_filter(
        dataset.SNAPSHOT_DATE, unparsed=True
    )
    trips = valid_trips(dataset.bronze(spark, data_dir).filter(history_filter))
    return deployment.deployment_plan(trips, dataset.SNAPSHOT_DATE)
