"""Queries that build the silver, quarantine and gold tables from a data directory."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill import schema
from tripmill.functions.trips import load_date
from tripmill.operators import gold
from tripmill.plans import corrections, guards, silver
from tripmill.plans.accounts import gold_totals_by_date
from tripmill.plans.gold import build_gold
from tripmill.queries import dataset
from tripmill.sources.layers import quarantine_table, silver_table


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver table, which is empty if the rejection rate check fails."""
    lake = dataset.new_lake_paths(spark)
    with suppress(guards.RejectionRateError):
        silver.build_silver(
            spark, dataset.bronze_path(data_dir), lake.silver, lake.quarantine
        )
    return silver_table(spark, lake.silver).read_or_empty()


def silver_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table and return its rows with the silver schema."""
    lake = dataset.new_lake_paths(spark)
    silver.build_quarantine(spark, dataset.bronze_path(data_dir), lake.quarantine)
    return quarantine_table(spark, lake.quarantine).read().select(*schema.SILVER.names)


def silver_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each monthly silver partition, which exposes bad timestamps."""
    lake = dataset.new_lake_paths(spark)
    silver.write_silver(spark, dataset.bronze_path(data_dir), lake.silver)
    by_month = silver_table(spark, lake.silver).read().groupBy(*schema.PICKUP_MONTH)
    return by_month.agg(F.count("*").alias("row_count"))


def silver_guarded_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and return each load's publish status and silver row count."""
    lake = dataset.new_lake_paths(spark)
    bronze_path = dataset.bronze_path(data_dir)
    loads = silver.append_passing_loads(
        spark, bronze_path, lake.silver, lake.quarantine
    )
    silver_counts = silver_table(spark, lake.silver).read().groupBy(load_date()).count()
    silver_rows = F.zeroifnull("count").alias("silver_rows")
    return loads.join(silver_counts, "load_date", "left").select(
        *loads.columns, silver_rows
    )


def silver_latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each trip, deduplicated by trip ID.

    The regular silver table keeps every resend and correction, which would double-count in billing.
    """
    lake = dataset.new_lake_paths(spark)
    silver.build_latest_trips(spark, dataset.bronze_path(data_dir), lake.silver)
    latest = silver.latest_trips_table(spark, lake.silver).read()
    return latest.select(
        "trip_id", "ingested_at", "pickup_datetime", "total_amount", "row_count"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantine and return the repaired trips that move to silver."""
    lake = dataset.new_lake_paths(spark)
    silver.build_quarantine(spark, dataset.bronze_path(data_dir), lake.quarantine)
    return corrections.replay_quarantine(spark, lake.quarantine, lake.silver).select(
        "trip_id",
        "source_file",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
        "fixed_datetime",
        "fixed_coordinates",
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three gold tables from persisted silver and return their totals by date."""
    lake = dataset.new_lake_paths(spark)
    silver.write_silver(spark, dataset.bronze_path(data_dir), lake.silver)
    build_gold(spark, lake.silver, lake.gold)
    return gold_totals_by_date(spark, lake.gold)


def layer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and report whether it retains enough of the bronze rows."""
    lake = dataset.new_lake_paths(spark)
    bronze_path = dataset.bronze_path(data_dir)
    silver.write_silver(spark, bronze_path, lake.silver)
    return guards.measure_layers(spark, bronze_path, lake.silver)


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold demand table: trip metrics by date, hour and borough.

    Demand reports and forecasts read this small aggregate instead of trip-level data.
    """
    return dataset.hourly(spark, data_dir)


def driver_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold vendor table: daily trip count, revenue and trip averages per vendor.

    Used for vendor settlement and comparison.
    """
    return gold.driver_performance(dataset.trips(spark, data_dir))


def surge_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold surge table: fares relative to the median fare, by hour and day type.

    The source records have no surge multiplier, so it is inferred from the fares.
    """
    return gold.surge_analysis(dataset.trips(spark, data_dir))
