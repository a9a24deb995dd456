"""Run the streaming jobs over a data directory's bronze table and return their output tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.queries import dataset
from tripmill.schema import TRIP_COLUMNS
from tripmill.sources.layers import gold_table, quarantine_table, silver_table
from tripmill.streaming import aggregates, records, revenue

_MONITORING_START = date(2023, 3, 1)
_ROUTED_COLUMNS = (
    "trip_id",
    "source_file",
    "pickup_datetime",
    "trip_duration_minutes",
    "distance_category",
    "time_of_day",
    "day_type",
)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bronze row with the ``target`` (silver or rejected) the stream routed it to."""
    lake = dataset.new_lake_paths(spark)
    bronze = dataset.bronze_stream(spark, data_dir)
    records.stream_silver(bronze, lake.silver, lake.quarantine, lake.state)
    silver = silver_table(spark, lake.silver).read_or_empty()
    rejected = quarantine_table(spark, lake.quarantine).read_or_empty()
    return silver.select(F.lit("silver").alias("target"), *_ROUTED_COLUMNS).union(
        rejected.select(F.lit("rejected"), *_ROUTED_COLUMNS)
    )


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trip records, dropping exact resends and keeping corrections."""
    lake = dataset.new_lake_paths(spark)
    bronze = dataset.bronze_stream(spark, data_dir)
    records.stream_distinct_records(bronze, lake.silver, lake.state)
    return (
        records.distinct_records_table(spark, lake.silver)
        .read_or_empty()
        .select(*TRIP_COLUMNS)
    )


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold hourly demand table maintained by the streaming job."""
    lake = dataset.new_lake_paths(spark)
    bronze = dataset.bronze_stream(spark, data_dir)
    aggregates.stream_hourly_demand(bronze, lake.gold, lake.state)
    return gold_table(spark, lake.gold, "hourly_demand").read_or_empty()


def stream_vendor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue per vendor, with corrections replacing earlier versions."""
    lake = dataset.new_lake_paths(spark)
    bronze = dataset.bronze_stream(spark, data_dir)
    revenue.stream_vendor_revenue(bronze, lake.gold, lake.state)
    return (
        revenue.vendor_revenue_table(spark, lake.gold)
        .read_or_empty()
        .drop("month_start")
    )


def stream_rejection_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejections per vendor over sliding windows of three load dates, flagging breaches.

    The rejection rate check aggregates all rows, so it misses a small vendor with a broken feed.
    """
    lake = dataset.new_lake_paths(spark)
    bronze = dataset.bronze_stream(spark, data_dir)
    aggregates.stream_rejection_windows(bronze, lake.gold, lake.state)
    return (
        aggregates.rejection_windows_table(spark, lake.gold)
        .read_or_empty()
        .drop("month_start")
    )


def stream_demand_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours since March 2023 when a borough's pickups exceeded twice its baseline."""
    lake = dataset.new_lake_paths(spark)
    bronze = dataset.bronze_stream(spark, data_dir)
    history = dataset.trips(
        spark,
        data_dir,
        _MONITORING_START - aggregates.BASELINE_PERIOD,
        _MONITORING_START,
    )
    aggregates.stream_demand_alerts(
        bronze, history, _MONITORING_START, lake.gold, lake.state
    )
    return (
        aggregates.demand_alerts_table(spark, lake.gold)
        .read_or_empty()
        .drop("month_start")
    )
