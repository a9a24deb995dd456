"""Read tables from a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill import schema
from tripmill.operators.gold import hourly_demand
from tripmill.operators.silver import raw_pickup_between, valid_trips
from tripmill.sources.layers import LakePaths, bronze_table
from tripmill.sources.tables import Table
from tripmill.sources.workspace import new_work_folder

# Date of the last load in the data directory, used as the as-of date for reports.
SNAPSHOT_DATE = date(2023, 4, 1)


def bronze_path(data_dir: str) -> str:
    """Return the path of the bronze table in ``data_dir``."""
    return f"{data_dir}/bronze_trips.parquet"


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trip records, including invalid ones."""
    return bronze_table(spark, bronze_path(data_dir)).read()


def bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trip records as a streaming DataFrame."""
    return bronze_table(spark, bronze_path(data_dir)).read_stream()


def trips(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return valid, enriched trips, optionally filtered to pickups from ``start`` until ``end``."""
    records = bronze(spark, data_dir)
    return valid_trips(
        records.filter(raw_pickup_between(start, end)) if start or end else records
    )


def hourly(spark: SparkSession, data_dir: str, start: date | None = None) -> DataFrame:
    """Return hourly demand aggregates, optionally from ``start`` onward."""
    return hourly_demand(trips(spark, data_dir, start))


def landing_lines(
    spark: SparkSession, data_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Read the numbered lines of the CSV or JSON landing files awaiting ingestion."""
    path = f"{data_dir}/landing_{file_format}_lines.parquet"
    return Table(spark, path, schema.LANDING_LINE).read()


def rain_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rain gauge readings for each borough."""
    return Table(spark, f"{data_dir}/rain_readings.parquet", schema.RAIN_READING).read()


def new_lake_paths(spark: SparkSession) -> LakePaths:
    """Return lake paths in a new working directory for one query's output tables."""
    return LakePaths.under(new_work_folder(spark, "lake"))
