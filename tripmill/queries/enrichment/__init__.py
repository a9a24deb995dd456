"""Enrichment output for all bronze rows, valid or not, in full and by group of derived columns."""

from pyspark.sql import DataFrame, SparkSession

from tripmill import schema
from tripmill.operators.silver import enrich_trips
from tripmill.queries import dataset


def _enriched(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return enrich_trips(dataset.bronze(spark, data_dir)).select(*columns)


def silver_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bronze row with all silver columns, before validation."""
    return _enriched(spark, data_dir, *schema.SILVER.names)


def silver_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid silver rows without checking the rejection rate or writing anything."""
    return dataset.trips(spark, data_dir)


def parse_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and parsed pickup and dropoff datetimes. Unparsable strings become null."""
    raw_columns = schema.RAW_DATETIMES.values()
    return _enriched(spark, data_dir, "trip_id", *raw_columns, *schema.RAW_DATETIMES)


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's duration in minutes, which may be zero, negative or null."""
    return _enriched(
        spark, data_dir, "trip_id", *schema.RAW_DATETIMES, "trip_duration_minutes"
    )


def fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's fare per mile, computed only where the distance is positive."""
    return _enriched(
        spark, data_dir, "trip_id", "fare_amount", "trip_distance", "fare_per_mile"
    )


def distance_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trip as short, medium, long or very long."""
    return _enriched(spark, data_dir, "trip_id", "trip_distance", "distance_category")


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup hour and time-of-day bucket."""
    return _enriched(
        spark, data_dir, "trip_id", "pickup_datetime", "pickup_hour", "time_of_day"
    )


def day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup day of week and day type (weekday or weekend)."""
    return _enriched(
        spark, data_dir, "trip_id", "pickup_datetime", "pickup_dow", "day_type"
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup date and its parts, including the silver partition columns."""
    return _enriched(
        spark, data_dir, "trip_id", "pickup_date", *schema.PICKUP_MONTH, "pickup_day"
    )
