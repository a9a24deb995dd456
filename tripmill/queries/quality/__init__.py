"""Data quality metrics and audits over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators import audits, quality
from tripmill.queries import dataset
from tripmill.sources.layers import bronze_table


def bronze_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze row count, plus the count and rate of rows with a missing trip ID."""
    return quality.bronze_quality(dataset.bronze(spark, data_dir))


def rejection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether bronze would pass the rejection rate check, without writing anything."""
    return quality.rejection_stats(dataset.bronze(spark, data_dir))


def rejection_reasons_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down rejected rows by source file and validation rule."""
    return quality.rejection_reasons_by_file(dataset.bronze(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival lag distribution and pickup date range of each load.

    Shows how long gold metrics keep changing and how much data a refresh has to rewrite.
    """
    return quality.late_arrivals(dataset.trips(spark, data_dir))


def distinct_counts_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's row count with its approximate distinct trip ID count.

    Includes 7-day totals of trip IDs and vendors. Far fewer IDs than rows suggests resends, and a
    falling vendor count suggests a feed outage.
    """
    return quality.distinct_counts_estimate(dataset.bronze(spark, data_dir))


def payment_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payment codes each vendor uses and flag whether each is recognized.

    Validation does not check the code, so tip reports silently classify misspellings as "other".
    """
    return audits.payment_code_audit(dataset.bronze(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every trip column: nulls, blanks, distinct values and value range."""
    return audits.column_profile(dataset.bronze(spark, data_dir))


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip IDs, distinguishing exact resends from conflicting versions."""
    return audits.duplicate_trip_audit(dataset.bronze(spark, data_dir))


def charge_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue understated in gold because totals are missing or too low, by vendor."""
    return audits.charge_mismatch_audit(dataset.trips(spark, data_dir))


def implausible_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips that pass validation but are physically implausible, by vendor."""
    return audits.implausible_trip_audit(dataset.trips(spark, data_dir))


def borough_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each borough label, including misspelled and missing ones, to a borough by location."""
    return audits.borough_label_audit(dataset.trips(spark, data_dir))
