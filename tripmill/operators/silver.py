"""Bronze-to-silver transformations that enrich trips and split them into valid and rejected rows.

Enrichment and splitting are row-level, need no shuffle, and support both batch and streaming.
"""

from collections.abc import Iterable
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions import categories, clock
from tripmill.functions.validity import is_rejected, is_valid
from tripmill.schema import RAW_DATETIMES


@cache
def _parsed_datetimes() -> Column:
    """Parse both timestamps in a single-row generator expression.

    Catalyst inlines a projection's expressions into every filter pushed below it, which would
    re-parse the strings for each condition. Generator expressions are not inlined. Filters on the
    other columns are still pushed down to the scan.
    """
    parsed_cols = [
        clock.parse_datetime(F.col(raw_name)).alias(name)
        for name, raw_name in RAW_DATETIMES.items()
    ]
    return F.inline(F.array(F.struct(*parsed_cols)))


@cache
def derived_columns() -> tuple[Column, ...]:
    """Return the expressions for silver's derived columns. Requires parsed datetimes."""
    miles = F.col("trip_distance")
    duration_seconds = clock.seconds_between("pickup_datetime", "dropoff_datetime")
    pickup_date = clock.utc_date("pickup_datetime")
    pickup_hour = clock.utc_hour("pickup_datetime")
    return (
        (duration_seconds / clock.MINUTE).alias("trip_duration_minutes"),
        F.when(miles > 0, F.col("fare_amount") / miles).alias("fare_per_mile"),
        categories.distance_category(miles).alias("distance_category"),
        categories.time_of_day(pickup_hour).alias("time_of_day"),
        pickup_hour.alias("pickup_hour"),
        categories.day_type(pickup_date).alias("day_type"),
        F.dayofweek(pickup_date).alias("pickup_dow"),
        F.year(pickup_date).alias("pickup_year"),
        F.month(pickup_date).alias("pickup_month"),
        F.dayofmonth(pickup_date).alias("pickup_day"),
        pickup_date.alias("pickup_date"),
    )


def enrich_trips(bronze: DataFrame) -> DataFrame:
    """Parse datetimes and add duration, category and calendar columns to every row.

    Unparsable datetimes become null. The original strings are appended as the ``raw_`` columns.
    """
    parsed = bronze.withColumnsRenamed(RAW_DATETIMES).select("*", _parsed_datetimes())
    return parsed.select(*bronze.columns, *derived_columns(), *RAW_DATETIMES.values())


def valid_trips(bronze: DataFrame) -> DataFrame:
    """Return the valid, enriched rows for silver. Rows and trip IDs are not deduplicated."""
    return enrich_trips(bronze).filter(is_valid()).drop(*RAW_DATETIMES.values())


def rejected_trips(bronze: DataFrame) -> DataFrame:
    """Return the rows to quarantine: all those excluded by ``valid_trips``."""
    return enrich_trips(bronze).filter(is_rejected())


def exclude_already_quarantined(
    rejected: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Drop ``rejected`` rows whose source file and ingestion time are already in ``quarantine``."""
    join_keys = ["source_file", "ingested_at"]
    return rejected.join(
        quarantine.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def raw_pickup_between(start: date | None = None, end: date | None = None) -> Column:
    """Build a bronze filter that keeps valid trips picked up between ``start`` and ``end``.

    Valid datetime strings sort chronologically, so this is pushed down to the scan, before parsing.
    ``end`` is exclusive, and omitting a bound leaves that side unbounded.
    """
    pickup = F.col("pickup_datetime")
    start_filter = pickup >= start.isoformat() if start else F.lit(True)
    return start_filter & (pickup < end.isoformat()) if end else start_filter


def split_by_pickup_date(
    trips: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split silver rows into pickups before ``cutoff_date`` and pickups on or after it."""
    return trips.filter(~picked_up_since(cutoff_date)), trips.filter(
        picked_up_since(cutoff_date)
    )


def picked_up_since(start: date) -> Column:
    """Build a silver filter for pickups on or after ``start``, pruning earlier month partitions."""
    month_index = F.col("pickup_year") * 12 + F.col("pickup_month")
    return (month_index >= start.year * 12 + start.month) & (
        F.col("pickup_date") >= start
    )


def picked_up_in_months_of(dates: Iterable[date]) -> Column:
    """Build a silver partition filter that keeps only the months containing ``dates``."""
    month_start = F.make_date("pickup_year", "pickup_month", F.lit(1))
    return clock.is_in_dates(month_start, {day.replace(day=1) for day in dates})
