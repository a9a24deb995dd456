"""Row-level expressions on enriched trips, shared by several jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.categories import is_rush_hour
from tripmill.functions.clock import MINUTE, utc_date


def duration_seconds() -> Column:
    """Return the trip duration in whole seconds, which sum without floating-point error."""
    return F.rint(F.col("trip_duration_minutes") * MINUTE)


def miles_per_minute() -> Column:
    """Return the trip's average speed, or null if its duration is zero."""
    return F.try_divide("trip_distance", "trip_duration_minutes")


def is_intra_borough() -> Column:
    """Return whether the pickup and dropoff boroughs match. False if either is null."""
    return F.coalesce(F.col("pickup_borough") == F.col("dropoff_borough"), F.lit(False))


def is_rush_hour_pickup() -> Column:
    """Return whether the pickup falls in the morning or evening rush hour."""
    return is_rush_hour(F.col("time_of_day"))


def load_date() -> Column:
    """Return the UTC date on which the row was ingested into bronze."""
    return utc_date("ingested_at").alias("load_date")
