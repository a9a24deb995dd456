"""Standard business reports built on the silver and gold layers.

Reports with a lookback period take an ``as_of`` date, which defaults to today. The date filter has
no upper bound, so future-dated trips are included.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.categories import TIMES_OF_DAY, day_type
from tripmill.functions.clock import MINUTE, date_or_today
from tripmill.functions.exact import round_half_up, rounded_mean, rounded_sum
from tripmill.functions.trips import (
    duration_seconds,
    miles_per_minute,
    is_rush_hour_pickup,
    is_intra_borough,
)
from tripmill.functions.validity import has_plausible_duration
from tripmill.operators.quantiles import Histogram
from tripmill.operators.silver import picked_up_since

BUSIEST_ZONES_PERIOD = timedelta(days=30)
DURATION_PERIOD = timedelta(days=7)
FARE_FEATURES_START = date(2023, 1, 1)

_DURATION_PERCENTILES = {
    "p25_minutes": 0.25,
    "median_minutes": 0.5,
    "p75_minutes": 0.75,
    "p95_minutes": 0.95,
}


def _demand_totals() -> list[Column]:
    """Return aggregates over hourly demand. ``avg_fare`` is the unweighted mean of hourly means."""
    return [
        F.sum("trip_count").alias("total_trips"),
        rounded_sum("total_revenue").alias("total_revenue"),
        rounded_mean("avg_fare").alias("avg_fare"),
    ]


def busiest_zones(hourly: DataFrame, as_of: date | None = None) -> DataFrame:
    """Rank pickup boroughs by descending trip count over the last 30 days of hourly demand."""
    recent_demand = hourly.filter(
        F.col("pickup_date") >= date_or_today(as_of) - BUSIEST_ZONES_PERIOD
    )
    borough_totals = recent_demand.groupBy("pickup_borough").agg(*_demand_totals())
    # The unpartitioned window processes only one row per borough.
    trip_pct = (
        F.col("total_trips") * 100 / F.sum("total_trips").over(Window.partitionBy())
    )
    return borough_totals.withColumn(
        "pct_of_all_trips", round_half_up(trip_pct, 2)
    ).orderBy(F.desc("total_trips"), "pickup_borough")


def revenue_by_time_of_day(hourly: DataFrame, surge: DataFrame) -> DataFrame:
    """Aggregate revenue and surge by time of day and day type, joining on pickup hour only.

    Each hour has a weekday and a weekend surge row, so every trip counts under both day types. This
    is the report's established behaviour; ``revenue_by_time_of_day_matched`` counts trips once.
    """
    return _revenue_with_surge(hourly, surge, ["pickup_hour"])


def revenue_by_time_of_day_matched(hourly: DataFrame, surge: DataFrame) -> DataFrame:
    """Aggregate revenue and surge by time of day and day type, joining on hour and day type."""
    hourly_with_day_type = hourly.withColumn("day_type", day_type(F.col("pickup_date")))
    return _revenue_with_surge(hourly_with_day_type, surge, ["pickup_hour", "day_type"])


def _revenue_with_surge(
    hourly: DataFrame, surge: DataFrame, join_keys: list[str]
) -> DataFrame:
    # Small enough to broadcast: at most 24 hours times 2 day types.
    multipliers = surge.select(
        "pickup_hour", "day_type", "time_of_day", "surge_multiplier"
    )
    return (
        hourly.join(F.broadcast(multipliers), join_keys)
        .groupBy("time_of_day", "day_type")
        .agg(
            *_demand_totals(),
            rounded_mean("surge_multiplier", 3).alias("avg_surge_multiplier")
        )
        .orderBy(
            F.array_position(F.lit(list(TIMES_OF_DAY)), F.col("time_of_day")),
            "day_type",
        )
    )


def duration_histogram(trips: DataFrame) -> Histogram:
    """Build a histogram of plausible durations in seconds by distance category and time of day."""
    plausible_trips = trips.filter(has_plausible_duration()).withColumn(
        "seconds", duration_seconds()
    )
    return Histogram.of(
        plausible_trips, ["distance_category", "time_of_day"], "seconds"
    )


def duration_distribution(trips: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute duration percentiles and means by distance category and time of day.

    Only trips from the last 7 days with a plausible duration are included.
    """
    histogram = duration_histogram(
        trips.filter(picked_up_since(date_or_today(as_of) - DURATION_PERIOD))
    )
    stats_in_seconds = histogram.quantiles(
        _DURATION_PERCENTILES,
        histogram.size().alias("trip_count"),
        histogram.mean().alias("avg_minutes"),
    )
    minute_cols = [
        round_half_up(F.col(name) / MINUTE, 1).alias(name)
        for name in (*_DURATION_PERCENTILES, "avg_minutes")
    ]
    return stats_in_seconds.select(*histogram.keys, "trip_count", *minute_cols).orderBy(
        *histogram.keys
    )


def with_fare_features(trips: DataFrame) -> DataFrame:
    """Add the fare model's engineered features and target column to valid trips."""
    return trips.withColumns(
        {
            "speed_miles_per_min": round_half_up(miles_per_minute(), 3),
            "same_borough": is_intra_borough().cast("int"),
            "is_rush_hour": is_rush_hour_pickup().cast("int"),
            "target_fare": F.col("fare_amount"),
        }
    )


def fare_features(trips: DataFrame, start: date = FARE_FEATURES_START) -> DataFrame:
    """Return model-ready features and the target fare for every valid trip since ``start``."""
    return with_fare_features(trips.filter(picked_up_since(start))).select(
        "trip_id",
        "passenger_count",
        "trip_distance",
        "pickup_hour",
        "pickup_dow",
        "pickup_borough",
        "dropoff_borough",
        "time_of_day",
        "day_type",
        "distance_category",
        "speed_miles_per_min",
        "same_borough",
        "is_rush_hour",
        "target_fare",
    )
