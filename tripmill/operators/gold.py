"""The three gold tables, computed from valid trips.

Each uses map-side partial aggregation, so skew towards one borough or vendor has a negligible
effect on shuffle size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.clock import MINUTE
from tripmill.functions.exact import round_half_up, rounded_mean, rounded_sum
from tripmill.functions.trips import duration_seconds, is_rush_hour_pickup
from tripmill.operators.quantiles import Histogram
from tripmill.schema import HOURLY_DEMAND_KEY

MAX_SURGE = 3.0

_SURGE_PERIOD_KEYS = ("pickup_hour", "day_type", "time_of_day")


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Aggregate counts, means and revenue per date, hour and pickup borough. Supports streaming."""
    return trips.groupBy(*HOURLY_DEMAND_KEY).agg(
        F.count("*").alias("trip_count"),
        rounded_mean("fare_amount").alias("avg_fare"),
        rounded_mean("trip_distance").alias("avg_distance"),
        round_half_up(F.avg(duration_seconds()) / MINUTE, 2).alias(
            "avg_duration_minutes"
        ),
        rounded_sum("total_amount").alias("total_revenue"),
    )


def driver_performance(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and per-trip averages by vendor and day."""
    return trips.groupBy("pickup_date", "vendor_id").agg(
        F.count("*").alias("total_trips"),
        rounded_sum("total_amount").alias("total_revenue"),
        rounded_mean("total_amount").alias("avg_revenue_per_trip"),
        rounded_mean("trip_distance").alias("avg_trip_distance"),
        rounded_mean("tip_amount").alias("avg_tip_amount"),
        round_half_up(F.avg("passenger_count"), 2).alias("avg_passenger_count"),
    )


def surge_multiplier(mean_fare: Column, baseline_fare: Column) -> Column:
    """Return the fare-to-baseline ratio capped at ``MAX_SURGE``, or null if it is undefined."""
    ratio = F.try_divide(mean_fare, baseline_fare)
    return round_half_up(F.when(ratio > MAX_SURGE, MAX_SURGE).otherwise(ratio), 2)


def surge_analysis(trips: DataFrame) -> DataFrame:
    """Compare the mean fare per hour and day type with the median fare of all trips.

    The group means, group medians and overall median come from a single pass over the trips. The
    medians are exact, despite the column name ``median_fare_approx``.
    """
    return _compute_surge(Histogram.of(trips, _SURGE_PERIOD_KEYS, "fare_amount"))


def monthly_fare_counts(trips: DataFrame) -> DataFrame:
    """Count each fare's ``frequency`` by month, hour and day type; enough for surge analysis."""
    month = F.trunc("pickup_date", "month").alias("month_start")
    return trips.groupBy(month, *_SURGE_PERIOD_KEYS, "fare_amount").agg(
        F.count("*").alias("frequency")
    )


def surge_from_counts(fare_counts: DataFrame) -> DataFrame:
    """Compute ``surge_analysis`` from pre-aggregated ``monthly_fare_counts``."""
    return _compute_surge(
        Histogram(fare_counts, _SURGE_PERIOD_KEYS, "fare_amount", fare_counts.count())
    )


def _compute_surge(histogram: Histogram) -> DataFrame:
    hourly_stats = histogram.quantiles(
        {"median_fare_approx": 0.5},
        histogram.size().alias("trip_count"),
        round_half_up(histogram.mean(), 2).alias("avg_fare"),
    )
    return hourly_stats.withColumns(
        {
            "median_fare_approx": round_half_up(F.col("median_fare_approx"), 2),
            "surge_multiplier": surge_multiplier(
                F.col("avg_fare"), histogram.overall_median()
            ),
            "is_peak_hour": is_rush_hour_pickup(),
        }
    )


GOLD_BUILDERS = {
    "hourly_demand": hourly_demand,
    "driver_performance": driver_performance,
    "surge_analysis": surge_analysis,
}
