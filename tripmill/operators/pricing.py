"""Fare analysis: surge pricing, outlier detection and per-vendor fare quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.categories import first_matching_label
from tripmill.functions.clock import HOUR, truncate_to_period
from tripmill.functions.exact import MILLION, to_millionths, round_half_up
from tripmill.functions.trips import is_rush_hour_pickup
from tripmill.operators.gold import surge_multiplier
from tripmill.operators.joins import join_group_figures
from tripmill.operators.quantiles import Histogram, select_quantiles

EPISODE_MULTIPLIER = 1.25
OUTLIER_SPREADS = 3

_RATE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def surge_by_weekday_and_borough(trips: DataFrame) -> DataFrame:
    """Compute surge by borough, day of week and time of day, and flag each borough's peak."""
    histogram = Histogram.of(
        trips, ["pickup_borough", "pickup_dow", "time_of_day"], "fare_amount"
    )
    fare_stats = histogram.counts.groupBy(*histogram.keys).agg(
        histogram.size().alias("trip_count"),
        round_half_up(histogram.mean(), 2).alias("avg_fare"),
    )
    avg_fare = F.col("avg_fare")
    return fare_stats.withColumns(
        {
            "surge_multiplier": surge_multiplier(avg_fare, histogram.overall_median()),
            "is_borough_peak": avg_fare
            == F.max(avg_fare).over(Window.partitionBy("pickup_borough")),
        }
    )


def surge_episodes(
    trips: DataFrame, threshold: float = EPISODE_MULTIPLIER
) -> DataFrame:
    """Find runs of consecutive surge hours in each borough.

    A surge hour has a mean fare of at least ``threshold`` times the borough's off-peak mean.
    An hour without trips ends a run, but runs can span midnight.
    """
    hourly_totals = trips.groupBy(
        "pickup_borough",
        truncate_to_period("pickup_datetime", HOUR).alias("hour_start"),
        is_rush_hour_pickup().alias("is_rush"),
    ).agg(
        F.count("*").alias("trips"), F.sum(to_millionths("fare_amount")).alias("fares")
    )

    borough_window = Window.partitionBy("pickup_borough")
    off_peak_fares, off_peak_trips = (
        F.sum(F.when(~F.col("is_rush"), F.col(name))).over(borough_window)
        for name in ("fares", "trips")
    )
    multiplier = surge_multiplier(
        round_half_up(F.col("fares") / F.col("trips") / MILLION, 2),
        round_half_up(off_peak_fares / off_peak_trips / MILLION, 2),
    )
    surge_hours = hourly_totals.withColumn("multiplier", multiplier).filter(
        F.col("multiplier") >= threshold
    )

    # Gaps and islands: the hour index minus the row number is constant within a run.
    run_id = F.unix_seconds("hour_start") / HOUR - F.row_number().over(
        borough_window.orderBy("hour_start")
    )
    return (
        surge_hours.withColumn("run", run_id)
        .groupBy("pickup_borough", "run")
        .agg(
            F.min("hour_start").alias("started_at"),
            F.count("*").cast("int").alias("hour_count"),
            F.sum("trips").alias("trip_count"),
            F.max("multiplier").alias("peak_multiplier"),
        )
        .drop("run")
    )


def fare_outliers(
    trips: DataFrame, iqr_multiplier: float = OUTLIER_SPREADS
) -> DataFrame:
    """Return trips with a fare more than ``iqr_multiplier`` IQRs below Q1 or above Q3.

    Quartiles are computed per time of day and trip distance, rounded down to whole miles.
    """
    group_keys = ["whole_miles", "time_of_day"]
    bucketed_trips = trips.withColumn("whole_miles", F.floor("trip_distance"))
    histogram = Histogram.of(bucketed_trips, group_keys, "fare_amount")
    quartiles = histogram.quantiles(
        {"q1_fare": 0.25, "q3_fare": 0.75}, histogram.size().alias("peers")
    )

    fare, q1, q3 = (
        to_millionths(name) for name in ("fare_amount", "q1_fare", "q3_fare")
    )
    margin = (q3 - q1) * iqr_multiplier
    is_high = fare > q3 + margin
    is_low = fare < q1 - margin
    return (
        join_group_figures(bucketed_trips, quartiles, group_keys, size="peers")
        .filter(is_high | is_low)
        .select(
            "trip_id",
            "vendor_id",
            "pickup_datetime",
            "fare_amount",
            "q1_fare",
            "q3_fare",
            first_matching_label({"high": is_high}, "low").alias("side"),
        )
    )


def fare_per_mile_quantiles(trips: DataFrame) -> DataFrame:
    """Compute the exact p5, p50 and p95 fare per mile by vendor and distance category."""
    group_keys = ["vendor_id", "distance_category"]
    quantiles = select_quantiles(trips, group_keys, "fare_per_mile", _RATE_QUANTILES)
    return quantiles.withColumnRenamed("size", "trip_count")
