"""Comparative business metrics computed from valid trips.

Each metric aggregates the trips once. The window functions that then compare groups process only
a few rows: one per class, band or borough.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions import categories, clock
from tripmill.functions.exact import exact_mean, exact_sum
from tripmill.functions.trips import duration_seconds

LATE_NIGHT_HOURS = (22, 23, 0, 1)
RAIN_SLOT_SECONDS = 15 * clock.MINUTE


def _ratio_to_benchmark(value_col: str, is_benchmark: Column) -> Column:
    """Divide a column by its value in the benchmark row; null if that value is missing or 0."""
    benchmark = F.max(F.when(is_benchmark, F.col(value_col))).over(Window.partitionBy())
    return F.try_divide(F.col(value_col), benchmark)


def rush_hour_share(trips: DataFrame) -> DataFrame:
    """Compute the share of each day's trips that start in the morning or evening rush hours."""
    rush_counts = {
        name: F.count_if(F.col("time_of_day") == name)
        for name in categories.RUSH_PERIODS
    }
    return trips.groupBy("pickup_date").agg(
        F.count("*").alias("trip_count"),
        *(count.alias(f"{name}_trips") for name, count in rush_counts.items()),
        (sum(rush_counts.values()) / F.count("*")).alias("rush_share"),
    )


def borough_trips_per_hour(hourly: DataFrame) -> DataFrame:
    """Compute each borough's mean trips per service hour and its ratio to the next busiest.

    A service hour is a clock hour with a pickup in any borough. Expects hourly demand rows.
    """
    hour_window = Window.partitionBy("pickup_date", "pickup_hour").orderBy(
        "pickup_borough"
    )
    # Flag exactly one borough per clock hour, so the flags sum to the number of distinct hours.
    borough_totals = (
        hourly.withColumn("is_credited", F.row_number().over(hour_window) == 1)
        .groupBy("pickup_borough")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.count_if("is_credited").alias("hours"),
        )
    )
    trip_count = F.col("trip_count")
    rank_window = Window.orderBy(trip_count.desc(), F.asc_nulls_last("pickup_borough"))
    return borough_totals.select(
        "pickup_borough",
        "trip_count",
        (trip_count / F.sum("hours").over(Window.partitionBy())).alias(
            "trips_per_hour"
        ),
        F.row_number().over(rank_window).alias("position"),
        (trip_count / F.lead(trip_count).over(rank_window)).alias("ratio_to_next"),
    )


def weekend_night_fare_per_mile(trips: DataFrame) -> DataFrame:
    """Compare the mean fare per mile of each day type and hour band with all other trips."""
    is_late_night = F.col("pickup_hour").isin(*LATE_NIGHT_HOURS)
    hour_band = categories.first_matching_label(
        {"late_night": is_late_night}, F.col("time_of_day")
    )
    band_totals = trips.groupBy("day_type", hour_band.alias("hour_band")).agg(
        F.count("*").alias("trip_count"), F.sum("fare_per_mile").alias("rate_total")
    )

    def sum_other_bands(col_name: str) -> Column:
        # Subtracting this band from the grand total would lose precision if its value is huge.
        band_window = Window.orderBy("day_type", "hour_band")
        preceding_sum = F.sum(col_name).over(
            band_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        following_sum = F.sum(col_name).over(
            band_window.rowsBetween(1, Window.unboundedFollowing)
        )
        return F.zeroifnull(preceding_sum) + F.zeroifnull(following_sum)

    band_mean = F.col("rate_total") / F.col("trip_count")
    other_bands_mean = F.try_divide(
        sum_other_bands("rate_total"), sum_other_bands("trip_count")
    )
    return band_totals.select(
        "day_type",
        "hour_band",
        "trip_count",
        band_mean.alias("avg_fare_per_mile"),
        F.try_divide(band_mean, other_bands_mean).alias("ratio_to_rest"),
    )


def airport_fare_ratio(trips: DataFrame) -> DataFrame:
    """Compare the mean fare of airport and other rate classes with that of the standard rate."""
    rate_class = categories.classify_code(F.col("rate_code"), categories.RATE_CLASSES)
    return (
        trips.groupBy(rate_class.alias("rate_class"))
        .agg(
            F.count("*").alias("trip_count"),
            exact_mean("fare_amount").alias("avg_fare"),
        )
        .withColumn(
            "ratio_to_standard",
            _ratio_to_benchmark("avg_fare", F.col("rate_class") == "standard"),
        )
    )


def tip_rate_by_payment(trips: DataFrame) -> DataFrame:
    """Compute the tip-to-fare ratio per payment class, over trips with a non-null tip."""
    payment_class = categories.classify_code(
        F.col("payment_type"), categories.PAYMENT_CLASSES
    )
    fare_with_known_tip = F.when(F.col("tip_amount").isNotNull(), F.col("fare_amount"))
    return trips.groupBy(payment_class.alias("payment_class")).agg(
        F.count("*").alias("trip_count"),
        F.count("tip_amount").alias("known_tip_trips"),
        F.try_divide(exact_sum("tip_amount"), exact_sum(fare_with_known_tip)).alias(
            "tip_rate"
        ),
    )


def revenue_per_minute_by_distance(trips: DataFrame) -> DataFrame:
    """Compare revenue per trip minute in each distance category with that of short trips."""
    total_minutes = F.sum(duration_seconds()) / clock.MINUTE
    is_short = F.col("distance_category") == "short"
    return (
        trips.filter(F.col("total_amount").isNotNull())
        .groupBy("distance_category")
        .agg(
            F.count("*").alias("trip_count"),
            (exact_sum("total_amount") / total_minutes).alias("revenue_per_minute"),
        )
        .withColumn(
            "ratio_to_short", _ratio_to_benchmark("revenue_per_minute", is_short)
        )
    )


def rain_demand_lift(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare mean pickups in the 15-minute slots that follow wet and dry rain gauge readings.

    ``readings`` has ``borough``, ``observed_at`` and ``rain_mm``. A borough's slot is wet if any
    reading shows rain; negative and missing amounts come from faulty gauges and are ignored.
    Both sides are aggregated to one row per borough and slot before the join.
    """
    rain_mm = F.col("rain_mm")
    weather_slots = (
        readings.filter(
            F.col("borough").isNotNull() & (rain_mm >= 0) & ~F.isnan(rain_mm)
        )
        .groupBy(
            "borough",
            clock.truncate_to_period("observed_at", RAIN_SLOT_SECONDS).alias("slot"),
        )
        .agg(F.bool_or(rain_mm > 0).alias("is_wet"))
    )
    one_slot_earlier = F.timestamp_seconds(
        F.unix_seconds("pickup_datetime") - RAIN_SLOT_SECONDS
    )
    pickup_counts = trips.groupBy(
        F.col("pickup_borough").alias("borough"),
        clock.truncate_to_period(one_slot_earlier, RAIN_SLOT_SECONDS).alias("slot"),
    ).agg(F.count("*").alias("pickups"))

    is_wet = F.col("is_wet")
    demand = F.coalesce("pickups", F.lit(0))
    wet_mean = F.avg(F.when(is_wet, demand))
    dry_mean = F.avg(F.when(~is_wet, demand))
    return (
        weather_slots.join(pickup_counts, ["borough", "slot"], "left")
        .groupBy(
            "borough",
            categories.time_of_day(clock.utc_hour("slot")).alias("time_of_day"),
        )
        .agg(
            F.count_if(is_wet).alias("wet_slots"),
            F.count_if(~is_wet).alias("dry_slots"),
            wet_mean.alias("wet_avg_trips"),
            dry_mean.alias("dry_avg_trips"),
            F.try_divide(wet_mean, dry_mean).alias("wet_to_dry_ratio"),
        )
    )
