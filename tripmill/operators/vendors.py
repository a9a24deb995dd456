"""Vendor revenue, fleet size and punctuality metrics, computed from valid trips.

Trips are aggregated before any window function, so a dominant vendor does not cause data skew. With
many vendors, each day or week is split into range buckets for ranking.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.clock import DAY, MINUTE, utc_date
from tripmill.functions.exact import exact_sum, rounded_sum
from tripmill.functions.trips import duration_seconds
from tripmill.functions.validity import has_plausible_duration
from tripmill.operators.flows import count_pickups_and_dropoffs
from tripmill.operators.ranking import magnitude_bucket, with_running_count
from tripmill.operators.reports import duration_histogram
from tripmill.sources.workspace import materialize

SERVICE_LEVEL = 0.95
EVALUATION_PERIOD = timedelta(days=7)


def top_vendor_revenue_share(trips: DataFrame) -> DataFrame:
    """Compute the daily revenue share of the top 10% of vendors by trip count.

    Trips with a null vendor id count towards the day's revenue, but are not treated as a vendor.
    """
    daily_totals = materialize(
        trips.groupBy("pickup_date", "vendor_id").agg(
            F.count("*").alias("trips"),
            exact_sum(F.zeroifnull("total_amount")).alias("revenue"),
        )
    )
    has_vendor = F.col("vendor_id").isNotNull()
    # Many small vendors tie on trip count, so split the buckets further by vendor id prefix.
    rank_bucket = F.struct(-F.col("trips"), F.substring("vendor_id", 1, 2))
    ranked = with_running_count(
        daily_totals,
        ["pickup_date"],
        rank_bucket,
        "vendor_id",
        max_rows=daily_totals.count(),
        weight=has_vendor.cast("int"),
    )
    is_top = has_vendor & (F.col("running_count") <= F.ceil(F.col("group_size") / 10))

    top_revenue = exact_sum(F.when(is_top, F.col("revenue")).otherwise(0))
    return ranked.groupBy("pickup_date").agg(
        F.count("vendor_id").alias("vendor_count"),
        F.count_if(is_top).alias("top_vendor_count"),
        top_revenue.alias("top_revenue"),
        exact_sum("revenue").alias("total_revenue"),
        F.try_divide(top_revenue, exact_sum("revenue")).alias("revenue_share"),
    )


def weekly_ranking(trips: DataFrame) -> DataFrame:
    """Rank vendors by revenue per week (from Monday), with the previous week's revenue and rank."""
    weekday = F.weekday("pickup_date")
    # Count active days with a weekday bitmask to avoid the extra shuffle of a distinct aggregate.
    active_days = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), weekday)))
    totals = materialize(
        trips.filter(F.col("vendor_id").isNotNull())
        .groupBy(F.date_sub("pickup_date", weekday).alias("week_start"), "vendor_id")
        .agg(
            F.count("*").alias("trip_count"),
            active_days.alias("active_days"),
            rounded_sum(F.zeroifnull("total_amount")).alias("revenue"),
        )
    )
    running_counts = with_running_count(
        totals,
        ["week_start"],
        magnitude_bucket("revenue"),
        "revenue",
        max_rows=totals.count(),
    )
    num_higher = F.col("group_size") - F.col("running_count")
    ranked = running_counts.select(
        *totals.columns, (num_higher + 1).cast("int").alias("revenue_rank")
    )
    previous_week = (
        Window.partitionBy("vendor_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return ranked.withColumns(
        {
            "previous_revenue": F.max("revenue").over(previous_week),
            "previous_rank": F.max("revenue_rank").over(previous_week),
        }
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each vendor's daily peak of concurrent trips at a pickup, and when it first occurred.

    Pickups and dropoffs are netted per second and summed cumulatively within each day, so no window
    partition exceeds 86,400 rows. Trips carried over from earlier days are a constant offset for
    the whole day, so they can be added after the day's peak has been found.
    """
    counts_per_second = count_pickups_and_dropoffs(
        trips,
        lambda event: [F.col("vendor_id"), F.col(f"{event}_datetime").alias("moment")],
    )
    net_change = F.col("pickups") - F.col("dropoffs")
    intraday_window = (
        Window.partitionBy("pickup_date", "vendor_id")
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = counts_per_second.withColumn(
        "pickup_date", utc_date("moment")
    ).withColumn("rise", F.sum(net_change).over(intraday_window))
    # Pack count and time into one decodable key, whose maximum is the earliest highest count.
    sort_key = F.col("rise") * DAY - F.pmod(F.unix_seconds("moment"), DAY)
    daily_stats = running_totals.groupBy("pickup_date", "vendor_id").agg(
        F.sum("pickups").alias("trip_count"),
        F.sum(net_change).alias("day_change"),
        F.max(F.when(F.col("pickups") > 0, sort_key)).alias("best"),
    )

    history_window = Window.partitionBy("vendor_id").orderBy("pickup_date")
    carried_over = F.sum("day_change").over(history_window) - F.col("day_change")
    day_start = F.unix_date("pickup_date").cast("long") * DAY
    return daily_stats.select(
        "vendor_id",
        "pickup_date",
        "trip_count",
        (carried_over + F.ceil(F.col("best") / DAY)).alias("peak_trips"),
        F.timestamp_seconds(day_start + F.pmod(-F.col("best"), DAY)).alias("peak_at"),
    ).filter(F.col("trip_count") > 0)


def duration_breaches(
    history: DataFrame, recent: DataFrame, service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Measure how often and by how much each vendor's ``recent`` trips exceed their duration limit.

    The limit is the ``service_level`` quantile of the ``history`` trips with the same distance
    category and time of day. Trips with implausible durations or no matching history are excluded.
    """
    histogram = duration_histogram(history)
    # Small enough to broadcast: at most 4 distance categories x 4 times of day.
    limits = F.broadcast(histogram.quantiles({"limit": service_level}))
    excess_seconds = F.greatest(duration_seconds() - F.col("limit"), F.lit(0.0))
    breach_count = F.count_if(excess_seconds > 0)
    return (
        recent.filter(has_plausible_duration())
        .join(limits, list(histogram.keys))
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("trip_count"),
            breach_count.alias("breach_count"),
            (breach_count / F.count("*")).alias("breach_rate"),
            (F.sum(excess_seconds) / MINUTE).alias("excess_minutes"),
        )
    )
