"""Streaming aggregations over bronze rows, upserted into tables.

No watermarks are set. Trips arrive weeks late and some clocks are years ahead, so any watermark
would drop valid rows. The state store holds one small row per aggregate row, so it grows with the
number of dates, boroughs and vendors rather than with trip volume.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import clock
from tripmill.operators.gold import hourly_demand
from tripmill.operators.quality import exceeds_rejection_limit, rejection_metrics
from tripmill.operators.silver import (
    enrich_trips,
    picked_up_since,
    raw_pickup_between,
    valid_trips,
)
from tripmill.schema import (
    BOOLEAN,
    DOUBLE,
    HOURLY_DEMAND_KEY,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tripmill.sources.layers import gold_table, monthly_table
from tripmill.sources.tables import Table
from tripmill.sources.workspace import materialize
from tripmill.streaming.runner import upsert_streaming_aggregate

BASELINE_DEMAND_WEEKS = 8
BASELINE_PERIOD = timedelta(weeks=BASELINE_DEMAND_WEEKS)
ALERT_THRESHOLD_MULTIPLIER = 2
MIN_ALERT_TRIPS = 3


def stream_hourly_demand(bronze: DataFrame, gold_folder: str, checkpoint: str) -> None:
    """Incrementally update the gold hourly demand table to match a full batch rebuild."""
    table = gold_table(bronze.sparkSession, gold_folder, "hourly_demand")
    upsert_streaming_aggregate(
        hourly_demand(valid_trips(bronze)), checkpoint, table, HOURLY_DEMAND_KEY
    )


def rejection_windows_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejection metrics per vendor and three-day ingestion window."""
    table_schema = build_schema(
        window_start=TIMESTAMP,
        vendor_id=TEXT,
        total_records=LONG,
        rejected_records=LONG,
        rejection_rate=DOUBLE,
        alert=BOOLEAN,
    )
    return monthly_table(spark, path, table_schema)


def stream_rejection_windows(bronze: DataFrame, path: str, checkpoint: str) -> None:
    """Maintain each vendor's rejection rate over three-day sliding windows starting each midnight.

    A window's ``alert`` flag is set while its rate exceeds the rejection limit.
    """
    window_start = F.window("ingested_at", "3 days", "1 day")["start"].alias(
        "window_start"
    )
    metrics_df = (
        enrich_trips(bronze)
        .groupBy(window_start, "vendor_id")
        .agg(*rejection_metrics())
    )
    flagged_df = metrics_df.withColumns(
        {
            "alert": exceeds_rejection_limit(),
            "month_start": clock.month_start("window_start"),
        }
    )
    table = rejection_windows_table(bronze.sparkSession, path)
    upsert_streaming_aggregate(
        flagged_df, checkpoint, table, ["window_start", "vendor_id"]
    )


def demand_alerts_table(spark: SparkSession, path: str) -> Table:
    """Return the table of high-demand alerts, keyed by borough and hour."""
    table_schema = build_schema(
        pickup_borough=TEXT,
        hour_start=TIMESTAMP,
        trip_count=LONG,
        expected_trips=DOUBLE,
    )
    return monthly_table(spark, path, table_schema)


def compute_baseline_demand(trips_df: DataFrame, end_date: date) -> DataFrame:
    """Average pickups per borough, day of week and hour in the eight weeks before ``end_date``."""
    return (
        trips_df.filter(
            picked_up_since(end_date - BASELINE_PERIOD)
            & (F.col("pickup_date") < end_date)
        )
        .groupBy(F.col("pickup_borough").alias("borough"), "pickup_dow", "pickup_hour")
        .agg((F.count("*") / BASELINE_DEMAND_WEEKS).alias("usual_trips"))
    )


def stream_demand_alerts(
    bronze: DataFrame,
    history_df: DataFrame,
    watch_from: date,
    path: str,
    checkpoint: str,
) -> None:
    """Alert when a borough's hourly demand exceeds twice its baseline, from ``watch_from`` on.

    ``history_df`` holds the valid trips used to compute the baseline. Counts only increase, so an
    alert may be updated but is never retracted.
    """
    baseline_df = materialize(compute_baseline_demand(history_df, watch_from))
    hour_start = clock.truncate_to_period("pickup_datetime", clock.HOUR).alias(
        "hour_start"
    )
    hourly_df = (
        valid_trips(bronze.filter(raw_pickup_between(watch_from)))
        .groupBy("pickup_borough", hour_start)
        .agg(F.count("*").alias("trip_count"))
    )

    def build_alerts(updates_df: DataFrame) -> DataFrame:
        join_condition = (
            F.col("pickup_borough").eqNullSafe(F.col("borough"))
            & (F.dayofweek(clock.utc_date("hour_start")) == F.col("pickup_dow"))
            & (clock.utc_hour("hour_start") == F.col("pickup_hour"))
        )
        trip_count = F.col("trip_count")
        expected_trips = F.zeroifnull("usual_trips")
        return (
            updates_df.join(baseline_df, join_condition, "left")
            .filter(
                (trip_count >= MIN_ALERT_TRIPS)
                & (trip_count > expected_trips * ALERT_THRESHOLD_MULTIPLIER)
            )
            .select(*updates_df.columns, expected_trips.alias("expected_trips"))
            .withColumn("month_start", clock.month_start("hour_start"))
        )

    table = demand_alerts_table(bronze.sparkSession, path)
    upsert_streaming_aggregate(
        hourly_df, checkpoint, table, ["pickup_borough", "hour_start"], build_alerts
    )
