"""Daily revenue per vendor from a stream in which corrections replace earlier versions of a trip.

Two streaming queries run in sequence. The first deduplicates each micro-batch to the latest
version per trip ID, so even a placeholder ID yields only one candidate per batch. The second keeps
those candidates in keyed state. When a batch changes a trip's latest version, the new version is
added with sign +1 and the superseded one is retracted with sign -1. Only these deltas are applied
to the stored running totals, so no batch rescans earlier trips.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import month_start, utc_date
from tripmill.functions.exact import MILLION, exact_sum, to_millionths, rounded_sum
from tripmill.operators.silver import valid_trips
from tripmill.operators.versions import VERSION_ORDER
from tripmill.schema import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from tripmill.sources.layers import monthly_table
from tripmill.sources.tables import Table
from tripmill.sources.workspace import materialize
from tripmill.streaming.runner import run_available_now

_VERSION_COLUMNS = (*VERSION_ORDER, "vendor_id")
_TRIP_VERSION_SCHEMA = build_schema(
    trip_id=TEXT,
    ingested_at=TIMESTAMP,
    pickup_datetime=TIMESTAMP,
    total_amount=DOUBLE,
    vendor_id=TEXT,
)

# NaN and outlier amounts cannot be retracted from a sum, so their trips are counted per amount.
_OUTLIER_AMOUNT_THRESHOLD = 1e6
_AGGREGATION_KEYS = ("month_start", "pickup_date", "vendor_id", "absurd_amount")
_RUNNING_TOTAL_SCHEMA = build_schema(
    pickup_date=DATE,
    vendor_id=TEXT,
    absurd_amount=DOUBLE,
    trips=LONG,
    revenue=DOUBLE,
    booked_by=TEXT,
)


def vendor_revenue_table(spark: SparkSession, path: str) -> Table:
    """Return the table of trips and revenue per pickup date and vendor, using latest versions."""
    table_schema = build_schema(
        pickup_date=DATE, vendor_id=TEXT, total_trips=LONG, total_revenue=DOUBLE
    )
    return monthly_table(spark, path, table_schema)


def stream_vendor_revenue(bronze: DataFrame, path: str, checkpoint: str) -> None:
    """Update the table at ``path``, storing candidates and running totals under ``checkpoint``."""
    spark = bronze.sparkSession
    revenue_table = vendor_revenue_table(spark, path)
    candidates_table = Table(spark, f"{checkpoint}/offers", _TRIP_VERSION_SCHEMA)
    totals_table = monthly_table(spark, f"{checkpoint}/balances", _RUNNING_TOTAL_SCHEMA)

    def append_candidates(batch_df: DataFrame, write_id: str) -> None:
        trips_df = valid_trips(batch_df.filter(F.col("trip_id").isNotNull()))
        latest_df = trips_df.groupBy("trip_id").agg(
            F.max(F.struct(*_VERSION_COLUMNS)).alias("version")
        )
        candidates_table.append_once(latest_df.select("trip_id", "version.*"), write_id)

    def update_totals(updates_df: DataFrame, write_id: str) -> None:
        deltas_df = materialize(_compute_deltas(updates_df))
        partitions = totals_table.partitions_of(deltas_df)
        partition_filter = totals_table.in_partitions(partitions)
        totals_df = totals_table.recovered().read_or_empty().filter(partition_filter)
        totals_table.upsert(
            materialize(_apply_deltas(deltas_df, totals_df, write_id)),
            _AGGREGATION_KEYS,
        )
        revenue_table.replace_partitions(
            _aggregate_daily_totals(totals_table.read().filter(partition_filter)),
            partitions,
        )

    run_available_now(bronze, f"{checkpoint}/offering", append_candidates)
    if candidates_table.exists():
        run_available_now(
            _track_latest_versions(candidates_table.read_stream()),
            f"{checkpoint}/booking",
            update_totals,
            mode="update",
        )


def _track_latest_versions(candidates_df: DataFrame) -> DataFrame:
    """Stream each updated trip's latest version (``winner``) and pre-batch version (``before``)."""
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    batch_ts = F.current_timestamp()
    candidate = F.struct(F.struct(*_VERSION_COLUMNS).alias("version"), "batch")
    previous_candidates = F.filter("offers", lambda x: x["batch"] != F.col("batch"))
    return (
        candidates_df.withColumn("batch", batch_ts)
        .groupBy("trip_id")
        .agg(F.collect_list(candidate).alias("offers"))
        .withColumn("batch", batch_ts)
        .select(
            F.array_max("offers.version").alias("winner"),
            F.array_max(previous_candidates["version"]).alias("before"),
        )
    )


def _compute_deltas(updates_df: DataFrame) -> DataFrame:
    """Compute a micro-batch's signed ``trips`` and ``revenue`` deltas per aggregation key."""

    def build_change(version_column: str, sign: int) -> Column:
        return F.struct(
            F.col(version_column).alias("version"), F.lit(sign).alias("sign")
        )

    changes_df = (
        updates_df.filter(~F.col("winner").eqNullSafe(F.col("before")))
        .select(
            F.inline(F.array(build_change("winner", 1), build_change("before", -1)))
        )
        .filter(F.col("version").isNotNull())
        .select("version.*", "sign")
    )
    amount = F.zeroifnull("total_amount")
    is_in_range = F.abs(amount) < _OUTLIER_AMOUNT_THRESHOLD
    return changes_df.groupBy(
        month_start("pickup_datetime"),
        utc_date("pickup_datetime").alias("pickup_date"),
        "vendor_id",
        F.when(~is_in_range, amount).alias("absurd_amount"),
    ).agg(
        F.sum("sign").alias("trips"),
        exact_sum(F.when(is_in_range, amount * F.col("sign")).otherwise(0.0)).alias(
            "revenue"
        ),
    )


def _apply_deltas(
    deltas_df: DataFrame, totals_df: DataFrame, write_id: str
) -> DataFrame:
    """Return new running totals for changed keys, skipping any already updated by ``write_id``."""
    join_condition = reduce(
        operator.and_,
        (deltas_df[key].eqNullSafe(totals_df[key]) for key in _AGGREGATION_KEYS),
    )
    revenue_millionths = to_millionths(deltas_df["revenue"]) + to_millionths(
        F.zeroifnull(totals_df["revenue"])
    )
    return (
        deltas_df.join(totals_df, join_condition, "left")
        .filter(~totals_df["booked_by"].eqNullSafe(write_id))
        .select(
            *(deltas_df[key] for key in _AGGREGATION_KEYS),
            (deltas_df["trips"] + F.zeroifnull(totals_df["trips"])).alias("trips"),
            (revenue_millionths / MILLION).alias("revenue"),
            F.lit(write_id).alias("booked_by"),
        )
    )


def _aggregate_daily_totals(totals_df: DataFrame) -> DataFrame:
    revenue = F.coalesce(F.col("absurd_amount") * F.col("trips"), "revenue")
    return (
        totals_df.filter(F.col("trips") > 0)
        .groupBy("month_start", "pickup_date", "vendor_id")
        .agg(
            F.sum("trips").alias("total_trips"),
            rounded_sum(revenue).alias("total_revenue"),
        )
    )
