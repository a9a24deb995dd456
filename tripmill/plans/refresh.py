"""Incremental refresh jobs whose cost scales with the new rows rather than the full history.

A row is new if it was ingested at or after ``since``. All of these jobs are idempotent.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import month_start
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.quality import exceeds_rejection_limit, rejection_metrics
from tripmill.operators.silver import (
    enrich_trips,
    exclude_already_quarantined,
    raw_pickup_between,
    rejected_trips,
    valid_trips,
)
from tripmill.plans.gold import renew_dates
from tripmill.plans.silver import with_replayed_repairs
from tripmill.sources import layers
from tripmill.sources.files import require_disjoint_paths
from tripmill.sources.workspace import materialize

# Allowed clock skew: how far the file store may lag behind the job that sets ``ingested_at``.
_CLOCK_MARGIN = timedelta(days=1)


def _filter_ingested_since(df: DataFrame, since: datetime) -> DataFrame:
    return df.filter(F.col("ingested_at") >= since)


def _collect_distinct_dates(dates: DataFrame) -> list[date]:
    """Collect a one-column DataFrame's distinct dates, sorted. One row per day is safe to collect."""
    return sorted(day for (day,) in dates.distinct().collect())


def read_new_bronze_rows(
    spark: SparkSession, bronze_path: str, since: datetime
) -> DataFrame:
    """Read the new rows, skipping older files: rows are always written after ``ingested_at``."""
    cutoff = min(since.astimezone(UTC), datetime.now(UTC)) - _CLOCK_MARGIN
    return _filter_ingested_since(
        layers.bronze_table(spark, bronze_path).read_files_since(F.lit(cutoff)), since
    )


def changed_dates(
    new_trips: DataFrame, silver_path: str, since: datetime
) -> list[date]:
    """Return the pickup dates of ``new_trips`` and of trips replayed at or after ``since``."""
    replays = layers.replays_table(new_trips.sparkSession, silver_path).read_or_empty()
    replayed = replays.filter(F.col("replayed_at") >= since)
    return _collect_distinct_dates(
        new_trips.select("pickup_date").union(replayed.select("pickup_date"))
    )


def append_new_rows(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str,
    since: datetime,
) -> DataFrame:
    """Append new invalid rows to the quarantine, and valid rows from accepted loads to silver.

    The rejection rate is checked per load, so a bad load does not block the others. Returns the
    ``ingested_at`` and metrics of the rejected loads, whose valid rows remain only in bronze.
    """
    require_disjoint_paths(
        spark, bronze=bronze_path, silver=silver_path, quarantine=quarantine_path
    )
    incoming = with_replayed_repairs(
        read_new_bronze_rows(spark, bronze_path, since), silver_path
    )

    quarantine = layers.quarantine_table(spark, quarantine_path).recovered()
    quarantined = _filter_ingested_since(quarantine.read_or_empty(), since)
    quarantine.write(
        exclude_already_quarantined(rejected_trips(incoming), quarantined), "append"
    )

    load_metrics = (
        enrich_trips(incoming).groupBy("ingested_at").agg(*rejection_metrics())
    )
    rejected_loads = materialize(load_metrics.filter(exceeds_rejection_limit()))
    trips = valid_trips(
        incoming.join(broadcast_if_small(rejected_loads), "ingested_at", "left_anti")
    )

    silver = layers.silver_table(spark, silver_path).recovered()
    trips = trips.select(*silver.schema.names)
    existing = silver.read_or_empty().filter(
        silver.in_partitions(silver.partitions_of(trips))
    )
    already_written = _filter_ingested_since(existing, since)
    # Deduplicate against silver only if an earlier attempt already appended rows.
    silver.write(
        trips if already_written.isEmpty() else trips.exceptAll(already_written),
        "append",
    )
    return rejected_loads


def refresh_silver_months(
    spark: SparkSession, bronze_path: str, silver_path: str, since: datetime
) -> list[date]:
    """Rebuild silver months that have new valid trips from bronze, and return their start dates."""
    require_disjoint_paths(spark, bronze=bronze_path, silver=silver_path)
    bronze = with_replayed_repairs(
        layers.bronze_table(spark, bronze_path).read(), silver_path
    )
    new_trips = valid_trips(_filter_ingested_since(bronze, since))
    months = _collect_distinct_dates(new_trips.select(month_start("pickup_datetime")))
    if months:
        # A valid pickup timestamp starts with yyyy-MM, so filter out other months before parsing.
        matches_month = F.substring("pickup_datetime", 1, 7).isin(
            [m.isoformat()[:7] for m in months]
        )
        affected_rows = bronze.filter(raw_pickup_between(months[0]) & matches_month)
        layers.silver_table(spark, silver_path).replace_partitions(
            valid_trips(affected_rows)
        )
    return months


def refresh_gold_dates(
    spark: SparkSession, silver_path: str, gold_folder: str, since: datetime
) -> list[date]:
    """Rewrite the dates with new or replayed trips in both date-partitioned gold tables.

    Returns the rewritten dates. The surge table is refreshed separately by ``renew_surge``.
    """
    trips = layers.silver_table(spark, silver_path).read()
    dates = changed_dates(_filter_ingested_since(trips, since), silver_path, since)
    renew_dates(spark, silver_path, gold_folder, dates)
    return dates
