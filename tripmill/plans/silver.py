"""Build the silver and quarantine tables from bronze."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill import schema
from tripmill.functions.trips import load_date
from tripmill.functions.validity import MAX_REJECTION_RATE
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.quality import exceeds_rejection_limit, rejection_metrics
from tripmill.operators.repairs import apply_valid_repairs
from tripmill.operators.silver import enrich_trips, rejected_trips, valid_trips
from tripmill.operators.versions import latest_versions
from tripmill.plans.guards import check_rejection_rate
from tripmill.sources.files import require_disjoint_paths
from tripmill.sources.layers import (
    bronze_table,
    quarantine_table,
    replays_table,
    silver_table,
)
from tripmill.sources.tables import Table
from tripmill.sources.workspace import materialize


class RowCounts(NamedTuple):
    """Total and rejected bronze row counts for a build."""

    total: int
    rejected: int


def with_replayed_repairs(bronze: DataFrame, silver_path: str) -> DataFrame:
    """Return the bronze rows with repairs applied to loads that were replayed into silver.

    Every rebuild starts from this result, which preserves replays without modifying bronze.
    """
    replays = replays_table(bronze.sparkSession, silver_path)
    if not replays.exists():
        return bronze
    loads = broadcast_if_small(replays.read().select("ingested_at").distinct())
    replayed, not_replayed = (
        bronze.join(loads, "ingested_at", how) for how in ("semi", "anti")
    )
    return apply_valid_repairs(replayed).unionByName(not_replayed)


def build_quarantine(
    spark: SparkSession,
    bronze_path: str,
    quarantine_path: str,
    mode: str = "overwrite",
    silver_path: str | None = None,
) -> RowCounts:
    """Quarantine invalid bronze rows, excluding those already replayed into ``silver_path``.

    Overwrite mode clears previously quarantined rows even if this run rejects none.
    """
    require_disjoint_paths(spark, bronze=bronze_path, quarantine=quarantine_path)
    bronze = bronze_table(spark, bronze_path).read()
    rows_to_validate = (
        with_replayed_repairs(bronze, silver_path) if silver_path else bronze
    )
    quarantine = quarantine_table(spark, quarantine_path).recovered()
    # These counts come from the Parquet footers, so none requires a data scan.
    existing_count = quarantine.read_or_empty().count() if mode == "append" else 0
    quarantine.write(rejected_trips(rows_to_validate), mode)
    return RowCounts(
        total=bronze.count(), rejected=quarantine.read().count() - existing_count
    )


def write_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, mode: str = "overwrite"
) -> None:
    """Write valid bronze rows to silver, skipping the quarantine and the rejection rate check."""
    require_disjoint_paths(spark, bronze=bronze_path, silver=silver_path)
    bronze = with_replayed_repairs(bronze_table(spark, bronze_path).read(), silver_path)
    silver_table(spark, silver_path).write(valid_trips(bronze), mode)


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str,
    mode: str = "overwrite",
    max_rejection_rate: float = MAX_REJECTION_RATE,
) -> RowCounts:
    """Split bronze into silver and the quarantine, in two scans and without a shuffle.

    The quarantine is written first so it is available for debugging if the rejection rate check
    raises ``RejectionRateError``. In that case silver is left unchanged.
    """
    require_disjoint_paths(
        spark, bronze=bronze_path, silver=silver_path, quarantine=quarantine_path
    )
    counts = build_quarantine(spark, bronze_path, quarantine_path, mode, silver_path)
    check_rejection_rate(counts.total, counts.rejected, max_rejection_rate)
    write_silver(spark, bronze_path, silver_path, mode)
    return counts


def append_passing_loads(
    spark: SparkSession, bronze_path: str, silver_path: str, quarantine_path: str
) -> DataFrame:
    """Append loads that pass the rejection rate check to silver and skip the rest.

    Each load date is checked independently, but all share the same three scans. Invalid rows from
    every load are quarantined. Returns per-load rejection metrics with a ``published`` flag.
    """
    require_disjoint_paths(
        spark, bronze=bronze_path, silver=silver_path, quarantine=quarantine_path
    )
    bronze = bronze_table(spark, bronze_path).read()
    load_metrics = enrich_trips(bronze).groupBy(load_date()).agg(*rejection_metrics())
    loads = materialize(
        load_metrics.withColumn("published", ~exceeds_rejection_limit())
    )

    quarantine_table(spark, quarantine_path).write(rejected_trips(bronze), "append")
    # Safe to broadcast: at most one row per calendar day.
    passing_dates = F.broadcast(loads.filter("published").select("load_date"))
    rows_to_publish = bronze.select("*", load_date()).join(
        passing_dates, "load_date", "left_semi"
    )
    silver_table(spark, silver_path).write(valid_trips(rows_to_publish), "append")
    return loads


def latest_trips_table(spark: SparkSession, path: str) -> Table:
    """Return the silver table deduplicated by trip ID, with version counts in ``row_count``."""
    table_schema = schema.build_schema(schema.SILVER, row_count=schema.LONG)
    return Table(spark, path, table_schema, schema.PICKUP_MONTH)


def build_latest_trips(spark: SparkSession, bronze_path: str, output_path: str) -> None:
    """Write the latest valid version of each trip, deduplicating resends and corrections."""
    require_disjoint_paths(spark, bronze=bronze_path, silver=output_path)
    trips = valid_trips(bronze_table(spark, bronze_path).read())
    latest_trips_table(spark, output_path).write(latest_versions(trips))
