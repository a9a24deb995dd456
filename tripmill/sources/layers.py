"""Table definitions for the bronze, silver, quarantine and gold layers."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripmill import schema
from tripmill.sources.tables import Table

_GOLD_LAYOUTS = {
    "hourly_demand": (schema.HOURLY_DEMAND, ("pickup_date",)),
    "driver_performance": (schema.DRIVER_PERFORMANCE, ("pickup_date",)),
    "surge_analysis": (schema.SURGE_ANALYSIS, ()),
}
GOLD_TABLES = tuple(_GOLD_LAYOUTS)
DATED_GOLD_TABLES = tuple(
    name for name, (_, partition_by) in _GOLD_LAYOUTS.items() if partition_by
)


@dataclass(frozen=True)
class LakePaths:
    """Storage paths for each layer. ``state`` tracks the progress of loads and nightly runs."""

    bronze: str
    silver: str
    quarantine: str
    gold: str
    state: str

    @classmethod
    def under(cls, root: str) -> "LakePaths":
        """Build the default layout, with one subdirectory of ``root`` per layer."""
        return cls(**{layer.name: f"{root}/{layer.name}" for layer in fields(cls)})


def bronze_table(spark: SparkSession, path: str) -> Table:
    """Return the table of raw trip records, with their ingestion time and source file."""
    return Table(spark, path, schema.BRONZE)


def silver_table(spark: SparkSession, path: str) -> Table:
    """Return the table of valid, parsed and enriched trips, partitioned by pickup month."""
    return Table(spark, path, schema.SILVER, schema.PICKUP_MONTH)


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected trips, enriched like silver and retaining raw datetimes."""
    return Table(spark, path, schema.QUARANTINE)


def gold_table(spark: SparkSession, gold_folder: str, name: str) -> Table:
    """Return the gold table ``name``, which must be one of ``GOLD_TABLES``."""
    return Table(spark, f"{gold_folder}/{name}", *_GOLD_LAYOUTS[name], compact=True)


def monthly_table(
    spark: SparkSession, path: str, base_schema: StructType, compact: bool = True
) -> Table:
    """Return an auxiliary table with ``base_schema`` plus a ``month_start`` date partition."""
    table_schema = schema.build_schema(base_schema, month_start=schema.DATE)
    return Table(spark, path, table_schema, ("month_start",), compact)


def fare_counts_table(spark: SparkSession, gold_folder: str) -> Table:
    """Return the table of fare counts per month and surge period that feeds the surge table."""
    return monthly_table(spark, f"{gold_folder}/fare_counts", schema.FARE_COUNT)


def replays_table(spark: SparkSession, silver_path: str) -> Table:
    """Return the sidecar table of loads and dates with repaired trips replayed into silver."""
    return Table(spark, f"{silver_path.rstrip('/')}.replays", schema.REPLAY)


def lake_tables(
    spark: SparkSession, paths: LakePaths, table_format: str | None = None
) -> dict[str, Table]:
    """Return all six lake tables, keyed by name."""
    tables = {
        "bronze": bronze_table(spark, paths.bronze),
        "silver": silver_table(spark, paths.silver),
        "rejected": quarantine_table(spark, paths.quarantine),
        **{name: gold_table(spark, paths.gold, name) for name in GOLD_TABLES},
    }
    return {name: table.in_format(table_format) for name, table in tables.items()}


def register_views(spark: SparkSession, paths: LakePaths) -> None:
    """Register a temporary SQL view for each lake table that exists.

    The views are ``bronze_trips``, ``silver_trips``, ``rejected_trips`` and ``gold_<table>``.
    """
    for name, table in lake_tables(spark, paths).items():
        if table.exists():
            view_name = f"gold_{name}" if name in GOLD_TABLES else f"{name}_trips"
            table.read().createOrReplaceTempView(view_name)
