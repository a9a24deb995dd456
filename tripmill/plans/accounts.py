"""Row counts and reconciliation reports for the stored tables after a run."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import parse_datetime, utc_date
from tripmill.functions.exact import rounded_sum
from tripmill.operators.quality import reconcile_totals
from tripmill.sources.layers import (
    DATED_GOLD_TABLES,
    GOLD_TABLES,
    LakePaths,
    gold_table,
    lake_tables,
)

# The trip count column of each gold table. All other tables have one row per trip.
_TRIP_COUNT_COLUMNS = {
    "hourly_demand": "trip_count",
    "driver_performance": "total_trips",
    "surge_analysis": "trip_count",
}


def _trips_per_row(name: str) -> Column:
    return F.col(_TRIP_COUNT_COLUMNS[name]) if name in _TRIP_COUNT_COLUMNS else F.lit(1)


def gold_totals_by_date(spark: SparkSession, gold_folder: str) -> DataFrame:
    """Return the row count, trip count and revenue of each gold table per pickup date."""
    gold_dfs = (
        gold_table(spark, gold_folder, name)
        .read()
        .withColumns({"gold_table": F.lit(name), "trips": _trips_per_row(name)})
        for name in GOLD_TABLES
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), gold_dfs
    )
    return combined.groupBy("gold_table", "pickup_date").agg(
        F.count("*").alias("row_count"),
        F.sum("trips").alias("trip_count"),
        rounded_sum("total_revenue").alias("total_revenue"),
    )


def table_sizes(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """Return the row count and trip count of each of the six tables."""
    table_counts = (
        table.read_or_empty().agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(_trips_per_row(name))).alias("trip_count"),
        )
        for name, table in lake_tables(spark, lake).items()
    )
    return reduce(DataFrame.union, table_counts)


def trips_by_date(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """Reconcile trip counts per pickup date across silver and both date-partitioned gold tables."""
    tables = lake_tables(spark, lake)

    def read_trip_counts(name: str) -> DataFrame:
        return tables[name].read_or_empty().select("pickup_date", _trips_per_row(name))

    return reconcile_totals(
        "pickup_date",
        silver_rows=read_trip_counts("silver"),
        hourly_trips=read_trip_counts("hourly_demand"),
        vendor_trips=read_trip_counts("driver_performance"),
    )


def rows_by_date(
    spark: SparkSession, lake: LakePaths, **extra_sources: DataFrame
) -> DataFrame:
    """Return counts per pickup date for any bronze-schema ``extra_sources``, then every layer."""
    tables = lake_tables(spark, lake)

    def select_raw_counts(records: DataFrame) -> DataFrame:
        return records.select(
            utc_date(parse_datetime(F.col("pickup_datetime"))), F.lit(1)
        )

    def read_trip_counts(name: str) -> DataFrame:
        return tables[name].read().select("pickup_date", _trips_per_row(name))

    return reconcile_totals(
        "pickup_date",
        **{name: select_raw_counts(records) for name, records in extra_sources.items()},
        bronze_rows=select_raw_counts(tables["bronze"].read()),
        rejected_rows=read_trip_counts("rejected"),
        silver_rows=read_trip_counts("silver"),
        hourly_trips=read_trip_counts("hourly_demand"),
        vendor_trips=read_trip_counts("driver_performance"),
    )


def partition_sizes(
    spark: SparkSession, lake: LakePaths, table_format: str | None = None
) -> DataFrame:
    """Return row and trip counts per partition of all six tables, keyed by partition start date."""
    day = F.col("pickup_date")
    start_dates = {
        "silver": F.trunc(day, "month"),
        **dict.fromkeys(DATED_GOLD_TABLES, day),
    }
    table_dfs = (
        table.read().select(
            F.lit(name).alias("table_name"),
            start_dates.get(name, F.lit(None).cast("date")).alias("partition_start"),
            _trips_per_row(name).alias("trips"),
        )
        for name, table in lake_tables(spark, lake, table_format).items()
    )
    partitions = reduce(DataFrame.union, table_dfs).groupBy(
        "table_name", "partition_start"
    )
    return partitions.agg(
        F.count("*").alias("row_count"), F.sum("trips").alias("trip_count")
    )
