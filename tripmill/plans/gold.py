"""Build the gold tables from silver, in full or incrementally by date."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import run_concurrently
from tripmill.functions.clock import is_in_dates
from tripmill.operators.gold import (
    GOLD_BUILDERS,
    monthly_fare_counts,
    surge_from_counts,
)
from tripmill.operators.silver import picked_up_in_months_of
from tripmill.sources.files import require_disjoint_paths
from tripmill.sources.layers import (
    DATED_GOLD_TABLES,
    GOLD_TABLES,
    fare_counts_table,
    gold_table,
    silver_table,
)
from tripmill.sources.workspace import materialize


def build_gold(
    spark: SparkSession,
    silver_path: str,
    gold_folder: str,
    tables: Sequence[str] = GOLD_TABLES,
    table_format: str | None = None,
) -> None:
    """Fully overwrite the given gold tables, by default all three.

    Silver is not cached: with column pruning each table reads only a few columns, which is cheaper
    than caching the trips.
    """
    require_disjoint_paths(spark, silver=silver_path, gold=gold_folder)
    trips = silver_table(spark, silver_path).in_format(table_format).read()

    def build_table(name: str) -> None:
        table = gold_table(spark, gold_folder, name).in_format(table_format)
        if name in DATED_GOLD_TABLES:
            table.write(GOLD_BUILDERS[name](trips))
        else:
            counts = fare_counts_table(spark, gold_folder).in_format(table_format)
            counts.write(monthly_fare_counts(trips))
            table.write(surge_from_counts(counts.read()))

    run_concurrently(spark, [partial(build_table, name) for name in tables])


def renew_dates(
    spark: SparkSession, silver_path: str, gold_folder: str, dates: Collection[date]
) -> None:
    """Overwrite ``dates`` in both date-partitioned gold tables, clearing those with no trips."""
    require_disjoint_paths(spark, silver=silver_path, gold=gold_folder)
    trips = silver_table(spark, silver_path).read()
    filtered = trips.filter(
        picked_up_in_months_of(dates) & is_in_dates(F.col("pickup_date"), dates)
    )

    def refresh_table(name: str) -> None:
        aggregated = materialize(GOLD_BUILDERS[name](filtered))
        gold_table(spark, gold_folder, name).replace_partitions(
            aggregated, [f"pickup_date={day}" for day in dates]
        )

    if dates:
        run_concurrently(
            spark, [partial(refresh_table, name) for name in DATED_GOLD_TABLES]
        )


def renew_surge(
    spark: SparkSession, silver_path: str, gold_folder: str, dates: Collection[date]
) -> None:
    """Refresh the surge table after the trips on ``dates`` have changed.

    The table covers all history, but only the affected months are read from silver. Other months
    reuse their stored fare counts.
    """
    counts = fare_counts_table(spark, gold_folder).recovered()
    if not counts.exists():
        build_gold(spark, silver_path, gold_folder, ["surge_analysis"])
    elif dates:
        trips = (
            silver_table(spark, silver_path)
            .read()
            .filter(picked_up_in_months_of(dates))
        )
        partitions = {f"month_start={day.replace(day=1)}" for day in dates}
        counts.replace_partitions(materialize(monthly_fare_counts(trips)), partitions)
        gold_table(spark, gold_folder, "surge_analysis").write(
            surge_from_counts(counts.read())
        )
