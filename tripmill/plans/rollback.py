"""Roll back bad loads from every layer."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tripmill.concurrency import run_concurrently
from tripmill.functions.clock import is_in_dates, utc_date
from tripmill.operators.silver import valid_trips
from tripmill.plans.gold import renew_dates, renew_surge
from tripmill.plans.silver import with_replayed_repairs
from tripmill.schema import PICKUP_MONTH
from tripmill.sources.files import require_disjoint_paths
from tripmill.sources.layers import LakePaths, lake_tables
from tripmill.sources.workspace import materialize


def roll_back_loads(
    spark: SparkSession, lake: LakePaths, load_dates: Collection[date]
) -> None:
    """Delete the rows ingested on ``load_dates`` (UTC) and recompute the affected aggregates.

    Only silver months and gold dates containing trips from those loads are rewritten. Bronze and
    the quarantine are unpartitioned, so they are rewritten in full. Bronze is rewritten last, so a
    retry after a failure still finds the affected partitions and a rerun after success is a no-op.

    Streams that read bronze must be restarted from scratch, because they would treat the rewritten
    files as new rows.
    """
    require_disjoint_paths(
        spark,
        bronze=lake.bronze,
        silver=lake.silver,
        quarantine=lake.quarantine,
        gold=lake.gold,
    )
    tables = {
        name: table.recovered() for name, table in lake_tables(spark, lake).items()
    }
    bronze = tables["bronze"]
    silver = tables["silver"]
    quarantine = tables["rejected"]
    should_delete = is_in_dates(utc_date("ingested_at"), load_dates)
    rows_to_delete = bronze.read().filter(should_delete)
    if rows_to_delete.isEmpty():
        return

    trips = valid_trips(with_replayed_repairs(rows_to_delete, lake.silver))
    affected = materialize(trips.select(*PICKUP_MONTH, "pickup_date").distinct())
    months = silver.partitions_of(affected)
    dates = [row.pickup_date for row in affected.collect()]
    silver.rewrite_partitions(
        months, silver.read().filter(silver.in_partitions(months) & ~should_delete)
    )
    run_concurrently(
        spark,
        [
            partial(renew_dates, spark, lake.silver, lake.gold, dates),
            partial(renew_surge, spark, lake.silver, lake.gold, dates),
            partial(
                quarantine.write, quarantine.read_or_empty().filter(~should_delete)
            ),
        ],
    )
    bronze.write(bronze.read().filter(~should_delete))
