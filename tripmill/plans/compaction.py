"""Compact the small files that appends, streaming writes and outlier dates leave in silver."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.schema import PICKUP_MONTH
from tripmill.sources.layers import silver_table
from tripmill.sources.workspace import materialize

TARGET_ROWS = 1_000_000


def files_per_month(spark: SparkSession, silver_path: str) -> DataFrame:
    """Count the non-empty ``files`` and their ``rows`` in each month partition of silver."""
    trips = silver_table(spark, silver_path).read()
    rows_per_file = (
        trips.select(*PICKUP_MONTH, "_metadata.file_name")
        .groupBy(*PICKUP_MONTH, "file_name")
        .count()
    )
    return rows_per_file.groupBy(*PICKUP_MONTH).agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    )


def deal_to_writers(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Repartition each group's rows evenly across its ``writers``, with one task per writer.

    ``groups`` has the key columns and ``writers``, with one row per calendar date or month. Rows,
    including duplicates, are assigned round-robin, so the input order must be deterministic across
    retries, as in a file scan.
    """
    keys = groups.drop("writers").columns
    [num_tasks] = groups.agg(F.sum("writers")).first()
    # Assign consecutive task ids, since hash collisions would put several writers on one task.
    first_task = F.sum("writers").over(Window.orderBy(*keys)) - F.col("writers")
    offsets = groups.select(
        F.struct(*keys).alias("_group"), "writers", first_task.alias("_first")
    )

    row_index = F.monotonically_increasing_id() + F.spark_partition_id()
    task_id = (F.col("_first") + F.pmod(row_index, "writers")).cast("int")
    joined = rows.join(F.broadcast(offsets), F.struct(*keys) == F.col("_group"))
    assigned = joined.select(*rows.columns, task_id.alias("_task"))
    return assigned.repartitionById(num_tasks or 1, "_task").drop("_task")


def compact_silver(
    spark: SparkSession, silver_path: str, target_rows: int = TARGET_ROWS
) -> set[str]:
    """Compact month partitions with more than one file per ``target_rows`` rows, and return them.

    Compacted partitions stay within that file limit, with at most twice ``target_rows`` per file.
    Other partitions are untouched. Any interrupted compaction is completed first.
    """
    silver = silver_table(spark, silver_path).recovered()
    max_files = F.ceil(F.col("rows") / target_rows)
    # Each writer leaves at most one partial file, so using half of max_files respects the limit.
    num_writers = F.ceil(max_files / 2).alias("writers")
    months = files_per_month(spark, silver_path).filter(F.col("files") > max_files)
    fragmented = materialize(months.select(*PICKUP_MONTH, num_writers))

    partitions = silver.partitions_of(fragmented)
    repartition = partial(deal_to_writers, groups=fragmented)
    target = replace(silver, arrange=repartition, max_file_rows=2 * target_rows)
    target.rewrite_partitions(
        partitions, silver.read().filter(silver.in_partitions(partitions))
    )
    return partitions
