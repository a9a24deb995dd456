"""Ranking within groups that may be too large for one task.

A plain window sorts each group in a single task, which is fastest for small tables. For large
tables, groups are range-partitioned by the sort key. Each range is sorted independently, and its
counts are offset by the number of rows in the preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One task sorts this many rows in about a second.
ONE_TASK_ROWS = 1_000_000


def magnitude_bucket(value_col: str, parts: int = 200) -> Column:
    """Map numbers to order-preserving log-scale buckets of relative width about ``1 / parts``."""
    return F.rint(F.signum(value_col) * F.log1p(F.abs(value_col)) * parts)


def with_running_count(
    rows: DataFrame,
    keys: Sequence[str],
    range_bucket: Column,
    order: str,
    *,
    max_rows: int,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``group_size`` and ``running_count``, the group's cumulative row count including ties.

    Groups are sorted by ``range_bucket``, then by ``order``. Each row contributes ``weight``
    (default 1). ``max_rows`` is an upper bound on the input row count; large inputs are read twice.
    """
    bucketed = rows.withColumns(
        {"_range": range_bucket, "_rows": F.lit(1) if weight is None else weight}
    )
    count_fn = (
        _running_count_by_group
        if max_rows <= ONE_TASK_ROWS
        else _running_count_by_range
    )
    return count_fn(bucketed, keys, order).select(
        *rows.columns, "running_count", "group_size"
    )


def _running_count_by_group(
    bucketed: DataFrame, keys: Sequence[str], *order: str
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    row_count = F.sum("_rows")
    running_window = group_window.orderBy("_range", *order)
    return bucketed.withColumns(
        {
            "running_count": row_count.over(running_window),
            "group_size": row_count.over(group_window),
        }
    )


def _running_count_by_range(
    bucketed: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    range_sizes = bucketed.groupBy(*keys, "_range").agg(F.sum("_rows").alias("_rows"))
    offsets = _running_count_by_group(range_sizes, keys).select(
        *keys,
        "_range",
        (F.col("running_count") - F.col("_rows")).alias("_rows"),
        F.col("group_size").alias("_group_size"),
    )
    # Each range's offset row sorts first and seeds the running count. This avoids a join and
    # preserves null keys.
    running_window = Window.partitionBy(*keys, "_range").orderBy(
        F.asc_nulls_last("_group_size"), order
    )
    count_cols = {
        "running_count": F.sum("_rows").over(running_window),
        "group_size": F.max("_group_size").over(running_window),
    }
    unioned = bucketed.unionByName(offsets, allowMissingColumns=True)
    return unioned.withColumns(count_cols).filter(F.isnull("_group_size"))
