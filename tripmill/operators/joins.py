"""Join helpers that estimate the size of the smaller side to decide whether to broadcast it.

By default, Spark detects that one side is small only after it has started shuffling the other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.sources.workspace import materialize

BROADCAST_LIMIT_BYTES = 32 * 2**20

# A shuffle join salts skewed keys, targeting at most 1 / _SLICES of all rows per salt value.
_SLICES = 10_000

_TEXT_TYPES = ("string", "binary")
_NESTED_TYPES = ("array", "map", "struct")


def broadcast_if_small(
    rows: DataFrame, limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to materialized ``rows`` if estimated to fit in ``limit`` bytes."""
    [total_bytes] = rows.agg(F.sum(_estimate_row_bytes(rows))).first()
    return F.broadcast(rows) if (total_bytes or 0) <= limit else rows


def join_group_figures(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    how: str = "inner",
) -> DataFrame:
    """Join scanned ``rows`` to ``groups`` (one row per key) with an inner, left, semi or anti join.

    ``groups`` is materialized eagerly and its size is estimated. If small, it is broadcast to
    avoid shuffling ``rows``. Otherwise a sort-merge join is used, with skewed keys salted according
    to the column named by ``size``, which holds each group's row count.
    """
    groups = materialize(groups)
    total_bytes, total_rows = groups.agg(
        F.sum(_estimate_row_bytes(groups)), F.sum(size)
    ).first()
    if (total_bytes or 0) <= broadcast_limit:
        return rows.join(F.broadcast(groups), list(keys), how)

    num_salts = F.greatest(F.ceil(F.col(size) / (total_rows // _SLICES + 1)), F.lit(1))
    # Fewer than _SLICES keys can need more than one salt value, which bounds this broadcast.
    skewed_keys = groups.select(*keys, num_salts.alias("slices")).filter(
        F.col("slices") > 1
    )
    # Salt by the scan's partition ID: it spreads even identical rows and is stable on task retry.
    salted_rows = rows.join(F.broadcast(skewed_keys), list(keys), "left").withColumn(
        "slice", F.spark_partition_id() % F.coalesce("slices", F.lit(1))
    )
    salted_groups = groups.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = salted_rows.join(salted_groups.hint("merge"), [*keys, "slice"], how)
    return joined.drop("slice", "slices")


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the size in bytes of a row in a broadcast hash table."""
    text_cols = [
        F.col(name).cast("string")
        for name, dtype in rows.dtypes
        if dtype in _TEXT_TYPES
    ]
    json_cols = [
        F.to_json(name)
        for name, dtype in rows.dtypes
        if dtype.startswith(_NESTED_TYPES)
    ]
    text_bytes, json_bytes = (
        F.octet_length(F.concat_ws("", *cols)) for cols in (text_cols, json_cols)
    )
    # A number that takes two bytes as JSON takes eight in a row.
    return text_bytes + 4 * json_bytes.cast("long") + 32 + 8 * len(rows.columns)
