"""Deduplication and change detection for resent or corrected trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.silver import derived_columns
from tripmill.schema import BRONZE, PICKUP_MONTH, SILVER

# The latest version is the greatest by these columns, compared in order. Nulls sort lowest.
VERSION_ORDER = ("ingested_at", "pickup_datetime", "total_amount")


def _version() -> Column:
    return F.struct(*VERSION_ORDER)


def latest_versions(trips: DataFrame) -> DataFrame:
    """Return the latest row for each trip id, with its number of versions as ``row_count``.

    Rows with a null id cannot be deduplicated, so all are kept. An aggregation is used instead of a
    window so that each input partition shuffles one row per id, even for a skewed placeholder id.
    """
    has_id = F.col("trip_id").isNotNull()
    # The remaining columns break ties, so that a retried task picks the same row. Derived columns
    # are recomputed afterwards, which is cheaper than shuffling them.
    tiebreakers = [
        name for name in BRONZE.names if name not in ("trip_id", *VERSION_ORDER)
    ]
    latest = (
        trips.filter(has_id)
        .groupBy("trip_id")
        .agg(
            F.max(F.struct(*VERSION_ORDER, *tiebreakers)).alias("row"),
            F.count("*").alias("row_count"),
        )
        .select("trip_id", "row.*", "row_count")
        .select("*", *derived_columns())
    )
    without_id = trips.filter(~has_id).select(
        *SILVER.names, F.lit(1).cast("long").alias("row_count")
    )
    return without_id.unionByName(latest)


def detect_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows that are new or supersede the ``existing`` version.

    Both inputs must have one row per trip id. ``change`` is "inserted" or "updated", and
    ``displaced`` is the month partition of the row being replaced.
    """
    old_month = F.struct(*PICKUP_MONTH).alias("displaced")
    existing_versions = existing.select(
        "trip_id", _version().alias("stored_version"), old_month
    )
    is_new = F.col("stored_version").isNull()
    return (
        incoming.join(existing_versions, "trip_id", "left")
        .filter(is_new | (_version() > F.col("stored_version")))
        .withColumn("change", F.when(is_new, "inserted").otherwise("updated"))
        .drop("stored_version")
    )
