"""Helpers for joining findings computed on narrow tables back to the full source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.joins import join_group_figures


def salted_shuffle_join(
    df: DataFrame,
    groups: DataFrame,
    join_keys: list[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Run ``join_group_figures`` with broadcasting disabled, for corpus fingerprints and links."""
    return join_group_figures(df, groups, join_keys, size, broadcast_limit=0, how=how)


def join_findings(
    df: DataFrame, join_key: Column, findings: DataFrame, how: str
) -> DataFrame:
    """Join ``df`` to ``findings``, nesting its columns in a ``row`` struct to avoid name clashes.

    ``findings`` has one row per ``key``, with that key's approximate row count in ``copies``. It is
    broadcast if small; otherwise the join uses a shuffle and salts skewed keys.
    """
    keyed_df = df.select(F.struct("*").alias("row"), join_key.alias("key"))
    return join_group_figures(keyed_df, findings, ["key"], size="copies", how=how)


def drop_flagged_rows(
    df: DataFrame, join_key: Column, findings: DataFrame
) -> DataFrame:
    """Return the rows with no match in ``findings``, preserving all columns."""
    return join_findings(
        df, join_key, findings.select("key", "copies"), "left_anti"
    ).select("row.*")
