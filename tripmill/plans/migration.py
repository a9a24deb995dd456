"""Migrate a data lake to another table format."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import run_concurrently
from tripmill.functions.digests import DIGEST_SCHEMA, row_digest
from tripmill.plans.gold import build_gold
from tripmill.plans.guards import DataQualityError
from tripmill.sources import layers
from tripmill.sources.files import require_disjoint_paths
from tripmill.sources.layers import LakePaths
from tripmill.sources.tables import Table

_LAYERS = ("bronze", "silver", "quarantine", "gold")


class MigrationError(DataQualityError):
    """The migrated rows do not match the source rows."""


def migrate_lake(
    spark: SparkSession,
    source: LakePaths,
    target: LakePaths,
    source_format: str,
    target_format: str,
) -> None:
    """Copy bronze, silver and the quarantine to the target lake, verify them, and build gold.

    The source is never modified. A rerun overwrites each target table, which remains readable if
    the overwrite fails.
    """
    lakes = {"source": source, "target": target}
    paths = {
        f"{side} {layer}": getattr(lake, layer)
        for side, lake in lakes.items()
        for layer in _LAYERS
    }
    require_disjoint_paths(spark, **paths)

    def get_tables(lake: LakePaths, table_format: str) -> list[Table]:
        return [
            layers.replays_table(spark, lake.silver).in_format(table_format),
            layers.bronze_table(spark, lake.bronze).in_format(table_format),
            layers.silver_table(spark, lake.silver).in_format(table_format),
            layers.quarantine_table(spark, lake.quarantine).in_format(table_format),
        ]

    replays_pair, *pairs = zip(
        get_tables(source, source_format), get_tables(target, target_format)
    )
    if replays_pair[0].exists():
        pairs.append(replays_pair)
    run_concurrently(spark, [partial(_copy_and_verify, *pair) for pair in pairs])
    build_gold(spark, target.silver, target.gold, table_format=target_format)


def _copy_and_verify(original: Table, target: Table) -> None:
    target.write(original.read())
    expected = _checksum(original.read())
    actual = _checksum(target.read())
    if expected != actual:
        raise MigrationError(
            f"The {actual.rows} rows in {target.path} differ from the {expected.rows} in {original.path}"
        )


def _checksum(df: DataFrame) -> Row:
    """Return the row count and the exact sum of the row digests, without shuffling the rows."""
    sums = [
        F.sum(F.col("digest")[field].cast("decimal(28)"))
        for field in DIGEST_SCHEMA.names
    ]
    return (
        df.select(row_digest(df.columns)).agg(F.count("*").alias("rows"), *sums).first()
    )
