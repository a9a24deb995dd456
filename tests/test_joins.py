"""Tests for joining rows to their group aggregates with broadcast and salted shuffle joins."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_frames
from tests.settings import settings
from tripmill.operators.joins import broadcast_if_small, join_group_figures


@pytest.fixture
def rows(spark):
    """Return skewed data: half the rows are duplicates with one hot key; a few have a null key."""
    join_key = F.when(F.col("id") % 2 == 0, "hot").when(
        F.col("id") % 99 > 0, F.hex(F.col("id") % 999)
    )
    return spark.range(40_000, numPartitions=40).select(
        join_key.alias("key"), F.lit(1).alias("one")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [2**20, 0])
def test_broadcast_and_salted_joins_match_plain_join(rows, limit, how):
    counts_df = rows.groupBy("key").count().filter(~F.col("key").eqNullSafe("A"))
    joined_df = join_group_figures(
        rows, counts_df, ["key"], "count", broadcast_limit=limit, how=how
    )
    assert_same_frames(joined_df, rows.join(counts_df, "key", how))


def test_join_above_broadcast_limit_spreads_hot_key_across_partitions(spark, rows):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_group_figures(
            rows, rows.groupBy("key").count(), ["key"], "count", 0
        )
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id().alias("task"))
            .agg(F.sum("one"))
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 10_000


@pytest.mark.parametrize("shape", ["{}", "binary({})", "array(struct({}))"])
def test_broadcast_limit_accounts_for_variable_length_values(spark, shape):
    value_exprs = (
        shape.format(f"repeat('x', {size})") + " AS value" for size in (5, 5_000)
    )
    small_df, large_df = map(spark.range(100).selectExpr, value_exprs)
    assert broadcast_if_small(small_df, limit=50_000) is not small_df
    assert broadcast_if_small(large_df, limit=50_000) is large_df
