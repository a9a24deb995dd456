"""Tests for the physical plan properties that determine how the jobs perform at scale."""

import re
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_silver_df, trip
from tests.metrics import collect_stage_metrics, get_task_metrics
from tests.settings import settings
from tests.test_statements import QUERIES
from tripmill.functions.geo import Grid
from tripmill.operators import (
    audits,
    gold,
    pricing,
    ranking,
    reports,
    vendors,
    versions,
)
from tripmill.operators.silver import valid_trips
from tripmill.queries import dataset
from tripmill.sources.layers import gold_table, silver_table
from tripmill.sources.workspace import materialize

SINGLE_SCAN_QUERIES = """
    hourly_demand driver_performance busiest_zones fare_features rolling_demand
    rolling_demand_calendar demand_forecast_backtest rush_hour_share borough_trips_per_hour
    weekend_night_fare_per_mile airport_fare_ratio tip_rate_by_payment
    revenue_per_minute_by_distance surge_episodes peak_concurrent_trips
    borough_pair_flows borough_hourly_imbalance pickup_hotspots frequent_routes
    driver_deployment_plan bronze_quality rejection_stats rejection_reasons_by_file late_arrivals
    distinct_counts_estimate payment_code_audit charge_mismatch_audit fare_feature_ablation
    vendor_tariff_fit
""".split()


def get_executed_plan_nodes(df) -> list:
    """Execute a DataFrame and return its plan nodes, with subqueries; reused shuffles count once."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        nodes.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        for children in (node.children(), node.subqueries()):
            stack += [children.apply(index) for index in range(children.size())]
    return nodes


def get_parquet_scans(nodes: list) -> list:
    return [node for node in nodes if node.nodeName().startswith("Scan parquet")]


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_query_uses_one_pruned_scan_and_no_python_udf_or_cross_join(
    spark, awkward_dir, name
):
    nodes = get_executed_plan_nodes(QUERIES[name](spark, awkward_dir))
    [scan] = get_parquet_scans(nodes)
    assert scan.requiredSchema().size() <= 13
    operators = " ".join(node.nodeName() for node in nodes)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", operators)


def test_validation_avoids_shuffle_and_parses_each_datetime_once(spark, awkward_dir):
    nodes = get_executed_plan_nodes(dataset.trips(spark, awkward_dir))
    plan_text = "\n".join(node.simpleString(1000) for node in nodes)
    assert "Exchange" not in plan_text
    assert plan_text.count("RLIKE") == 2


def test_validation_and_date_filters_are_pushed_down(spark, awkward_dir):
    [scan] = get_parquet_scans(
        get_executed_plan_nodes(dataset.trips(spark, awkward_dir, date(2023, 3, 2)))
    )
    pushed_filters = scan.metadata().apply("PushedFilters")
    assert "GreaterThanOrEqual(pickup_datetime,2023-03-02)" in pushed_filters
    assert "GreaterThan(fare_amount,0.0)" in pushed_filters
    assert "LessThanOrEqual(dropoff_latitude,41.0)" in pushed_filters


def test_recent_reports_prune_older_partitions(spark, lake):
    days = ["2022-12-30", "2023-02-27", "2023-03-30", "2031-01-01"]
    trips = make_silver_df(spark, [trip(f"{day} 11:00:00") for day in days])
    silver = silver_table(spark, lake.silver)
    hourly = gold_table(spark, lake.gold, "hourly_demand")
    silver.write(trips)
    hourly.write(gold.hourly_demand(trips))

    as_of = date(2023, 4, 1)
    for recent_df in (
        reports.fare_features(silver.read(), start=date(2023, 3, 25)),
        reports.busiest_zones(hourly.read(), as_of),
        hourly.read().where(
            hourly.in_partitions([f"pickup_date={day}" for day in days[2:]])
        ),
    ):
        [scan] = get_parquet_scans(get_executed_plan_nodes(recent_df))
        assert scan.metrics().apply("numPartitions").value() == 2


@pytest.mark.parametrize(
    "operator",
    [
        gold.hourly_demand,
        gold.driver_performance,
        versions.latest_versions,
        audits.duplicate_trip_audit,
        vendors.peak_concurrent_trips,
        pricing.fare_outliers,
        pricing.fare_per_mile_quantiles,
    ],
)
def test_duplicate_trips_are_combined_before_shuffle(spark, operator):
    columns = [F.lit(value).alias(name) for name, value in trip().items()]
    duplicates_df = materialize(spark.range(50_000, numPartitions=4).select(*columns))
    nodes = get_executed_plan_nodes(operator(valid_trips(duplicates_df)))
    shuffle_metrics = [
        node.metrics() for node in nodes if node.nodeName() == "Exchange"
    ]
    assert (
        sum(
            metrics.apply("shuffleRecordsWritten").value()
            for metrics in shuffle_metrics
        )
        < 50
    )


def test_deployment_plan_date_filters_are_pushed_down(spark, awkward_dir):
    [scan] = get_parquet_scans(
        get_executed_plan_nodes(QUERIES["driver_deployment_plan"](spark, awkward_dir))
    )
    pushed_filters = scan.metadata().apply("PushedFilters")
    assert "LessThan(pickup_datetime,2023-03-26 00:00:00)" in pushed_filters
    assert "GreaterThanOrEqual(dropoff_datetime,2023-02-03 23:00:00)" in pushed_filters


def test_duplicate_audit_shuffles_digests_when_broadcast_is_disabled(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        audits,
        "join_group_figures",
        partial(audits.join_group_figures, broadcast_limit=0),
    )
    nodes = get_executed_plan_nodes(QUERIES["duplicate_trip_audit"](spark, awkward_dir))
    assert any(node.nodeName() == "SortMergeJoin" for node in nodes)
    shuffled_columns = " ".join(
        node.output().toString() for node in nodes if node.nodeName() == "Exchange"
    )
    assert "digest" in shuffled_columns and "fare_amount" not in shuffled_columns


def test_skewed_vendor_quantiles_are_exact_and_balanced_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", 0)
    trips = spark.range(300_000, numPartitions=4).select(
        F.when(F.col("id") % 3 > 0, F.hex(F.col("id") % 7)).alias("vendor_id"),
        F.lit("short").alias("distance_category"),
        (3 + F.rand(1) / 10).alias("fare_per_mile"),
    )
    result_rows = []
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stages = collect_stage_metrics(
            spark,
            lambda: result_rows.extend(
                pricing.fare_per_mile_quantiles(trips).collect()
            ),
        )

    rates = trips.where("vendor_id IS NULL").toPandas().fare_per_mile
    expected_quantiles = np.quantile(rates, [0.05, 0.5, 0.95], method="inverted_cdf")
    assert (None, "short", 100_000, *expected_quantiles) in result_rows
    largest_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    records_read = [
        task.shuffleReadMetrics().recordsRead()
        for task in get_task_metrics(spark, largest_stage)
    ]
    assert sum(records_read) > 50_000 and max(records_read) < sum(records_read) / 6


def test_only_coarse_grids_are_broadcast(spark):
    cells = spark.range(1)
    assert (
        Grid(100).broadcast(cells) is not cells
        and Grid(1_000_000).broadcast(cells) is cells
    )
