"""Tests for the silver and gold builds and their data quality checks."""

from pathlib import Path

import pytest

from tests import awkward
from tests.builders import (
    append_bronze,
    list_data_files,
    list_partitions,
    make_silver_df,
    trip,
    parse_utc,
)
from tests.comparison import assert_same_frames, collect_rows
from tripmill.operators.gold import GOLD_BUILDERS
from tripmill.plans.gold import build_gold
from tripmill.plans.guards import (
    LayerValidationError,
    RejectionRateError,
    check_rejection_rate,
    validate_layers,
)
from tripmill.plans.silver import append_passing_loads, build_silver, write_silver
from tripmill.sources.layers import (
    gold_table,
    lake_tables,
    register_views,
    silver_table,
)

INVALID_TRIP = trip(fare_amount=None)


def run_silver_build(spark, lake, bronze_path: str | None = None, **options):
    return build_silver(
        spark, bronze_path or lake.bronze, lake.silver, lake.quarantine, **options
    )


def count_silver_and_rejected(spark, lake) -> tuple[int, int]:
    tables = lake_tables(spark, lake)
    return tables["silver"].read().count(), tables["rejected"].read().count()


@pytest.mark.parametrize(
    "total, rejected", [(0, 0), (30, 2), (30, 3), (7 * 10**12, 7 * 10**11)]
)
def test_rejection_rate_check_passes_up_to_ten_percent(total, rejected):
    check_rejection_rate(total, rejected)


@pytest.mark.parametrize(
    "total, rejected", [(1, 1), (29, 3), (7 * 10**12, 7 * 10**11 + 1)]
)
def test_rejection_rate_check_fails_above_ten_percent(total, rejected):
    with pytest.raises(ValueError, match="Rejection rate"):
        check_rejection_rate(total, rejected)


def test_silver_is_partitioned_by_month_and_supports_overwrite_and_append(spark, lake):
    append_bronze(
        spark, lake.bronze, [trip()] * 8 + [trip("2002-12-31 23:59:00"), INVALID_TRIP]
    )
    assert run_silver_build(spark, lake) == (10, 1)
    assert list_partitions(lake.silver) == {
        "pickup_year=2002/pickup_month=12",
        "pickup_year=2023/pickup_month=3",
    }
    assert list_partitions(lake.quarantine) == {"."}

    run_silver_build(spark, lake)
    assert count_silver_and_rejected(spark, lake) == (9, 1)
    assert run_silver_build(spark, lake, mode="append") == (10, 1)
    assert count_silver_and_rejected(spark, lake) == (18, 2)


def test_rejected_run_writes_quarantine_and_leaves_silver_unchanged(spark, lake):
    append_bronze(spark, lake.bronze, [trip()])
    run_silver_build(spark, lake)
    published_files = list_data_files(lake.silver)

    append_bronze(spark, lake.bronze, [trip(), INVALID_TRIP])
    with pytest.raises(RejectionRateError):
        run_silver_build(spark, lake)
    assert list_data_files(lake.silver) == published_files
    assert count_silver_and_rejected(spark, lake) == (1, 1)


def test_run_without_rejections_clears_previous_quarantine(spark, lake, tmp_path):
    append_bronze(spark, lake.bronze, [trip()] * 9 + [INVALID_TRIP])
    run_silver_build(spark, lake)
    append_bronze(spark, str(tmp_path / "clean"), [trip()])
    run_silver_build(spark, lake, str(tmp_path / "clean"))
    assert count_silver_and_rejected(spark, lake) == (1, 0)


def test_same_quarantine_and_silver_path_raises_before_writing(spark, lake):
    append_bronze(spark, lake.bronze, [trip()])
    with pytest.raises(ValueError, match="apart"):
        build_silver(spark, lake.bronze, lake.silver, lake.silver + "/")
    assert not Path(lake.silver).exists()


def test_backfill_skips_failing_load_and_quarantines_invalid_rows_from_all_loads(
    spark, lake
):
    loads = {
        "2023-03-09": [trip(), INVALID_TRIP],
        "2023-03-10": [trip()] * 9 + [INVALID_TRIP],
    }
    rows = [
        row | {"ingested_at": parse_utc(day)}
        for day, load in loads.items()
        for row in load
    ]
    append_bronze(spark, lake.bronze, rows)
    silver_table(spark, lake.silver).write(make_silver_df(spark, [trip()]))

    load_status_df = append_passing_loads(
        spark, lake.bronze, lake.silver, lake.quarantine
    )
    assert [row.published for row in sorted(load_status_df.collect())] == [False, True]
    assert count_silver_and_rejected(spark, lake) == (1 + 9, 2)


@pytest.mark.parametrize(
    "valid, cause", [(0, "silver_empty"), (8, "ratio_too_low"), (9, None)]
)
def test_layer_validation_reports_failure_cause(spark, lake, valid, cause):
    append_bronze(spark, lake.bronze, [trip()] * valid + [INVALID_TRIP])
    write_silver(spark, lake.bronze, lake.silver)
    if cause:
        with pytest.raises(LayerValidationError, match=cause):
            validate_layers(spark, lake.bronze, lake.silver)
    else:
        validate_layers(spark, lake.bronze, lake.silver)


def test_gold_build_matches_operator_output_and_overwrites_previous_run(spark, lake):
    trips_df = make_silver_df(spark, awkward.generate_trips())
    silver_table(spark, lake.silver).write(trips_df)
    build_gold(spark, lake.silver, lake.gold)
    for name, operator in GOLD_BUILDERS.items():
        assert_same_frames(
            gold_table(spark, lake.gold, name).read(), operator(trips_df)
        )
    assert len(list_data_files(f"{lake.gold}/hourly_demand")) == len(
        awkward.PICKUP_DATES
    )

    silver_table(spark, lake.silver).write(make_silver_df(spark, [trip()]))
    build_gold(spark, lake.silver, lake.gold)
    assert list_partitions(lake.gold) == {
        "hourly_demand/pickup_date=2023-03-08",
        "driver_performance/pickup_date=2023-03-08",
        "surge_analysis",
        "fare_counts/month_start=2023-03-01",
    }


def test_layers_can_be_queried_with_sql(spark, lake):
    silver_table(spark, lake.silver).write(
        make_silver_df(spark, [trip(), trip(fare_amount=11.0)])
    )
    build_gold(spark, lake.silver, lake.gold)
    register_views(spark, lake)
    join_clause = "gold_hourly_demand JOIN silver_trips USING (pickup_date)"
    assert collect_rows(
        spark.sql(f"SELECT count(*), max(avg_fare) FROM {join_clause}")
    ) == [(2, 10.5)]
