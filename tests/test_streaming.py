"""Tests that streaming jobs produce the same tables regardless of batching, restarts or replays."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests import awkward
from tests.builders import (
    append_bronze,
    make_bronze_df,
    list_data_files,
    list_partitions,
    make_silver_df,
    trip,
    parse_utc,
)
from tests.comparison import assert_matches_sql, assert_same_frames, collect_rows
from tests.metrics import collect_stage_metrics
from tests.settings import settings
from tripmill.operators.silver import rejected_trips
from tripmill.queries.sql import load_statements
from tripmill.sources.layers import bronze_table, quarantine_table, silver_table
from tripmill.streaming import aggregates, records, revenue


@pytest.fixture
def feed(spark, lake, monkeypatch):
    """Return a function that streams the edge-case trips through a job in four micro-batches over
    four runs. One batch is replayed because the query fails after writing it."""

    def run(job, *args) -> None:
        def start_stream() -> None:
            job(bronze_table(spark, lake.bronze).read_stream(files_per_batch=1), *args)

        def failing_foreach_batch(
            writer, write_batch, foreach_batch=DataStreamWriter.foreachBatch
        ):
            def write_and_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise OSError("cut off")

            return foreach_batch(writer, write_and_fail)

        batches = [awkward.generate_trips()[offset::4] for offset in range(4)]
        append_bronze(spark, lake.bronze, batches[0])
        start_stream()
        for rows in batches[1:]:
            append_bronze(spark, lake.bronze, rows)
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="cut off"):
                start_stream()
        start_stream()
        start_stream()

    return run


@pytest.fixture
def assert_final(awkward_dir):
    def assert_matches_reference(table, query_name: str, *helper_columns: str) -> None:
        rows = table.read().drop("month_start", *helper_columns)
        assert_matches_sql(rows, load_statements()[query_name], awkward_dir)

    return assert_matches_reference


def test_silver_stream(spark, lake, feed):
    feed(records.stream_silver, lake.silver, lake.quarantine, lake.state)
    assert_same_frames(
        silver_table(spark, lake.silver).read(),
        make_silver_df(spark, awkward.generate_trips()),
    )
    rejected_df = rejected_trips(make_bronze_df(spark, awkward.generate_trips()))
    assert_same_frames(quarantine_table(spark, lake.quarantine).read(), rejected_df)
    assert "pickup_year=2031/pickup_month=7" in list_partitions(lake.silver)


def test_distinct_records_stream(spark, lake, feed, assert_final):
    feed(records.stream_distinct_records, lake.silver, lake.state)
    table = records.distinct_records_table(spark, lake.silver)
    assert_final(table, "stream_trip_dedup", "digest", "pickup_date")


def test_rejection_windows_stream(spark, lake, feed, assert_final):
    feed(aggregates.stream_rejection_windows, lake.gold, lake.state)
    assert_final(
        aggregates.rejection_windows_table(spark, lake.gold), "stream_rejection_monitor"
    )


def test_demand_alerts_stream(spark, lake, feed, assert_final):
    history_df = make_silver_df(spark, awkward.generate_trips())
    feed(
        aggregates.stream_demand_alerts,
        history_df,
        date(2023, 3, 1),
        lake.gold,
        lake.state,
    )
    assert_final(
        aggregates.demand_alerts_table(spark, lake.gold), "stream_demand_alerts"
    )


def test_vendor_revenue_stream(spark, lake, feed, assert_final):
    feed(revenue.stream_vendor_revenue, lake.gold, lake.state)
    assert_final(
        revenue.vendor_revenue_table(spark, lake.gold), "stream_vendor_revenue"
    )


def deliver(spark, lake, job, rows) -> None:
    append_bronze(spark, lake.bronze, rows)
    job(bronze_table(spark, lake.bronze).read_stream(), lake.gold, lake.state)


@pytest.mark.parametrize("wrong_total", [5.0, float("nan"), float("inf"), 1e300])
def test_correction_fully_retracts_superseded_version(spark, lake, wrong_total):
    initial_rows = [
        trip("2002-01-01 10:00:00"),
        trip(trip_id="b", total_amount=wrong_total),
    ]
    deliver(
        spark, lake, revenue.stream_vendor_revenue, [*initial_rows, trip(trip_id="c")]
    )
    corrected_at = parse_utc("2023-03-20")
    corrections = [
        trip(trip_id=trip_id, vendor_id="8", ingested_at=corrected_at)
        for trip_id in "ab"
    ]
    deliver(spark, lake, revenue.stream_vendor_revenue, corrections)

    stored_df = (
        revenue.vendor_revenue_table(spark, lake.gold).read().drop("month_start")
    )
    day = date(2023, 3, 8)
    assert sorted(collect_rows(stored_df)) == [(day, "7", 1, 12.0), (day, "8", 2, 24.0)]


def test_deduplicates_across_batches_with_null_nan_and_signed_zero(spark, lake):
    original = trip(
        trip_id=None, pickup_datetime=None, fare_amount=float("nan"), tip_amount=0.0
    )
    deliver(spark, lake, records.stream_distinct_records, [original])
    duplicate = original | {
        "tip_amount": -0.0,
        "source_file": "b.csv",
        "ingested_at": parse_utc("2029-01-01"),
    }
    deliver(
        spark,
        lake,
        records.stream_distinct_records,
        [duplicate, original | {"trip_id": ""}],
    )
    stored_df = records.distinct_records_table(spark, lake.gold).read()
    assert sorted(collect_rows(stored_df.select("trip_id")), key=str) == [
        ("",),
        (None,),
    ]


def test_late_arriving_trip_rewrites_only_its_date_partition(spark, lake):
    deliver(
        spark,
        lake,
        aggregates.stream_hourly_demand,
        [trip(), trip("2031-07-19 10:00:00")],
    )
    files_before = list_data_files(f"{lake.gold}/hourly_demand")
    deliver(spark, lake, aggregates.stream_hourly_demand, [trip()])
    deliver(spark, lake, aggregates.stream_hourly_demand, [trip(fare_amount=None)])
    [unchanged_file] = files_before & list_data_files(f"{lake.gold}/hourly_demand")
    assert Path(unchanged_file).parent.name == "pickup_date=2031-07-19"


@pytest.mark.parametrize(
    "job", [records.stream_distinct_records, revenue.stream_vendor_revenue]
)
def test_shuffle_volume_does_not_grow_across_batches(spark, lake, job):
    shuffled_records = []
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        for batch in range(10):
            rows = [trip(trip_id=str(i)) for i in range(batch * 90, batch * 90 + 100)]
            stages = collect_stage_metrics(
                spark, partial(deliver, spark, lake, job, rows)
            )
            shuffled_records.append(
                sum(stage.shuffleWriteRecords() for stage in stages)
            )
    assert 0 < shuffled_records[-1] <= shuffled_records[1] + 10
    staged_files = Path(lake.gold).parent.glob("**/*staging/**/*.parquet")
    assert not any(pq.read_metadata(file).num_rows for file in staged_files)
