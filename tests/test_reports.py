"""Tests for reports, using inputs whose expected results can be calculated by hand."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.builders import NAN, make_bronze_df, make_silver_df, trip
from tests.comparison import assert_same_rows, collect_rows
from tripmill.operators import audits, demand, gold, pricing, quality, reports, vendors


def make_hourly_demand_df(spark, rows):
    return gold.hourly_demand(make_silver_df(spark, rows))


def test_surge_multiplier_is_capped_and_can_be_below_one(spark):
    rows = [trip()] * 5 + [trip("2023-03-08 08:00:00", fare_amount=45.0)]
    rows += [trip("2023-03-11 03:00:00", fare_amount=6.25)]
    surge_df = gold.surge_analysis(make_silver_df(spark, rows))
    assert sorted(collect_rows(surge_df)) == [
        (3, "weekend", "night", 1, 6.25, 6.25, 0.63, False),
        (8, "weekday", "morning_rush", 1, 45.0, 45.0, 3.0, True),
        (11, "weekday", "daytime", 5, 10.0, 10.0, 1.0, False),
    ]


def test_joining_on_hour_only_counts_trips_under_both_day_types(spark):
    trips = make_silver_df(spark, [trip(), trip(), trip("2023-03-11 11:00:00")])
    gold_dfs = gold.hourly_demand(trips), gold.surge_analysis(trips)
    hour_only_rows = reports.revenue_by_time_of_day(*gold_dfs).collect()
    matched_rows = reports.revenue_by_time_of_day_matched(*gold_dfs).collect()
    assert [row.total_trips for row in hour_only_rows] == [3, 3]
    assert [row.total_trips for row in matched_rows] == [2, 1]


def test_reports_look_back_from_today_by_default(spark):
    today = datetime.now(UTC).date()
    rows = [
        trip(f"{today - timedelta(days=days_ago)} 11:00:00")
        for days_ago in (3, 20, 60, 200)
    ]
    hourly_df = make_hourly_demand_df(spark, rows)
    assert (
        reports.duration_distribution(make_silver_df(spark, rows)).first().trip_count
        == 1
    )
    assert reports.busiest_zones(hourly_df).first().total_trips == 2
    assert demand.rolling_demand(hourly_df).count() == 3
    assert (
        demand.rolling_demand_calendar(hourly_df).agg(F.sum("daily_trips")).first()[0]
        == 3
    )


@pytest.mark.parametrize(
    "counts, flagged",
    [
        ([9], False),
        ([2] * 7, False),
        ([1, 1, 1, 1, 50], False),
        ([1, 1, 1, 1, 1, 50], True),
        ([5, 5, 5, 5, 5, 5, 1], True),
        # Boundary case: with mean 2 and standard deviation 1, the last z-score is exactly 2.
        ([1, 1, 2, 2, 2, 2, 4], False),
    ],
)
def test_anomaly_flag_for_latest_day(spark, counts, flagged):
    days = enumerate(counts, start=1)
    rows = [
        trip(f"2023-03-0{day} 11:00:00") for day, count in days for _ in range(count)
    ]
    latest_row = demand.rolling_demand(
        make_hourly_demand_df(spark, rows), date(2023, 4, 1)
    ).first()
    assert latest_row.is_demand_anomaly is flagged


def test_anomaly_flag_is_exact_for_billions_of_trips(spark):
    counts = F.lit([1, 1, 2, 2, 2, 2, 4])[F.col("id") % 7].cast("long") * 10**10
    hourly_df = spark.range(14).select(
        F.date_add(F.lit(date(2023, 3, 1)), (F.col("id") % 7).cast("int")).alias(
            "pickup_date"
        ),
        F.floor(F.col("id") / 7).alias("pickup_hour"),
        F.lit("Midharbor").alias("pickup_borough"),
        (counts + (F.col("id") == 13).cast("long")).alias("trip_count"),
    )
    latest_rows = demand.rolling_demand(hourly_df, date(2023, 4, 1)).take(2)
    assert [row.is_demand_anomaly for row in latest_rows] == [False, True]


def test_surge_episode_spans_midnight_but_not_an_empty_hour(spark):
    times = ["2023-03-08 23:10:00", "2023-03-09 00:10:00", "2023-03-09 02:10:00"]
    rows = [trip()] * 27 + [trip(time, fare_amount=20.0) for time in times]
    assert sorted(
        collect_rows(pricing.surge_episodes(make_silver_df(spark, rows)))
    ) == [
        ("Midharbor", datetime(2023, 3, 8, 23), 2, 2, 1.82),
        ("Midharbor", datetime(2023, 3, 9, 2), 1, 1, 1.82),
    ]


def test_peak_concurrency_matches_brute_force_count(spark):
    trips = make_silver_df(spark, awkward.generate_trips())
    intervals = collect_rows(
        trips.select("vendor_id", "pickup_datetime", "dropoff_datetime")
    )
    peaks = {}
    for vendor, pickup, _ in sorted(intervals, key=lambda interval: interval[1]):
        concurrency = sum(
            other == vendor and start <= pickup < end for other, start, end in intervals
        )
        if concurrency > peaks.get((vendor, pickup.date()), (0,))[0]:
            peaks[vendor, pickup.date()] = concurrency, pickup
    result = vendors.peak_concurrent_trips(trips).drop("trip_count")
    assert_same_rows(collect_rows(result), [key + peak for key, peak in peaks.items()])


def test_duration_breach_starts_one_second_over_limit_and_requires_history(spark):
    history_df = make_silver_df(
        spark, [trip(minutes=minutes) for minutes in range(1, 21)]
    )
    recent = [
        trip(minutes=19),
        trip(minutes=19 + 1 / 60),
        trip(minutes=99, trip_distance=15.0),
    ]
    breaches_df = vendors.duration_breaches(history_df, make_silver_df(spark, recent))
    assert_same_rows(collect_rows(breaches_df), [("7", 2, 1, 0.5, 1 / 60)])


def test_duplicate_audit_matches_versions_on_null_nan_and_signed_zero(spark):
    original = trip(vendor_id=None, fare_amount=NAN, tip_amount=0.0)
    duplicate = original | {
        "fare_amount": -NAN,
        "tip_amount": -0.0,
        "source_file": "b.csv",
    }
    rows = [original, duplicate, original | {"vendor_id": ""}, trip(trip_id="single")]
    [audit_row] = audits.duplicate_trip_audit(make_bronze_df(spark, rows)).collect()
    assert audit_row[:4] == ("a", 3, 2, 2)


def test_fare_per_mile_quantiles_for_large_vendor_are_within_rank_error(spark):
    num_rows = 1_000_003
    trips = spark.range(num_rows, numPartitions=16).select(
        F.lit("1").alias("vendor_id"),
        F.lit("short").alias("distance_category"),
        (F.col("id") * 7919 % num_rows + 1.0).alias("fare_per_mile"),
    )
    [row] = pricing.fare_per_mile_quantiles(trips).collect()
    assert row[3:] == pytest.approx(
        [p * num_rows for p in (0.05, 0.5, 0.95)], abs=num_rows / 10_000
    )


def test_distinct_estimates_are_within_tolerance_for_large_overlapping_loads(spark):
    day = F.floor(F.col("id") / 50_000)
    bronze_df = spark.range(500_000).select(
        F.timestamp_seconds(day * 86_400).alias("ingested_at"),
        (F.col("id") - day * 20_000).cast("string").alias("trip_id"),
        (F.col("id") % 10 + day).cast("string").alias("vendor_id"),
    )
    for day_index, row in enumerate(
        sorted(quality.distinct_counts_estimate(bronze_df).collect())
    ):
        preceding_days = min(day_index, 6)
        assert row.row_count == 50_000
        assert row.trip_ids == pytest.approx(50_000, rel=0.03)
        assert row.trip_ids_7d == pytest.approx(
            50_000 + 30_000 * preceding_days, rel=0.03
        )
        assert row.vendor_ids_7d == 10 + preceding_days


def test_distinct_estimates_count_empty_strings_ignore_nulls_and_use_calendar_days(
    spark,
):
    ids_by_day = {1: ["a", "", None], 7: ["a", "b"], 8: [None]}
    rows = [
        trip(
            trip_id=id_value,
            vendor_id=id_value,
            ingested_at=datetime(2023, 3, day, tzinfo=UTC),
        )
        for day, ids in ids_by_day.items()
        for id_value in ids
    ]
    estimates = sorted(
        collect_rows(quality.distinct_counts_estimate(make_bronze_df(spark, rows)))
    )
    assert [row[1:] for row in estimates] == [(3, 2, 2, 2), (2, 2, 3, 3), (1, 0, 2, 2)]
