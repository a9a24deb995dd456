"""Tests for parsing, derived columns and validation, including boundary values."""

import random
from contextlib import suppress
from datetime import date, datetime

import pytest

from tests import awkward
from tests.builders import NAN, make_bronze_df, trip
from tests.comparison import assert_same_frames, collect_rows
from tripmill import schema
from tripmill.operators.silver import (
    enrich_trips,
    picked_up_since,
    raw_pickup_between,
    rejected_trips,
    valid_trips,
)


def get_enriched_values(spark, row: dict, *columns: str) -> tuple:
    return collect_rows(enrich_trips(make_bronze_df(spark, [row])).select(*columns))[0]


def test_enriched_rows_match_silver_and_quarantine_schemas(spark):
    bronze_df = make_bronze_df(spark, [trip()])
    assert valid_trips(bronze_df).schema.simpleString() == schema.SILVER.simpleString()
    assert (
        rejected_trips(bronze_df).schema.simpleString()
        == schema.QUARANTINE.simpleString()
    )


@pytest.mark.parametrize(
    "text", ["2023-03-08 07:45:09", "2024-02-29 23:59:59", "1969-12-31 23:00:01"]
)
def test_timestamps_are_parsed_as_utc(spark, text):
    expected = datetime.fromisoformat(text)
    columns = ("pickup_datetime", "pickup_date", "pickup_hour")
    assert get_enriched_values(spark, trip(text), *columns) == (
        expected,
        expected.date(),
        expected.hour,
    )


def test_duration_is_unaffected_by_session_timezone_dst(spark):
    assert get_enriched_values(
        spark, trip("2023-03-12 01:30:00", 120), "trip_duration_minutes"
    ) == (120.0,)


# Synthetic timestamps, deliberately malformed.
@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "tomorrow",
        "2023-03-08",
        "2023-03-08 07:45",
        "2023-03-08 07:45:09.000",
        "2023-03-08T07:45:09",
        "03/08/2023 07:45:09",
        "2023-3-8 7:45:09",
        " 2023-03-08 07:45:09",
        "2023-03-08 07:45:09\n",
        "2023-03-08 07:45:09Z",
        "+12023-03-08 07:45:09",
        "２０２３-03-08 07:45:09",
        "2023-02-29 07:45:09",
        "2023-03-08 24:00:00",
        "2023-03-08 07:45:60",
        "0000-01-01 00:00:00",
    ],
)
def test_malformed_timestamp_parses_to_null_and_preserves_raw_value(spark, text):
    row = trip(pickup_datetime=text)
    assert get_enriched_values(
        spark, row, "pickup_datetime", "raw_pickup_datetime"
    ) == (None, text)


def test_timestamp_parsing_matches_python_on_fuzzed_input(spark):
    def parse_strict(text: str) -> datetime | None:
        with suppress(ValueError):
            timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            return timestamp if str(timestamp) == text else None

    # Generate synthetic input by randomly corrupting valid timestamps.
    rng, fuzzed_texts = random.Random(2), set()
    for _ in range(20_000):
        chars = list(rng.choice(["2023-02-28 23:59:59", "2100-12-31 10:30:00"]))
        for _ in range(rng.randint(1, 3)):
            chars[rng.randrange(19)] = rng.choice([*"0123456789 -+:.TZ\t", "", "00"])
        fuzzed_texts.add("".join(chars))
    parsed_df = enrich_trips(
        make_bronze_df(spark, [trip(pickup_datetime=text) for text in fuzzed_texts])
    )
    results = dict(
        collect_rows(parsed_df.select("raw_pickup_datetime", "pickup_datetime"))
    )
    assert results == {text: parse_strict(text) for text in fuzzed_texts}


@pytest.mark.parametrize("minutes", [31.0, 0.5, 0.0, -4.0, 2000.0])
def test_duration_is_elapsed_minutes(spark, minutes):
    assert get_enriched_values(
        spark, trip(minutes=minutes), "trip_duration_minutes"
    ) == (minutes,)


@pytest.mark.parametrize(
    "fare, miles, expected",
    [
        (9.0, 2.0, 4.5),
        (9.0, 0.0, None),
        (9.0, -1.0, None),
        (9.0, None, None),
        (None, 2.0, None),
    ],
)
def test_fare_per_mile_requires_positive_distance(spark, fare, miles, expected):
    row = trip(fare_amount=fare, trip_distance=miles)
    assert get_enriched_values(spark, row, "fare_per_mile") == (expected,)


@pytest.mark.parametrize(
    "category, distances",
    {
        "short": [-1.0, 0.0, 1.99],
        "medium": [2.0, 9.99],
        "long": [10.0, 29.99],
        "very_long": [30.0, 400.0, None, NAN],
    }.items(),
)
def test_distance_categories(spark, category, distances):
    enriched_df = enrich_trips(
        make_bronze_df(spark, [trip(trip_distance=miles) for miles in distances])
    )
    assert {row.distance_category for row in enriched_df.collect()} == {category}


def test_maps_each_hour_to_time_of_day(spark):
    expected = ["night"] * 6 + ["morning_rush"] * 4 + ["daytime"] * 6
    expected += ["evening_rush"] * 4 + ["night"] * 4
    timestamps = [
        f"2023-03-08 {hour:02}:{mm_ss}"
        for hour in range(24)
        for mm_ss in ("00:00", "59:59")
    ]
    enriched_df = enrich_trips(make_bronze_df(spark, map(trip, timestamps))).select(
        "pickup_hour", "time_of_day"
    )
    assert sorted(set(collect_rows(enriched_df))) == list(enumerate(expected))


def test_derives_day_of_week_and_day_type_starting_from_sunday(spark):
    rows = [trip(f"2023-01-{day:02} 00:00:00") for day in range(1, 8)]
    enriched_df = enrich_trips(make_bronze_df(spark, rows)).select(
        "pickup_day", "pickup_dow", "day_type"
    )
    day_types = ["weekend", *["weekday"] * 5, "weekend"]
    assert sorted(collect_rows(enriched_df)) == [
        (day, day, day_type) for day, day_type in enumerate(day_types, start=1)
    ]


def test_null_pickup_defaults_to_weekday_night_with_null_date_parts(spark):
    date_columns = (
        "pickup_date",
        "pickup_year",
        "pickup_month",
        "pickup_day",
        "pickup_dow",
    )
    values = get_enriched_values(
        spark, trip(pickup_datetime=None), "time_of_day", "day_type", *date_columns
    )
    assert values == ("night", "weekday", None, None, None, None, None)


@pytest.mark.parametrize("fault", [*awkward.FAULT_OVERRIDES, {"minutes": 0}], ids=str)
def test_single_rule_violation_quarantines_trip(spark, fault):
    bronze_df = make_bronze_df(spark, [trip(**fault)])
    assert (
        len(valid_trips(bronze_df).collect()),
        len(rejected_trips(bronze_df).collect()),
    ) == (0, 1)


@pytest.mark.parametrize(
    "oddity",
    [
        {},
        {"pickup_latitude": 40.4, "pickup_longitude": -74.3},
        {"dropoff_latitude": 41.0, "dropoff_longitude": -73.6},
        {"minutes": 1 / 60, "fare_amount": 0.01, "passenger_count": 208},
        {
            "trip_id": None,
            "vendor_id": None,
            "pickup_borough": None,
            "payment_type": "barter",
        },
        {"tip_amount": None, "tolls_amount": NAN, "total_amount": -3.0},
    ],
    ids=str,
)
def test_edge_case_trip_within_rules_is_valid(spark, oddity):
    bronze_df = make_bronze_df(spark, [trip(**oddity)])
    assert (
        len(valid_trips(bronze_df).collect()),
        len(rejected_trips(bronze_df).collect()),
    ) == (1, 0)


def test_raw_date_filter_matches_parsed_date_filter(spark):
    bronze_df = make_bronze_df(spark, awkward.generate_trips())
    start = date(2022, 12, 31)
    end = date(2023, 3, 1)
    assert_same_frames(
        valid_trips(bronze_df.filter(raw_pickup_between(start, end))),
        valid_trips(bronze_df).filter(picked_up_since(start) & ~picked_up_since(end)),
    )
