"""Tests for insights and audits on small synthetic datasets with hand-computed results."""

from datetime import date

from pyspark.sql import functions as F

from tests.builders import make_df, make_silver_df, trip, parse_utc
from tests.comparison import assert_same_rows, collect_rows
from tripmill import schema
from tripmill.functions.exact import round_half_up
from tripmill.operators import audits, gold, insights, pricing, vendors


def assert_result_rows(result_df, *expected: tuple) -> None:
    assert_same_rows(collect_rows(result_df), expected)


def make_trips_at_hours(
    *hours: int, day: str = "2023-03-08", **overrides
) -> list[dict]:
    return [trip(f"{day} {hour:02}:00:00", **overrides) for hour in hours]


def test_rush_hour_share(spark):
    trips_df = make_silver_df(spark, make_trips_at_hours(5, 6, 9, 10, 16, 19, 19, 20))
    assert_result_rows(
        insights.rush_hour_share(trips_df), (date(2023, 3, 8), 8, 2, 3, 5 / 8)
    )


def test_borough_trips_per_service_hour(spark):
    trips_df = make_silver_df(
        spark,
        make_trips_at_hours(8, 8, 8, 9, 9, 9)
        + make_trips_at_hours(9, 10, pickup_borough="Eastmere"),
    )
    assert_result_rows(
        insights.borough_trips_per_hour(gold.hourly_demand(trips_df)),
        ("Midharbor", 6, 2.0, 1, 3.0),
        ("Eastmere", 2, 2 / 3, 2, None),
    )


def test_weekend_night_fare_per_mile_relative_to_other_bands(spark):
    saturday_rows = make_trips_at_hours(
        23, 1, day="2023-03-11", fare_amount=20.0
    ) + make_trips_at_hours(2, day="2023-03-11", fare_amount=5.0)
    assert_result_rows(
        insights.weekend_night_fare_per_mile(
            make_silver_df(spark, saturday_rows + make_trips_at_hours(11))
        ),
        ("weekend", "late_night", 2, 8.0, 8 / 3),
        ("weekend", "night", 1, 2.0, 2 / (20 / 3)),
        ("weekday", "daytime", 1, 4.0, 4 / 6),
    )


def test_fare_per_mile_ratio_keeps_precision_with_extreme_outlier(spark):
    bands_df = insights.weekend_night_fare_per_mile(
        make_silver_df(
            spark, make_trips_at_hours(23, fare_amount=1e21) + make_trips_at_hours(11)
        )
    )
    assert_result_rows(
        bands_df.filter("hour_band = 'late_night'").select("ratio_to_rest"), (1e20,)
    )


def test_round_half_up_preserves_large_integer_values(spark):
    values = [1e13, -1e13, 123456789012345.0, 2.0**60]
    assert (
        list(
            spark.range(1)
            .select(*(round_half_up(F.lit(value), 2) for value in values))
            .first()
        )
        == values
    )


def test_surge_by_weekday_relative_to_overall_median(spark):
    rows = (
        make_trips_at_hours(11, 12, 13)
        + make_trips_at_hours(8, fare_amount=25.0)
        + make_trips_at_hours(8, pickup_borough=None, fare_amount=90.0)
    )
    assert_result_rows(
        pricing.surge_by_weekday_and_borough(make_silver_df(spark, rows)),
        ("Midharbor", 4, "daytime", 3, 10.0, 1.0, False),
        ("Midharbor", 4, "morning_rush", 1, 25.0, 2.5, True),
        (None, 4, "morning_rush", 1, 90.0, 3.0, True),
    )


def test_top_decile_vendor_count_rounds_up(spark):
    rows = [trip(vendor_id=vendor_id) for vendor_id in [*"aaabbcdefghijk", None, None]]
    shares_df = vendors.top_vendor_revenue_share(make_silver_df(spark, rows))
    assert_result_rows(shares_df, (date(2023, 3, 8), 11, 2, 60.0, 192.0, 5 / 16))


def test_airport_fares_relative_to_standard_rate(spark):
    fares = [("1", 10.0), ("1", 20.0), ("2", 50.0), ("3", 70.0), (None, 3.0)]
    trips_df = make_silver_df(
        spark, [trip(rate_code=code, fare_amount=fare) for code, fare in fares]
    )
    assert_result_rows(
        insights.airport_fare_ratio(trips_df),
        ("standard", 2, 15.0, 1.0),
        ("airport", 2, 60.0, 4.0),
        ("other", 1, 3.0, 0.2),
    )


def test_tip_rate_excludes_null_tips(spark):
    tips = [("1", 1.0), ("CRD", 3.0), ("CRD", None), ("CSH", 0.0), ("DIS", None)]
    trips_df = make_silver_df(
        spark, [trip(payment_type=code, tip_amount=tip) for code, tip in tips]
    )
    assert_result_rows(
        insights.tip_rate_by_payment(trips_df),
        ("card", 3, 2, 0.2),
        ("cash", 1, 1, 0.0),
        ("other", 1, 0, None),
    )


def test_revenue_per_minute_relative_to_short_trips(spark):
    trip_values = [(1.0, 4, 9.0), (1.5, 6, 11.0), (1.0, 50, None), (12.0, 40, 60.0)]
    trips_df = make_silver_df(
        spark,
        [trip(trip_distance=d, minutes=m, total_amount=t) for d, m, t in trip_values],
    )
    assert_result_rows(
        insights.revenue_per_minute_by_distance(trips_df),
        ("short", 2, 2.0, 1.0),
        ("long", 1, 1.5, 0.75),
    )


def test_rain_demand_lift_uses_next_15_minute_window(spark):
    rainfall = [
        ("10:50", 0.0),
        ("10:55", 0.4),
        ("11:45", 0.0),
        ("12:45", 0.0),
        ("13:45", -99.0),
    ]
    readings = [
        {
            "borough": "Midharbor",
            "observed_at": parse_utc(f"2023-03-08 {time}"),
            "rain_mm": rain_mm,
        }
        for time, rain_mm in rainfall
    ]
    lift_df = insights.rain_demand_lift(
        make_silver_df(spark, make_trips_at_hours(11, 11, 11, 12, 14)),
        make_df(spark, readings, schema.RAIN_READING),
    )
    assert_result_rows(lift_df, ("Midharbor", "daytime", 1, 2, 3.0, 0.5, 6.0))


def test_trip_failing_multiple_plausibility_checks_is_counted_once(spark):
    rows = [
        trip(),
        trip("2031-01-01 10:00:00"),
        trip(minutes=0.5),
        trip(passenger_count=208, total_amount=1.0),
    ]
    assert_result_rows(
        audits.implausible_trip_audit(make_silver_df(spark, rows)),
        ("7", 4, 1, 1, 1, 1, 3, 25.0),
    )


def test_borough_label_audit_infers_borough_from_grid_cells(spark):
    same_cell_rows = [
        trip(pickup_borough=label)
        for label in ("Midharbor", "Midharbor", "midharbor", None)
    ]
    assert_result_rows(
        audits.borough_label_audit(
            make_silver_df(
                spark,
                [*same_cell_rows, trip(pickup_borough=None, pickup_latitude=40.9)],
            )
        ),
        ("Midharbor", "Midharbor", 2, 1.0),
        ("midharbor", "Midharbor", 1, 1.0),
        (None, "Midharbor", 1, 0.5),
        (None, None, 1, 0.5),
    )
