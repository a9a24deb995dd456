"""Demand time series: one series of daily trip counts per borough and hour of the day.

The input is hourly demand rows, so a series has at most one row per date. Window partition size
is therefore bounded by the number of dates, not by the number of trips.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmill.functions.clock import date_or_today
from tripmill.functions.exact import round_half_up
from tripmill.schema import HOURLY_DEMAND_KEY

ROLLING_PERIOD = timedelta(days=90)
WEEK = timedelta(days=7)
ANOMALY_DEVIATIONS = 2

_EPOCH = date(1970, 1, 1)


def series_window() -> WindowSpec:
    """Return a window partitioned by borough and hour of the day, ordered by date."""
    return Window.partitionBy("pickup_borough", "pickup_hour").orderBy("pickup_date")


def rolling_demand(hourly: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute lags, rolling mean and stddev, and anomaly flags for the last 90 days, newest first.

    Dates without trips are absent, so lags and window frames count rows rather than days. Their
    lookback is unbounded in time, so the date filter must be applied after the window.
    """
    daily = hourly.groupBy(*HOURLY_DEMAND_KEY).agg(
        F.sum("trip_count").alias("daily_trips")
    )
    return (
        _with_rolling_features(daily)
        .filter(F.col("pickup_date") >= date_or_today(as_of) - ROLLING_PERIOD)
        .orderBy(F.desc("pickup_date"), "pickup_hour", "pickup_borough")
    )


def rolling_demand_calendar(hourly: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute the ``rolling_demand`` features for every hour of the 90 days before ``as_of``.

    Hours without trips are zero-filled, so lags are in calendar days and outages can be flagged.
    """
    end = date_or_today(as_of)
    start = end - ROLLING_PERIOD
    daily = demand_calendar(hourly, start - WEEK, end)
    return _with_rolling_features(daily).filter(F.col("pickup_date") >= start)


def demand_calendar(hourly: DataFrame, start: date, end: date) -> DataFrame:
    """Return zero-filled ``daily_trips`` for every borough and every hour in ``[start, end)``.

    Each observed hour is exploded to fill the gap after it, which takes one pass and no join.
    Out-of-range rows map to the first hour with a count of 0, so their borough still appears.
    """
    first_hour = (start - _EPOCH).days * 24
    last_hour = (end - _EPOCH).days * 24 - 1
    epoch_hour = F.unix_date("pickup_date") * 24 + F.col("pickup_hour")
    in_range = epoch_hour.between(first_hour, last_hour)
    observed = hourly.groupBy(
        "pickup_borough",
        F.when(in_range, epoch_hour).otherwise(first_hour).alias("known_hour"),
    ).agg(F.sum(F.when(in_range, F.col("trip_count")).otherwise(0)).alias("trips"))

    borough_window = Window.partitionBy("pickup_borough").orderBy("known_hour")
    is_earliest = F.row_number().over(borough_window) == 1
    spans = observed.select(
        "*",
        F.when(is_earliest, first_hour)
        .otherwise(F.col("known_hour"))
        .alias("span_start"),
        (F.lead("known_hour", default=last_hour + 1).over(borough_window) - 1).alias(
            "span_end"
        ),
    )
    hour = F.col("epoch_hour")
    return spans.withColumn(
        "epoch_hour", F.explode(F.sequence("span_start", "span_end"))
    ).select(
        F.date_from_unix_date(F.floor(hour / 24).cast("int")).alias("pickup_date"),
        F.pmod(hour, 24).alias("pickup_hour"),
        "pickup_borough",
        F.when(hour == F.col("known_hour"), F.col("trips"))
        .otherwise(0)
        .alias("daily_trips"),
    )


def _with_rolling_features(daily: DataFrame) -> DataFrame:
    window_7d = series_window().rowsBetween(-6, Window.currentRow)
    return daily.select(
        *HOURLY_DEMAND_KEY,
        "daily_trips",
        F.lag("daily_trips", 1).over(series_window()).alias("trips_lag_1d"),
        F.lag("daily_trips", 7).over(series_window()).alias("trips_lag_7d"),
        round_half_up(F.avg("daily_trips").over(window_7d), 2).alias("rolling_7d_avg"),
        round_half_up(F.stddev_samp("daily_trips").over(window_7d), 2).alias(
            "rolling_7d_stddev"
        ),
        _is_anomaly(window_7d).alias("is_demand_anomaly"),
    )


def _is_anomaly(window: WindowSpec) -> Column:
    """Flag counts more than two sample standard deviations from the window mean.

    Small counts often lie exactly on the threshold, where floating-point error could flip the
    result. The inequality is therefore squared and cross-multiplied to use only integer arithmetic.
    """
    trips = F.col("daily_trips").cast("decimal(12,0)")
    n = F.count("*").over(window).cast("decimal(1,0)")
    total = F.sum("daily_trips").over(window).cast("decimal(13,0)")
    scaled_var = n * F.sum(trips * trips).over(window) - total * total
    scaled_deviation = n * trips - total
    return (
        scaled_deviation * scaled_deviation * (n - 1)
        > scaled_var * n * ANOMALY_DEVIATIONS**2
    )


def baseline_forecasts(count_col: str = "daily_trips") -> dict[str, Column]:
    """Build naive forecasts of ``count_col`` on a demand calendar, using only earlier days."""
    return {
        "previous_day": F.lag(count_col, 1).over(series_window()).cast("double"),
        "previous_week": F.lag(count_col, 7).over(series_window()).cast("double"),
        "mean_7d": F.avg(count_col).over(series_window().rowsBetween(-7, -1)),
    }


def forecast_backtest(hourly: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute error metrics per naive forecast and borough over every hour of the last 90 days."""
    end = date_or_today(as_of)
    start = end - ROLLING_PERIOD
    forecasts = baseline_forecasts()
    abs_error = F.abs(F.col("forecast") - F.col("daily_trips"))
    return (
        demand_calendar(hourly, start - WEEK, end)
        .withColumns(forecasts)
        .filter(F.col("pickup_date") >= start)
        .unpivot(
            ["pickup_borough", "daily_trips"], list(forecasts), "method", "forecast"
        )
        .groupBy("pickup_borough", "method")
        .agg(
            F.sum("daily_trips").alias("actual_trips"),
            F.avg(abs_error).alias("mae"),
            F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
            F.try_divide(F.sum(abs_error), F.sum("daily_trips")).alias("wape"),
        )
    )
