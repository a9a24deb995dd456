"""Standard reports and demand time series over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import demand, gold, reports
from tripmill.queries import dataset
from tripmill.queries.dataset import SNAPSHOT_DATE


def busiest_zones(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Rank boroughs by pickups over the last 30 days."""
    recent_demand = dataset.hourly(
        spark, data_dir, as_of - reports.BUSIEST_ZONES_PERIOD
    )
    return reports.busiest_zones(recent_demand, as_of)


def _hourly_and_surge(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    trips = dataset.trips(spark, data_dir)
    return gold.hourly_demand(trips), gold.surge_analysis(trips)


def revenue_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, fares and surge by time of day, in the report's established format.

    This format counts every trip under both weekday and weekend, so its rows must not be summed.
    """
    return reports.revenue_by_time_of_day(*_hourly_and_surge(spark, data_dir))


def revenue_by_time_of_day_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, fares and surge by time of day and day type.

    Each trip is counted once, so use this version to compare earnings across shifts.
    """
    return reports.revenue_by_time_of_day_matched(*_hourly_and_surge(spark, data_dir))


def duration_distribution(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return last week's trip duration percentiles by trip length and time of day.

    Serves as a benchmark for quoted ETAs.
    """
    recent_trips = dataset.trips(spark, data_dir, as_of - reports.DURATION_PERIOD)
    return reports.duration_distribution(recent_trips, as_of)


def fare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare model's features and target for every valid trip from 2023 onward."""
    return reports.fare_features(
        dataset.trips(spark, data_dir, reports.FARE_FEATURES_START)
    )


def rolling_demand(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return lags, rolling statistics and anomalies for hours with demand in the last 90 days."""
    return demand.rolling_demand(dataset.hourly(spark, data_dir), as_of)


def rolling_demand_calendar(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return lags, rolling statistics and anomalies for every hour of the last 90 days."""
    return demand.rolling_demand_calendar(dataset.hourly(spark, data_dir), as_of)


def demand_forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Backtest three naive demand forecasts and return their errors by borough.

    The best one is the baseline that a trained model has to beat.
    """
    return demand.forecast_backtest(dataset.hourly(spark, data_dir), as_of)
