"""Queries that fit models on a data directory. Data from March 2023 on is held out for testing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.models import demand_forecast, duration, fare, least_squares
from tripmill.operators.reports import FARE_FEATURES_START
from tripmill.queries import dataset
from tripmill.sources.workspace import new_work_folder

HISTORY_START = date(2022, 12, 1)
TEST_START = date(2023, 3, 1)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for the test set with a model trained on January and February 2023."""
    train_trips = dataset.trips(spark, data_dir, FARE_FEATURES_START, TEST_START)
    test_trips = dataset.trips(spark, data_dir, TEST_START)
    return fare.train_and_test(
        train_trips, test_trips, new_work_folder(spark, "fare")
    ).predictions


def eta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations for the test set with a model trained on all earlier trips."""
    train_trips = dataset.trips(spark, data_dir, end=TEST_START)
    test_trips = dataset.trips(spark, data_dir, TEST_START)
    result = duration.train_and_test(
        train_trips, test_trips, new_work_folder(spark, "duration")
    )
    return result.predictions.drop("distance_category", "time_of_day")


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts of each borough's hourly demand for March 2023."""
    hourly = dataset.hourly(spark, data_dir)
    work_dir = new_work_folder(spark, "demand")
    split_dates = HISTORY_START, TEST_START, dataset.SNAPSHOT_DATE
    result = demand_forecast.train_and_test(hourly, *split_dates, work_dir)
    return result.predictions.drop("repeated_trips")


def fare_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated error of four linear fare models, each adding one feature.

    Shows which engineered features improve the model. Uses trips from 2023 onward.
    """
    return least_squares.fare_feature_ablation(
        dataset.trips(spark, data_dir, FARE_FEATURES_START)
    )


def vendor_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each vendor's tariff (base fare, per-mile rate and per-minute rate) to its fares.

    Comparing the fit with the published tariff reveals meters that charge different rates.
    """
    return least_squares.vendor_tariffs(dataset.trips(spark, data_dir))
