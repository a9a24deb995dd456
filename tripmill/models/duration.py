"""Trip duration prediction from features available at pickup."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.validity import PLAUSIBLE_MINUTES, has_plausible_duration
from tripmill.models.regression import (
    FeatureLimits,
    HeldOutTest,
    TripRegression,
    clamp_sql,
    predict,
)


def duration_regression(limits: FeatureLimits = FeatureLimits()) -> TripRegression:
    """Build a regression on log duration, since traffic and location effects are multiplicative.

    The log transform also targets the median rather than the mean, which keeps absolute error low.
    """
    miles = clamp_sql("trip_distance", limits.min_miles, limits.max_miles)
    return TripRegression(
        numbers={
            "log_miles": f"ln({miles})",
            "log_miles_beyond_first": f"log1p({miles})",
        },
        categories={
            "part_of_week": "concat(day_type, time_of_day)",
            "hour_of_week": "concat(day_type, pickup_hour)",
            "origin": "pickup_borough",
            "destination": "dropoff_borough",
        },
        label="ln(trip_duration_minutes)",
        prediction=f"{clamp_sql('exp(prediction)', *PLAUSIBLE_MINUTES)} AS predicted_minutes",
    )


def train_duration_model(
    training: DataFrame, model_path: str, **options
) -> PipelineModel | None:
    """Fit ``duration_regression(**options)`` on trips with plausible durations and save the model.

    Returns None if there are no such trips.
    """
    model = duration_regression(**options).fit(
        training.filter(has_plausible_duration())
    )
    if model is not None:
        model.save(model_path)
    return model


def train_and_test(
    training: DataFrame, holdout: DataFrame, folder: str, **options
) -> HeldOutTest:
    """Train, evaluate on later ``holdout`` trips and save model and results to a new ``folder``."""
    model = train_duration_model(training, f"{folder}/model", **options)
    actual = F.col("trip_duration_minutes").alias("actual_minutes")
    columns = ["trip_id", "pickup_datetime", "distance_category", "time_of_day", actual]
    valid_holdout = holdout.filter(has_plausible_duration())
    predictions = predict(model, valid_holdout, columns, "predicted_minutes")
    return HeldOutTest.store(predictions, _error_metrics, folder)


def _error_metrics(predictions: DataFrame) -> DataFrame:
    abs_error = F.abs(F.col("predicted_minutes") - F.col("actual_minutes"))
    return predictions.groupBy("distance_category", "time_of_day").agg(
        F.count("*").alias("trip_count"), F.avg(abs_error).alias("mae")
    )
