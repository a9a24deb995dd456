"""Trip fare prediction from distance, speed, time and borough features."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.categories import TIMES_OF_DAY
from tripmill.models.regression import (
    FeatureLimits,
    HeldOutTest,
    TripRegression,
    clamp_sql,
    predict,
)
from tripmill.operators.reports import with_fare_features


def fare_regression(
    limits: FeatureLimits = FeatureLimits(),
    credible_base: float = 150.0,
    credible_per_mile: float = 25.0,
) -> TripRegression:
    """Build a regression of metered fare on miles and minutes, with rates varying by time of week.

    The label is the unclipped fare. Fares above a threshold of ``credible_base`` plus
    ``credible_per_mile`` dollars per mile are downweighted by ``(threshold / fare) ** 2``, so a few
    outliers from faulty meters cannot dominate the fit.
    """
    miles = clamp_sql("trip_distance", 0, limits.max_miles)
    speed = clamp_sql("speed_miles_per_min", limits.min_speed, limits.max_speed)
    outlier_threshold = (
        f"(double('{credible_base}') + double('{credible_per_mile}') * {miles})"
    )
    return TripRegression(
        numbers={
            "miles": miles,
            "root_miles": "sqrt(miles)",
            "minutes": f"miles / {speed}",
            **{
                f"miles_{day}_{period}": f"int(day_type = '{day}' AND time_of_day = '{period}') * miles"
                for day in ("weekday", "weekend")
                for period in TIMES_OF_DAY
            },
        },
        categories={
            "hour_of_week": "concat(day_type, pickup_hour)",
            "origin": "pickup_borough",
            "is_local": "string(same_borough)",
        },
        label="target_fare",
        # Also downweight long trips, whose higher fare variance would otherwise dominate the fit.
        weight=f"least(pow({outlier_threshold} / target_fare, 2), 1) / (1 + trip_distance)",
        prediction="greatest(prediction, 0) AS predicted_fare",
    )


def train_fare_model(
    training: DataFrame, model_path: str, **options
) -> PipelineModel | None:
    """Fit ``fare_regression(**options)`` and save the model with its feature encoders.

    Returns None if there are no training trips.
    """
    model = fare_regression(**options).fit(with_fare_features(training))
    if model is not None:
        model.save(model_path)
    return model


def predict_fares(model: PipelineModel | None, trips: DataFrame) -> DataFrame:
    """Return the actual and predicted fare for each valid trip. Supports streaming DataFrames."""
    columns = ["trip_id", "pickup_datetime", "fare_amount"]
    return predict(model, with_fare_features(trips), columns, "predicted_fare")


def train_and_test(
    training: DataFrame, holdout: DataFrame, folder: str, **options
) -> HeldOutTest:
    """Train, evaluate on later ``holdout`` trips and save model and results to a new ``folder``."""
    model = train_fare_model(training, f"{folder}/model", **options)
    predictions = predict_fares(model, holdout).withColumnRenamed(
        "fare_amount", "target_fare"
    )
    return HeldOutTest.store(predictions, _error_metrics, folder)


def _error_metrics(predictions: DataFrame) -> DataFrame:
    error = F.col("predicted_fare") - F.col("target_fare")
    return predictions.agg(
        F.count("*").alias("trip_count"),
        (1 - F.try_divide(F.avg(error * error), F.var_pop("target_fare"))).alias("r2"),
        F.avg(F.abs(error)).alias("mae"),
    )
