"""Day-ahead forecasting of hourly demand per borough."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmill.functions.categories import day_type
from tripmill.functions.exact import round_half_up
from tripmill.models.regression import HeldOutTest
from tripmill.operators.demand import WEEK, demand_calendar, baseline_forecasts
from tripmill.schema import HOURLY_DEMAND_KEY
from tripmill.sources.workspace import materialize

_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class RobustWeights:
    """Sample weights that downweight outlier days in the averages and the fit.

    Demand values are never modified. A day has weight 1 up to a limit of ``factor`` times its
    reference demand plus ``margin`` trips, and ``(limit / demand) ** 2`` above it. The reference is
    the maximum of the previous day, the same day last week and the 90th percentile of the training
    days. Weekly peaks therefore keep full weight, as does a level shift from its second day, while
    a one-off spike does not carry into later forecasts. An infinite margin disables downweighting,
    giving plain least squares.
    """

    factor: float = 2.0
    margin: float = 5.0

    def column(self, test_start: date) -> Column:
        """Return the sample weight for each row of a demand calendar."""
        training_trips = F.when(F.col("pickup_date") < test_start, F.col("daily_trips"))
        training_p90 = F.percentile(training_trips, 0.9).over(_series_window())
        lags = baseline_forecasts()
        reference_demand = F.greatest(
            training_p90, lags["previous_day"], lags["previous_week"]
        )
        ratio = F.try_divide(
            reference_demand * self.factor + self.margin, "daily_trips"
        )
        return F.least(ratio * ratio, F.lit(1.0))


def _series_window(*extra_keys: Column) -> WindowSpec:
    return Window.partitionBy("pickup_borough", "pickup_hour", *extra_keys)


def _history_window(
    *extra_keys: Column, first: int = Window.unboundedPreceding, last: int = -1
) -> WindowSpec:
    return _series_window(*extra_keys).orderBy("pickup_date").rowsBetween(first, last)


def forecast_demand(
    hourly: DataFrame,
    start: date,
    test_start: date,
    end: date,
    weights: RobustWeights = RobustWeights(),
) -> DataFrame:
    """Forecast demand for every borough and hour from ``test_start`` to ``end`` (exclusive).

    The baseline is the weighted historical mean for the same weekday. A ridge regression predicts
    the residual from the differences between that baseline and the means of other lookback windows.
    It is fitted to actual demand from ``start`` to ``test_start`` (exclusive), so no forecast uses
    data from its own date or later.
    """
    same_weekday = _history_window(F.dayofweek("pickup_date"))
    lookbacks = {
        "previous_day": _history_window(first=-1),
        "previous_week": _history_window(first=-7, last=-7),
        "last_7_days": _history_window(first=-7),
        "same_day_type": _history_window(day_type(F.col("pickup_date"))),
        "all_days": _history_window(),
    }
    trips = F.col("daily_trips")
    weight = F.col("weight")
    baseline = F.col("usual")

    def weighted_mean(window: WindowSpec) -> Column:
        return F.sum(trips * weight).over(window) / F.sum(weight).over(window)

    def capped_weight(window: WindowSpec) -> Column:
        return F.least(F.sum(weight).over(window), F.lit(1.0))

    features = {
        f"{name}_lead": (weighted_mean(window) - baseline) * capped_weight(window)
        for name, window in lookbacks.items()
    }
    seasonal_naive = baseline_forecasts()["previous_week"]
    features_df = materialize(
        demand_calendar(hourly, start, end)
        .withColumns(
            {"weight": weights.column(test_start), "repeated_trips": seasonal_naive}
        )
        .withColumns(
            {
                "usual": weighted_mean(same_weekday),
                "any_day": weighted_mean(lookbacks["all_days"]),
            }
        )
        .withColumns(
            {
                **features,
                "label": trips - baseline,
                "fit_weight": weight * capped_weight(same_weekday),
            }
        )
        .filter(F.col("pickup_date") >= start + WEEK)
    )
    # Series with no prior demand carry no signal, and would let a borough that first appears later
    # influence the fit.
    training = features_df.filter(
        (F.col("pickup_date") < test_start) & (F.col("any_day") > 0)
    )
    holdout = features_df.filter(F.col("pickup_date") >= test_start)

    if training.isEmpty():
        predictions = holdout.withColumn("prediction", F.col("last_7_days_lead"))
    else:
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            GeneralizedLinearRegression(
                regParam=_RIDGE_PENALTY, weightCol="fit_weight"
            ),
        ]
        predictions = Pipeline(stages=stages).fit(training).transform(holdout)

    forecast = F.greatest(baseline + F.col("prediction"), F.lit(0.0))
    return predictions.select(
        *HOURLY_DEMAND_KEY,
        F.col("daily_trips").alias("actual_trips"),
        F.when(F.col("any_day") > 0, round_half_up(forecast, 3))
        .otherwise(0.0)
        .alias("predicted_trips"),
        "repeated_trips",
    )


def train_and_test(
    hourly: DataFrame, start: date, test_start: date, end: date, folder: str
) -> HeldOutTest:
    """Save forecasts to a new ``folder``, with the model and 7-day seasonal naive RMSEs."""
    return HeldOutTest.store(
        forecast_demand(hourly, start, test_start, end), _error_metrics, folder
    )


def _error_metrics(forecasts: DataFrame) -> DataFrame:
    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_trips")) ** 2))

    return forecasts.agg(
        rmse("predicted_trips").alias("model_rmse"),
        rmse("repeated_trips").alias("repeat_rmse"),
    )
