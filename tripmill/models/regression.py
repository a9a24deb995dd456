"""Shared MLlib pipeline and persisted holdout evaluation for the per-trip models."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_HASHED_FEATURES = 512
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class FeatureLimits:
    """Bounds for clamping features, since extreme outliers can pass validation.

    Clamping does not drop trips or modify labels.

    Attributes:
        min_miles: Minimum distance before the duration model's log transform.
        max_miles: Maximum distance in both models.
        min_speed: Minimum speed (miles per minute) the fare model uses to derive metered minutes.
        max_speed: Maximum speed for the same calculation.
    """

    min_miles: float = 0.05
    max_miles: float = 500.0
    min_speed: float = 0.08
    max_speed: float = 1.0


def clamp_sql(expression: str, low: float, high: float) -> str:
    """Build SQL that clamps ``expression`` to ``[low, high]``. Either bound may be infinite."""
    return f"least(greatest({expression}, double('{low}')), double('{high}'))"


@dataclass(frozen=True)
class TripRegression:
    """A ridge regression over trips, defined by SQL expressions so the full pipeline can be saved.

    ``categories`` are hashed rather than indexed. Hashing needs no pass to build a vocabulary,
    keeps the model size fixed regardless of cardinality, and handles null and unseen values.
    The normal equations are accumulated in one pass over the training data; ``LinearRegression``
    would need a second pass for its summary.
    """

    numbers: Mapping[str, str]
    categories: Mapping[str, str]
    label: str
    prediction: str
    weight: str = "1.0"

    def fit(self, train_df: DataFrame) -> PipelineModel | None:
        """Fit the pipeline, or return None if no training row has a positive weight."""
        label_and_weight = {"label": F.expr(self.label), "weight": F.expr(self.weight)}
        # An infinite label has zero weight, but would still turn the sums into NaN.
        train_df = train_df.withColumns(label_and_weight).filter(F.col("weight") > 0)
        if train_df.isEmpty():
            return None
        features = {**self.numbers, **self.categories}
        feature_sql = ", ".join(
            f"{expression} AS {name}" for name, expression in features.items()
        )
        stages = [
            SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
            FeatureHasher(
                inputCols=list(self.categories),
                outputCol="hashed",
                numFeatures=_HASHED_FEATURES,
            ),
            VectorAssembler(inputCols=[*self.numbers, "hashed"], outputCol="features"),
            GeneralizedLinearRegression(regParam=_RIDGE_PENALTY, weightCol="weight"),
            SQLTransformer(statement=f"SELECT *, {self.prediction} FROM __THIS__"),
        ]
        return Pipeline(stages=stages).fit(train_df)


@dataclass(frozen=True)
class HeldOutTest:
    """A model's predictions and error metrics on a holdout set."""

    predictions: DataFrame
    errors: DataFrame

    @classmethod
    def store(
        cls,
        predictions: DataFrame,
        evaluate: Callable[[DataFrame], DataFrame],
        folder: str,
    ) -> "HeldOutTest":
        """Write ``predictions`` and the small ``errors`` table to ``folder``; log the errors."""

        def write_and_reload(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{folder}/{name}")
            return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

        predictions = write_and_reload(predictions, "predictions")
        errors = write_and_reload(evaluate(predictions), "errors")
        for row in errors.collect():
            log.info("Held-out errors in %s: %s", folder, row.asDict())
        return cls(predictions, errors)


def predict(
    model: PipelineModel | None,
    trips: DataFrame,
    columns: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Score trips and return ``columns`` and ``output_col``; empty if ``model`` is None."""
    if model is None:
        return trips.select(
            *columns, F.lit(None).cast("double").alias(output_col)
        ).filter("false")
    return model.transform(trips).select(*columns, output_col)
