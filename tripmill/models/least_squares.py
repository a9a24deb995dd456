"""Batched linear regressions of the fare, solved from moments computed in a single aggregation.

A least-squares fit needs only means and covariances. Spark's aggregates for those are numerically
stable and merge across partitions, so a group's trips never have to be shuffled to one task.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.trips import (
    miles_per_minute,
    is_rush_hour_pickup,
    is_intra_borough,
)
from tripmill.functions.validity import has_plausible_duration

MIN_TARIFF_TRIPS = 20
MAX_TARIFF_COLLINEARITY = 0.9999
FOLDS = 3

# A feature is collinear if the intercept and the preceding features leave less than this fraction
# of its mean square unexplained; the fit then has no unique solution.
_EPSILON = 1e-12


def _varies(column: Column) -> Column:
    return F.min(column) < F.max(column)


def vendor_tariffs(trips: DataFrame) -> DataFrame:
    """Fit each vendor's base fare, per-mile rate and per-minute rate, and report the RMSE.

    All four are null for a vendor with too few trips, or whose distance and duration are constant
    or collinear. Trips with an implausible duration or a null vendor are excluded.
    """
    miles, minutes, fare = map(
        F.col, ("trip_distance", "trip_duration_minutes", "fare_amount")
    )
    var_miles = F.var_pop(miles)
    var_minutes = F.var_pop(minutes)
    cov = F.covar_pop(miles, minutes)
    cov_miles_fare = F.covar_pop(miles, fare)
    cov_minutes_fare = F.covar_pop(minutes, fare)

    determinant = var_miles * var_minutes - cov * cov
    per_mile = F.try_divide(
        cov_miles_fare * var_minutes - cov_minutes_fare * cov, determinant
    )
    per_minute = F.try_divide(
        cov_minutes_fare * var_miles - cov_miles_fare * cov, determinant
    )
    residual_var = (
        F.var_pop(fare) - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    estimates = {
        "base_fare": F.avg(fare)
        - per_mile * F.avg(miles)
        - per_minute * F.avg(minutes),
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": F.sqrt(F.greatest(residual_var, F.lit(0.0))),
    }
    is_valid_fit = (
        (F.count("*") >= MIN_TARIFF_TRIPS)
        & _varies(miles)
        & _varies(minutes)
        & (cov * cov <= var_miles * var_minutes * MAX_TARIFF_COLLINEARITY)
    )
    return (
        trips.filter(has_plausible_duration() & F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("trip_count"),
            *(
                F.when(is_valid_fit, value).alias(name)
                for name, value in estimates.items()
            ),
        )
    )


def fare_feature_ablation(trips: DataFrame) -> DataFrame:
    """Cross-validate nested linear fare models, adding one feature at a time.

    Feature set 1 is the distance; 2 adds the speed, capped at one mile per minute; 3 the rush-hour
    flag; 4 the intra-borough flag. A trip's fold is its day of the month modulo 3. ``rmse`` and
    ``r2`` are null where they are undefined or the fit has no unique solution.
    """
    features = {
        "miles": F.col("trip_distance"),
        "speed": F.least(miles_per_minute(), F.lit(1.0)),
        "rush": is_rush_hour_pickup().cast("double"),
        "local": is_intra_borough().cast("double"),
    }
    variables = {**features, "fare": F.col("fare_amount")}
    cols = list(variables)
    features_df = trips.withColumns({**variables, "fold": F.col("pickup_day") % FOLDS})

    folds = _train_and_test_moments(_fold_moments(features_df, cols), cols)
    for index, feature in enumerate(features):
        folds = _residualize_on_feature(folds, feature, cols[index + 1 :])

    errors = F.posexplode(F.array(*(f"error_with_{name}" for name in features)))
    mse = F.when(F.col("error") < 0, 0.0).otherwise(F.col("error"))
    return folds.select("*", errors.alias("position", "error")).select(
        (F.col("position") + 1).alias("feature_set"),
        "fold",
        F.col("trips").alias("test_trips"),
        F.sqrt(mse).alias("rmse"),
        F.when(F.col("fare_varies"), 1 - F.try_divide(mse, F.col("fare_fare"))).alias(
            "r2"
        ),
    )


def _fold_moments(trips: DataFrame, cols: list[str]) -> DataFrame:
    """Compute the means and covariances ``<a>_<b>`` per fold, keeping a row for empty folds."""
    all_folds = trips.sparkSession.range(FOLDS, numPartitions=1).select(
        F.col("id").cast("int").alias("fold")
    )
    padded = trips.select("fold", *cols).unionByName(
        all_folds, allowMissingColumns=True
    )
    return padded.groupBy("fold").agg(
        F.count("fare").alias("trips"),
        _varies(F.col("fare")).alias("fare_varies"),
        *(F.avg(name).alias(name) for name in cols),
        *(
            F.covar_pop(a, b).alias(f"{a}_{b}")
            for a, b in combinations_with_replacement(cols, 2)
        ),
    )


def _train_and_test_moments(folds: DataFrame, cols: list[str]) -> DataFrame:
    """Compute second moments about the training means, with one row per held-out fold.

    ``train_<a>_<b>`` is computed over the other folds, and ``test_<a>_<b>`` over the held-out fold.
    """
    splits = folds.withColumn(
        "held_out", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))
    )
    window = Window.partitionBy("held_out")
    is_test = F.col("fold") == F.col("held_out")
    weight = F.when(~is_test, F.col("trips"))
    splits = splits.withColumn(
        "share", F.try_divide(weight, F.sum(weight).over(window))
    )

    def train_mean(value: Column) -> Column:
        return F.sum(value * F.col("share"))

    def test_value(value: Column) -> Column:
        return F.max(F.when(is_test, value))

    offsets = {
        f"shift_{name}": F.col(name) - train_mean(F.col(name)).over(window)
        for name in cols
    }
    moments = {
        f"{a}_{b}": F.col(f"{a}_{b}") + F.col(f"shift_{a}") * F.col(f"shift_{b}")
        for a, b in combinations_with_replacement(cols, 2)
    }
    mean_squares = {name: F.col(f"{name}_{name}") + F.col(name) ** 2 for name in cols}
    return (
        splits.withColumns(offsets)
        .groupBy("held_out")
        .agg(
            *(
                test_value(F.col(col)).alias(col)
                for col in ("trips", "fare_varies", "fare_fare")
            ),
            *(
                train_mean(value).alias(f"size_{name}")
                for name, value in mean_squares.items()
            ),
            *(
                train_mean(value).alias(f"train_{pair}")
                for pair, value in moments.items()
            ),
            *(
                test_value(value).alias(f"test_{pair}")
                for pair, value in moments.items()
            ),
        )
        .withColumnRenamed("held_out", "fold")
    )


def _residualize_on_feature(
    folds: DataFrame, feature: str, target_cols: list[str]
) -> DataFrame:
    """Regress ``target_cols`` on ``feature`` and replace their moments with those of the residuals.

    Slopes are estimated from the training moments and applied to both train and test. The fare is
    then residualized on all features so far, so its test moment is the mean squared error.
    """
    variance = F.col(f"train_{feature}_{feature}")
    safe_variance = F.when(variance > F.col(f"size_{feature}") * _EPSILON, variance)
    slopes = {
        name: F.col(f"train_{feature}_{name}") / safe_variance for name in target_cols
    }
    residuals = {
        f"{split}_{a}_{b}": F.col(f"{split}_{a}_{b}")
        - slopes[a] * F.col(f"{split}_{feature}_{b}")
        - slopes[b] * F.col(f"{split}_{feature}_{a}")
        + slopes[a] * slopes[b] * F.col(f"{split}_{feature}_{feature}")
        for split in ("train", "test")
        for a, b in combinations_with_replacement(target_cols, 2)
    }
    return folds.withColumns(
        {**residuals, f"error_with_{feature}": residuals["test_fare_fare"]}
    )
