"""Trip validation rules. The pickup and dropoff datetimes must already be parsed."""

import operator
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.geo import in_service_area, coordinate_columns

# Data quality thresholds: maximum rejection rate per load and minimum silver-to-bronze row ratio.
MAX_REJECTION_RATE = 0.10
MIN_SILVER_RATIO = 0.90

# Valid trips outside this inclusive range come from faulty meters and distort duration statistics.
PLAUSIBLE_MINUTES = (1, 240)


def _is_positive(col_name: str) -> Column:
    """Return whether a column is positive, excluding NaN, which Spark orders above all numbers."""
    return (F.col(col_name) > 0) & ~F.isnan(col_name)


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


@cache
def _validation_rules() -> dict[str, Column]:
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    return {
        "fare": _is_positive("fare_amount"),
        "distance": _is_positive("trip_distance"),
        "passengers": F.col("passenger_count") > 0,
        "datetime": pickup.isNotNull() & dropoff.isNotNull(),
        "duration": F.coalesce(dropoff > pickup, F.lit(True)),
        "coordinates": in_service_area(*coordinate_columns("pickup"))
        & in_service_area(*coordinate_columns("dropoff")),
    }


def is_valid() -> Column:
    """Return a filter for valid trips. A plain conjunction allows Parquet predicate pushdown."""
    return reduce(operator.and_, _validation_rules().values())


def is_rejected() -> Column:
    """Return the null-safe negation of ``is_valid``, true for exactly the rows it filters out."""
    return _is_not_true(is_valid())


def rule_violations() -> dict[str, Column]:
    """Return a violation flag per rule. The duration rule is skipped if either datetime is null."""
    return {
        name: _is_not_true(condition) for name, condition in _validation_rules().items()
    }


def has_plausible_duration() -> Column:
    """Return a filter for enriched trips whose duration is suitable for statistics and models."""
    return F.col("trip_duration_minutes").between(*PLAUSIBLE_MINUTES)
