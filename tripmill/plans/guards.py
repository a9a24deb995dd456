"""Data quality checks that fail a run when the data is not fit to publish."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.validity import MAX_REJECTION_RATE, MIN_SILVER_RATIO
from tripmill.operators.quality import layer_validation
from tripmill.sources.layers import bronze_table, silver_table


class DataQualityError(ValueError):
    """A data quality check failed. Retrying on the same data will not help."""


class RejectionRateError(DataQualityError):
    """Too many bronze rows are invalid."""


class LayerValidationError(DataQualityError):
    """The silver row count is too low relative to bronze."""


def check_rejection_rate(
    total: int, rejected: int, max_rate: float = MAX_REJECTION_RATE
) -> None:
    """Raise if the rejection rate exceeds ``max_rate``. Empty input passes the check."""
    if total and rejected / total > max_rate:
        raise RejectionRateError(
            f"Rejection rate too high: {rejected} of {total} rows are invalid, "
            f"and at most {max_rate:.0%} may be"
        )


def measure_layers(
    spark: SparkSession, bronze_path: str, silver_path: str
) -> DataFrame:
    """Return the single-row ``layer_validation`` result for the bronze and silver tables."""
    bronze = bronze_table(spark, bronze_path)
    silver = silver_table(spark, silver_path)
    return layer_validation(bronze.read_or_empty(), silver.read_or_empty())


def validate_layers(spark: SparkSession, bronze_path: str, silver_path: str) -> None:
    """Raise with the failure reason if silver is empty or has under 90% of the bronze rows."""
    result = measure_layers(spark, bronze_path, silver_path).first()
    if result.status != "ok":
        raise LayerValidationError(
            f"{result.status}: silver holds {result.silver_count} rows for {result.bronze_count} "
            f"in bronze, and must hold at least {MIN_SILVER_RATIO:.0%}"
        )
