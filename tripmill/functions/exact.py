"""Sums, means and rounding with decimal semantics for double columns.

Floating-point sums depend on row order, so a mean of exactly 14.925 can round to 14.92 in one run
and 14.93 in the next. These helpers use fixed-point arithmetic instead: amounts are scaled to
integer millionths, which doubles add exactly, so results are independent of partitioning and
batching. Unlike decimal columns, this keeps aggregation on primitive values, cannot raise overflow
errors, and propagates NaN and infinity without failing the job.

Sums of whole cents are exact up to about 10**11 dollars per group; larger sums have ordinary
floating-point precision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1e6

# ``rint`` rounds half to even. Increasing the magnitude by a few ULPs first makes ties round
# away from zero without moving any other value across a rounding boundary.
_HALF_UP_FACTOR = 1 + 2**-50

# Relative tolerance within which a double is treated as equal to a decimal value.
_FLOAT_TOLERANCE = 1e-14


def to_millionths(amount: Column | str) -> Column:
    """Scale an amount to millionths. Amounts with up to six decimal places give integer values."""
    scaled = (F.col(amount) if isinstance(amount, str) else amount) * MILLION
    rounded = F.rint(scaled)
    return F.when(
        F.abs(scaled - rounded) <= F.abs(scaled) * _FLOAT_TOLERANCE, rounded
    ).otherwise(scaled)


def round_half_up(value: Column, places: int) -> Column:
    """Round to ``places`` decimals with ties away from zero, normalising -0.0 to 0.0."""
    scale = 10.0**places
    scaled = value * scale
    # Skip the half-up adjustment for integer values, as it could push large ones to the next integer.
    adjusted_scale = F.when(scaled == F.rint(scaled), scale).otherwise(
        scale * _HALF_UP_FACTOR
    )
    return F.rint(value * adjusted_scale) / scale + 0.0


def exact_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts without accumulating floating-point error."""
    return F.sum(to_millionths(amount)) / MILLION


def exact_mean(amount: Column | str) -> Column:
    """Average the non-null amounts without accumulating floating-point error."""
    return F.avg(to_millionths(amount)) / MILLION


def rounded_sum(amount: Column | str, places: int = 2) -> Column:
    """Sum the non-null amounts and round to ``places`` decimals."""
    return round_half_up(exact_sum(amount), places)


def rounded_mean(amount: Column | str, places: int = 2) -> Column:
    """Average the non-null amounts and round to ``places`` decimals."""
    return round_half_up(exact_mean(amount), places)
