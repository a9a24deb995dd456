"""The labels that trips are grouped by."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The miles at which each distance category ends; longer trips are very_long.
DISTANCE_LIMITS = {"short": 2.0, "medium": 10.0, "long": 30.0}

# The first and last hour of each part of the day; all other hours are night.
DAY_PARTS = {"morning_rush": (6, 9), "daytime": (10, 15), "evening_rush": (16, 19)}
TIMES_OF_DAY = (*DAY_PARTS, "night")
RUSH_PERIODS = ("morning_rush", "evening_rush")

# Sunday and Saturday, as ``dayofweek`` numbers them.
WEEKEND_DAYS = (1, 7)

# The payment codes that vendors may send, and the payment and rate codes that reports single out.
PAYMENT_CODES = ("1", "2", "3", "4", "5", "6", "CRD", "CSH", "DIS", "NOC")
PAYMENT_CLASSES = {"card": ("1", "CRD"), "cash": ("2", "CSH")}
RATE_CLASSES = {"standard": ("1",), "airport": ("2", "3")}


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | Column | None = None
) -> Column:
    """The label of the first condition that is true, else ``otherwise``."""
    (label, condition), *others = conditions.items()
    case = F.when(condition, label)
    for label, condition in others:
        case = case.when(condition, label)
    return case.otherwise(otherwise)


def distance_category(miles: Column) -> Column:
    """short, medium, long or very_long; an unknown distance counts as very_long."""
    return first_matching_label(
        {name: miles < end for name, end in DISTANCE_LIMITS.items()}, "very_long"
    )


def time_of_day(hour: Column) -> Column:
    """morning_rush, daytime, evening_rush or night; an unknown hour counts as night."""
    return first_matching_label(
        {name: hour.between(*span) for name, span in DAY_PARTS.items()}, "night"
    )


def day_type(day: Column) -> Column:
    """weekend or weekday for a date; an unknown date counts as a weekday."""
    return first_matching_label(
        {"weekend": F.dayofweek(day).isin(*WEEKEND_DAYS)}, "weekday"
    )


def is_rush_hour(part_of_day: Column) -> Column:
    """Whether a ``time_of_day`` label is one of the two rushes."""
    return part_of_day.isin(*RUSH_PERIODS)


def classify_code(code: Column, classes: Mapping[str, tuple[str, ...]]) -> Column:
    """The class that lists exactly this code, else other."""
    return first_matching_label(
        {name: code.isin(*codes) for name, codes in classes.items()}, "other"
    )
