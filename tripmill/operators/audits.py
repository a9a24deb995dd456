"""Data quality audits of what validation misses: bad codes, labels, duplicates and values."""

import operator
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill import schema
from tripmill.functions.categories import PAYMENT_CODES, first_matching_label
from tripmill.functions.clock import DAY, seconds_between
from tripmill.functions.digests import row_digest
from tripmill.functions.exact import round_half_up, rounded_sum
from tripmill.functions.geo import Grid
from tripmill.functions.lines import is_blank
from tripmill.functions.trips import miles_per_minute
from tripmill.functions.validity import has_plausible_duration
from tripmill.operators.joins import join_group_figures

# A valid trip that exceeds these thresholds indicates a faulty meter or clock.
MAX_PLAUSIBLE_AGE_DAYS = 365
MAX_MILES_PER_MINUTE = 2
MAX_PASSENGERS = 9

LABEL_GRID = Grid(100)


def payment_code_audit(bronze: DataFrame) -> DataFrame:
    """Count and classify each vendor's payment codes as declared, fixable, unknown or missing.

    A code is fixable if it differs from a declared one only by surrounding spaces or ASCII case.
    """
    code = F.col("payment_type")
    normalized_code = F.translate(
        F.trim(code), string.ascii_lowercase, string.ascii_uppercase
    )
    status_conditions = {
        "missing": code.isNull(),
        "declared": code.isin(*PAYMENT_CODES),
        "fixable": normalized_code.isin(*PAYMENT_CODES),
    }
    code_counts = bronze.groupBy("vendor_id", "payment_type").agg(
        F.count("*").alias("row_count")
    )
    vendor_row_count = F.sum("row_count").over(Window.partitionBy("vendor_id"))
    return code_counts.select(
        "vendor_id",
        "payment_type",
        first_matching_label(status_conditions, "unknown").alias("code_status"),
        "row_count",
        (F.col("row_count") / vendor_row_count).alias("share_of_vendor"),
    )


def column_profile(bronze: DataFrame) -> DataFrame:
    """Compute the null, blank and exact distinct counts and the range of each trip column.

    For numeric columns, NaN counts as blank and is excluded from the range. For string columns, the
    range is over lengths. Each column is read once and pre-aggregated by value before the shuffle.
    """
    string_cols = [field.name for field in schema.TRIP if field.dataType == schema.TEXT]
    numeric_cols = [name for name in schema.TRIP_COLUMNS if name not in string_cols]
    is_nan = F.isnan("value")
    return _profile_columns(
        bronze, string_cols, is_blank("value"), F.length("value")
    ).union(
        _profile_columns(bronze, numeric_cols, is_nan, F.when(~is_nan, F.col("value")))
    )


def _profile_columns(
    rows: DataFrame, names: list[str], blank: Column, extent: Column
) -> DataFrame:
    """Profile a group of columns with compatible types.

    ``blank`` is the predicate for blank values and ``extent`` is the expression whose min and max
    are reported. Both refer to the unpivoted ``value`` column.
    """
    unpivoted = rows.select(F.posexplode(F.array(*names)).alias("position", "value"))
    # Add a placeholder row per column so that every column is reported even for an empty table.
    placeholders = rows.sparkSession.range(len(names), numPartitions=1).toDF("position")
    value_counts = (
        unpivoted.groupBy("position", "value")
        .count()
        .unionByName(placeholders, allowMissingColumns=True)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    column_stats = value_counts.groupBy("position").agg(
        F.lit(names)[F.col("position")].alias("column_name"),
        count_rows_where(F.lit(True)).alias("row_count"),
        count_rows_where(F.isnull("value")).alias("null_count"),
        count_rows_where(blank).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.min(extent).cast("double").alias("min_value"),
        F.max(extent).cast("double").alias("max_value"),
    )
    return column_stats.drop("position")


def duplicate_trip_audit(bronze: DataFrame) -> DataFrame:
    """Report duplicate trip ids. A ``version_count`` of 1 means the trip was resent unchanged.

    Duplicates are detected from the id column alone. Rows are reduced to a content hash before
    the join and shuffled by that hash, which avoids skew even for a placeholder id.
    """
    duplicate_ids = (
        bronze.filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    versions = bronze.select(
        "trip_id", row_digest(schema.TRIP_COLUMNS), "source_file", "ingested_at"
    )
    return (
        join_group_figures(versions, duplicate_ids, ["trip_id"], size="copies")
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("digest").alias("version_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def charge_mismatch_audit(trips: DataFrame) -> DataFrame:
    """Report revenue lost per vendor to totals that are missing or below fare + tip + tolls.

    A higher total is fine, since surcharges are not itemized.
    """

    def to_cents(name: str) -> Column:
        return round_half_up(F.zeroifnull(name) * 100, 0)

    shortfall = (
        to_cents("fare_amount")
        + to_cents("tip_amount")
        + to_cents("tolls_amount")
        - to_cents("total_amount")
    )
    charges = trips.select(
        "vendor_id", F.isnull("total_amount").alias("missing"), shortfall.alias("gap")
    )
    is_missing = F.col("missing")
    has_shortfall = F.col("gap") > 0
    return charges.groupBy("vendor_id").agg(
        F.count("*").alias("trip_count"),
        F.count_if(is_missing).alias("missing_total_trips"),
        F.count_if(~is_missing & has_shortfall).alias("short_total_trips"),
        (
            F.sum(F.when(is_missing | has_shortfall, F.col("gap")).otherwise(0)) / 100
        ).alias("shortfall"),
    )


def implausible_trip_audit(trips: DataFrame) -> DataFrame:
    """Report the count and revenue of valid trips that fail plausibility checks, per vendor.

    A trip may fail several checks; ``implausible_trips`` counts it once.
    """
    age_seconds = seconds_between("pickup_datetime", "ingested_at")
    anomaly_conditions = {
        "wrong_clock_trips": ~age_seconds.between(0, MAX_PLAUSIBLE_AGE_DAYS * DAY),
        "odd_duration_trips": ~has_plausible_duration(),
        "too_fast_trips": miles_per_minute() > MAX_MILES_PER_MINUTE,
        "overfull_trips": F.col("passenger_count") > MAX_PASSENGERS,
    }
    is_implausible = reduce(operator.or_, anomaly_conditions.values())
    revenue = rounded_sum(F.when(is_implausible, F.col("total_amount")))
    return trips.groupBy("vendor_id").agg(
        F.count("*").alias("trip_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in anomaly_conditions.items()
        ),
        F.count_if(is_implausible).alias("implausible_trips"),
        F.zeroifnull(revenue).alias("implausible_revenue"),
    )


def borough_label_audit(trips: DataFrame, grid: Grid = LABEL_GRID) -> DataFrame:
    """Map each pickup borough label to the boroughs inferred from its pickup locations.

    Gold treats every misspelled or missing label as a separate borough. Here ``located_in`` is the
    most frequent borough label in each grid cell, which yields a lookup table for correcting those
    labels. It is null if all labels in the cell are null or blank.
    """
    label = F.col("pickup_borough")
    non_blank_label = F.when(~is_blank(label), label)
    cell_counts = trips.groupBy(*grid.cell("pickup"), label).agg(
        F.count("*").alias("trips")
    )
    frequency_window = Window.partitionBy("cell_y", "cell_x").orderBy(
        non_blank_label.isNull(), F.desc("trips"), label
    )
    label_counts = (
        cell_counts.withColumn(
            "located_in", F.first(non_blank_label).over(frequency_window)
        )
        .groupBy(label, "located_in")
        .agg(F.sum("trips").alias("trip_count"))
    )
    label_total = F.sum("trip_count").over(Window.partitionBy(label))
    return label_counts.withColumn("share_of_label", F.col("trip_count") / label_total)
