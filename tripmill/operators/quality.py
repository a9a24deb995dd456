"""Data quality metrics: rejection rates, late-arriving data and cross-layer reconciliation."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions import clock, validity
from tripmill.functions.categories import first_matching_label
from tripmill.functions.exact import round_half_up
from tripmill.functions.trips import load_date
from tripmill.operators.silver import enrich_trips

# 2**14 registers give a standard error of 0.8% in 16 KB per sketch.
_SKETCH_BITS = 14


def _rate(part: Column, whole: Column) -> Column:
    return F.zeroifnull(F.try_divide(part, whole))


def rejection_metrics() -> list[Column]:
    """Return aggregates over enriched rows: total count, rejected count and rejection rate."""
    total_count = F.count("*")
    rejected_count = F.count_if(validity.is_rejected())
    return [
        total_count.alias("total_records"),
        rejected_count.alias("rejected_records"),
        _rate(rejected_count, total_count).alias("rejection_rate"),
    ]


def exceeds_rejection_limit() -> Column:
    """Check whether ``rejection_rate`` exceeds the limit; a rate equal to the limit passes."""
    return F.col("rejection_rate") > validity.MAX_REJECTION_RATE


def bronze_quality(bronze: DataFrame) -> DataFrame:
    """Return one row with the record count and the count and rate of null trip IDs."""
    total_count = F.count("*")
    null_count = F.count_if(F.isnull("trip_id"))
    return bronze.agg(
        total_count.alias("total_records"),
        null_count.alias("null_trip_ids"),
        round_half_up(_rate(null_count, total_count), 4).alias("null_rate"),
    )


def rejection_stats(bronze: DataFrame) -> DataFrame:
    """Return one row with rejection metrics and whether the rejection rate is within the limit."""
    return (
        enrich_trips(bronze)
        .agg(*rejection_metrics())
        .withColumn("passed", ~exceeds_rejection_limit())
    )


def rejection_reasons_by_file(bronze: DataFrame) -> DataFrame:
    """Count violations of each validation rule per source file. A row may violate several."""
    total_count, *rejection_aggs = rejection_metrics()
    violations = validity.rule_violations()
    violation_counts = [
        F.count_if(is_violated).alias(f"bad_{name}")
        for name, is_violated in violations.items()
    ]
    file_stats = (
        enrich_trips(bronze)
        .groupBy("source_file")
        .agg(total_count, *violation_counts, *rejection_aggs)
    )
    return file_stats.withColumn("over_limit", exceeds_rejection_limit())


def layer_validation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return one row with both layers' counts and a status: ok, silver_empty or ratio_too_low."""
    layer_flags = bronze.select(F.lit(False).alias("in_silver")).union(
        silver.select(F.lit(True))
    )
    bronze_count = F.count_if(~F.col("in_silver"))
    silver_count = F.count_if("in_silver")
    ratio = _rate(silver_count, bronze_count)
    failure_conditions = {
        "silver_empty": silver_count == 0,
        "ratio_too_low": ratio < validity.MIN_SILVER_RATIO,
    }
    return layer_flags.agg(
        bronze_count.alias("bronze_count"),
        silver_count.alias("silver_count"),
        ratio.alias("silver_ratio"),
        first_matching_label(failure_conditions, "ok").alias("status"),
    )


def reconcile_totals(key: str, **named_dfs: DataFrame) -> DataFrame:
    """Return one row per key with each named DataFrame's total, or 0 where it lacks the key.

    Each DataFrame has two columns: the key and an amount. Null keys are treated as equal.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.toDF(key, name) for name, df in named_dfs.items()),
    )
    return unioned.groupBy(key).agg(
        *(F.sum(F.zeroifnull(name)).alias(name) for name in named_dfs)
    )


def layer_reconciliation(
    bronze: DataFrame, quarantine: DataFrame, silver: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Reconcile counts across layers per pickup date and label gold as ok, stale or missing."""
    one = F.lit(1)
    bronze_pickup_date = clock.utc_date(clock.parse_datetime(F.col("pickup_datetime")))
    daily_counts = reconcile_totals(
        "pickup_date",
        bronze_rows=bronze.select(bronze_pickup_date, one),
        rejected_rows=quarantine.select("pickup_date", one),
        silver_rows=silver.select("pickup_date", one),
        gold_trips=hourly.select("pickup_date", "trip_count"),
    )
    gold_trips = F.col("gold_trips")
    status = first_matching_label(
        {"ok": gold_trips == F.col("silver_rows"), "missing": gold_trips == 0}, "stale"
    )
    return daily_counts.withColumn("status", status)


def late_arrivals(trips: DataFrame) -> DataFrame:
    """Count each load's valid trips by arrival lag, and the gold dates that the load affects."""
    lag_days = F.datediff("load_date", "pickup_date")
    lag_buckets = {
        "future_trips": lag_days < 0,
        "on_time_trips": lag_days.between(0, 1),
        "late_trips": lag_days.between(2, 7),
        "very_late_trips": lag_days > 7,
    }
    daily_counts = trips.groupBy(load_date(), "pickup_date").agg(
        F.count("*").alias("trips")
    )
    return daily_counts.groupBy("load_date").agg(
        F.sum("trips").alias("trip_count"),
        *(
            F.sum(F.when(condition, F.col("trips")).otherwise(0)).alias(name)
            for name, condition in lag_buckets.items()
        ),
        F.count("*").alias("dates_touched"),
        F.min("pickup_date").alias("oldest_pickup_date"),
    )


def distinct_counts_estimate(bronze: DataFrame) -> DataFrame:
    """Estimate distinct trip IDs per load, and distinct trips and vendors over the trailing week.

    Each load is aggregated into fixed-size HyperLogLog sketches, which are merged for the weekly
    counts, so the IDs themselves are never shuffled.
    """

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch would ignore empty strings.
        hashed_value = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_agg(hashed_value, _SKETCH_BITS).alias(f"{name}_sketch")

    def estimate_distinct(sketches: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketches))

    load_sketches = bronze.groupBy(load_date()).agg(
        F.count("*").alias("rows"), build_sketch("trip_id"), build_sketch("vendor_id")
    )
    exploded_sketches = load_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    is_current_load = F.col("age") == 0
    return (
        exploded_sketches.groupBy(F.date_add("load_date", "age").alias("load_date"))
        .agg(
            F.max(F.when(is_current_load, F.col("rows"))).alias("row_count"),
            estimate_distinct(F.when(is_current_load, F.col("trip_id_sketch"))).alias(
                "trip_ids"
            ),
            estimate_distinct("trip_id_sketch").alias("trip_ids_7d"),
            estimate_distinct("vendor_id_sketch").alias("vendor_ids_7d"),
        )
        .filter(F.col("row_count").isNotNull())
    )
