"""Exact quantiles for groups of any size.

Rows are pre-aggregated into counts per distinct value, which reduces shuffle volume by orders of
magnitude for fares and durations. Unlike with a sketch, no task has to merge a whole group, and
results do not depend on the partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.exact import MILLION, to_millionths
from tripmill.operators.joins import join_group_figures
from tripmill.operators.ranking import magnitude_bucket, with_running_count
from tripmill.sources.workspace import materialize


@dataclass(frozen=True)
class Histogram:
    """Per-group counts of each non-null ``value``, in the ``frequency`` column of ``counts``."""

    counts: DataFrame
    keys: tuple[str, ...]
    value: str
    max_rows: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], value_col: str) -> "Histogram":
        """Eagerly build a per-group histogram of ``value_col``. Null keys form their own group."""
        counts = materialize(
            rows.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
        )
        return cls(counts, tuple(keys), value_col, counts.count())

    def size(self) -> Column:
        """Return an aggregate expression over ``counts`` for the number of input rows."""
        return F.sum("frequency")

    def mean(self) -> Column:
        """Return an aggregate expression over ``counts`` for the frequency-weighted mean."""
        return (
            F.sum(to_millionths(self.value) * F.col("frequency"))
            / self.size()
            / MILLION
        )

    def quantiles(
        self, probabilities: Mapping[str, float], *agg_exprs: Column
    ) -> DataFrame:
        """Return one row per group with ``agg_exprs`` and a quantile for each named probability.

        Uses the nearest-rank method: quantile ``p`` of ``n`` values has ascending rank ``ceil(p * n)``.
        """
        ranked = with_running_count(
            self.counts,
            self.keys,
            magnitude_bucket(self.value),
            self.value,
            max_rows=self.max_rows,
            weight=F.col("frequency"),
        )
        rank = F.col("running_count")
        group_size = F.col("group_size")
        quantile_exprs = []
        for name, probability in probabilities.items():
            fraction = Fraction(str(probability))
            reaches_rank = (
                rank * fraction.denominator >= group_size * fraction.numerator
            )
            quantile_exprs.append(
                F.min(F.when(reaches_rank, F.col(self.value))).alias(name)
            )
        return ranked.groupBy(*self.keys).agg(*agg_exprs, *quantile_exprs)

    def overall_median(self) -> Column:
        """Return the median across all groups as a scalar subquery."""
        overall_counts = self.counts.groupBy(self.value).agg(
            self.size().alias("frequency")
        )
        return (
            replace(self, counts=overall_counts, keys=())
            .quantiles({"median": 0.5})
            .scalar()
        )


def select_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles of a high-cardinality column, along with each group's ``size``.

    Quantiles are defined as in ``Histogram.quantiles``. The first pass counts rows in narrow value
    buckets to find those containing the target ranks. The second ranks only the values in those
    buckets, about 1% of the rows per quantile.
    """
    bucket_keys = ["group", "bucket"]
    bucketed = rows.filter(F.col(value_col).isNotNull()).select(
        F.struct(*keys).alias("group"),
        magnitude_bucket(value_col).alias("bucket"),
        value_col,
    )
    group_window = Window.partitionBy("group")
    group_size = F.sum("count").over(group_window)
    running_count = F.sum("count").over(group_window.orderBy("bucket"))
    bucket_counts = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumns({"size": group_size, "before": running_count - F.col("count")})
    )

    def reaches_rank(probability: float, rank_in_bucket: Column | int) -> Column:
        fraction = Fraction(str(probability))
        return (F.col("before") + rank_in_bucket) * fraction.denominator >= F.col(
            "size"
        ) * fraction.numerator

    contains_rank = [
        reaches_rank(p, F.col("count")) & ~reaches_rank(p, 0)
        for p in probabilities.values()
    ]
    target_buckets = materialize(
        bucket_counts.filter(F.array_contains(F.array(*contains_rank), True))
    )
    [candidate_count] = target_buckets.agg(F.sum("count")).first()
    grouped_candidates = join_group_figures(
        bucketed, target_buckets, bucket_keys, size="count"
    ).groupBy(*bucket_keys, "size", "before", value_col)
    ranked = with_running_count(
        grouped_candidates.count(),
        bucket_keys,
        magnitude_bucket(value_col, parts=200_000),
        value_col,
        max_rows=candidate_count or 0,
        weight=F.col("count"),
    )
    quantile_exprs = [
        F.min(
            F.when(reaches_rank(probability, F.col("running_count")), F.col(value_col))
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        ranked.groupBy("group", "size")
        .agg(*quantile_exprs)
        .select("group.*", "size", *probabilities)
    )
