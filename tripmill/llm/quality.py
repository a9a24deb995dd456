"""Document quality filters with adaptive thresholds per language and source.

Typical word length varies by language and symbol frequency by source, so no fixed threshold fits
every group. Each signal is summarised per language and source in a quantile sketch with logarithmic
buckets (DDSketch; Masson, Rim and Lee, 2019). Sketches merge by summing their counts: across tasks,
across runs, and into broader scopes for groups with too few documents. A document fails if a signal
lies far outside its group's interquartile range, so a group without outliers loses no documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.expressions import (
    WORD_PATTERN,
    prevent_inlining,
    let,
    null_to_empty,
    shingle_hashes,
    text_digest,
    word_hashes,
)
from tripmill.llm.rows import drop_flagged_rows
from tripmill.operators.joins import join_group_figures
from tripmill.sources.workspace import materialize_as_parquet

# Base rules, applied to every group.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# Outlier limits lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 50
# Ratio between consecutive bucket boundaries, which bounds the relative quantile error at 1%.
BUCKET_RATIO = 1.02

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, with its interquartile range floored at ``min_spread``.

    Without the floor, a single symbol would be an outlier in groups where most documents have none.
    """

    count: str
    per: str
    min_spread: float
    may_be_too_low: bool = False

    def value(self) -> Column:
        """Return the ratio for a ``compute_quality_metrics`` row; null if the text has no words."""
        return F.try_divide(self.count, self.per)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", min_spread=1.0, may_be_too_low=True),
    "symbols_per_word": Signal("n_symbols", "n_words", min_spread=0.04),
    "repeated_line_share": Signal("n_dup_lines", "n_lines", min_spread=0.12),
    "capital_share": Signal("n_capitals", "word_chars", min_spread=0.1),
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate shingles, comparing shingles by 64-bit hash."""

    def find_duplicate_starts(sorted_shingles: Column) -> Column:
        def is_duplicate(shingle: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_shingles, i + offset)["hash"] for offset in (-1, 1)
            )
            return (shingle["hash"] == prev_hash) | (shingle["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_shingles, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    def count_from_shingles(shingles: Column) -> Column:
        indexed = F.transform(
            shingles, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        n_repeated = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(shingles)) < F.size(shingles), n_repeated
        ).otherwise(0)

    return let(shingle_hashes(word_hashes(words), REPEAT_WINDOW), count_from_shingles)


def _scope_key(*columns: str) -> Column:
    """Build the key for a language and source, a language, or the corpus. Nulls are valid values."""
    return F.to_json(
        F.array(*(F.col(name).cast("string") for name in columns)).cast("array<string>")
    )


def _row_key() -> Column:
    return F.concat(text_digest("text"), text_digest(_scope_key("lang", "source")))


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``source``, counts and ``base_failed`` flag."""
    text = null_to_empty("text")
    words = F.col("words")
    lines = F.col("lines")
    words_and_lines = prevent_inlining(
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        documents.select("doc_id", "lang", "source", "text", words_and_lines)
        .select(
            "doc_id",
            "lang",
            "source",
            _row_key().alias("key"),
            prevent_inlining(
                **{name: count.cast("long") for name, count in counts.items()}
            ),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )


def sketch_signals(
    metrics: DataFrame, signals: Mapping[str, Signal] = SIGNALS
) -> DataFrame:
    """Build quantile sketches from documents that pass the base rules. Union results to merge them.

    Each row holds the ``count`` for a ``lang``, ``source``, ``signal`` and ``bucket``. Zero values
    fall in the null bucket.
    """
    buckets = [
        F.struct(
            F.lit(name).alias("signal"),
            F.ceil(F.log(BUCKET_RATIO, signal.value())).alias("bucket"),
        )
        for name, signal in signals.items()
    ]
    bucketed = metrics.filter(~F.col("base_failed")).select(
        "lang", "source", F.inline(F.array(*buckets))
    )
    return bucketed.groupBy("lang", "source", "signal", "bucket").count()


def _scope_hierarchy() -> Column:
    """Return a row's scope keys, from most to least specific."""
    return F.array(_scope_key("lang", "source"), _scope_key("lang"), _scope_key())


def compute_scope_limits(
    sketches: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    fence: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return ``n_documents`` and each signal's lower and upper ``limits`` per ``scope``."""
    merged = (
        sketches.withColumn("scope", F.explode(_scope_hierarchy()))
        .groupBy("scope", "signal", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    # Window partitions stay small: a sketch has at most a few thousand buckets at any corpus size.
    window = Window.partitionBy("scope", "signal")
    rank = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = F.zeroifnull(2 * F.pow(BUCKET_RATIO, "bucket") / (BUCKET_RATIO + 1))

    def compute_limits(name: str, signal: Signal) -> Column:
        q1, q3 = (
            F.min(
                F.when(
                    (F.col("signal") == name) & (F.col("rank") >= quantile),
                    bucket_value,
                )
            )
            for quantile in (0.25, 0.75)
        )
        margin = fence * F.greatest(q3 - q1, F.lit(signal.min_spread))
        low = q1 - margin if signal.may_be_too_low else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(name)

    return (
        merged.withColumn("rank", rank)
        .groupBy("scope")
        .agg(
            (F.sum("count") / len(signals)).cast("long").alias("n_documents"),
            F.struct(
                *(compute_limits(name, signal) for name, signal in signals.items())
            ).alias("limits"),
        )
    )


def _evaluate_quality(
    documents: DataFrame,
    sketches: DataFrame | None = None,
    signals: Mapping[str, Signal] = SIGNALS,
    fence: float = IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    metrics = materialize_as_parquet(
        compute_quality_metrics(documents), "quality-measures"
    )
    sketches = sketch_signals(metrics, signals) if sketches is None else sketches
    is_reliable = (F.col("n_documents") >= min_group_documents) | (
        F.col("scope") == _scope_key()
    )
    scope_limits = materialize_as_parquet(
        compute_scope_limits(sketches, signals, fence).filter(is_reliable),
        "quality-limits",
    )

    group_key = _scope_key("lang", "source").alias("group")
    group_sizes = metrics.groupBy("lang", "source").count()
    group_limits = (
        group_sizes.select(
            group_key, "count", F.posexplode(_scope_hierarchy()).alias("width", "scope")
        )
        .join(scope_limits, "scope")
        .groupBy("group", "count")
        .agg(F.min_by("limits", "width").alias("limits"))
    )

    def flag_outlier(name: str, signal: Signal) -> Column:
        limits = F.col("limits")[name]
        return F.when(~signal.value().between(limits["low"], limits["high"]), name)

    outlying_signals = F.concat_ws(
        ",", *(flag_outlier(name, signal) for name, signal in signals.items())
    )
    return (
        join_group_figures(
            metrics.select("*", group_key),
            group_limits,
            ["group"],
            size="count",
            how="left",
        )
        .withColumn("outlying_signals", outlying_signals)
        .withColumn("kept", ~F.col("base_failed") & (F.col("outlying_signals") == ""))
    )


def judge_quality(
    documents: DataFrame, sketches: DataFrame | None = None, **options
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outlying_signals``.

    A text fails the base rules if it has fewer than 10 words, or if more than 20% of its words are
    in duplicate 5-word shingles. Any other text is kept if every signal is within its group's
    limits (inclusive). Limits come from ``sketches``, which by default are built from
    ``documents``. A group with fewer than ``min_group_documents`` falls back to the limits for its
    language, then to those for the corpus. The other options are ``signals`` and ``fence``.

    A null or empty text has no words and fails, and long texts are not truncated. A null language
    or source forms its own group. Every input row is counted and returned, including duplicates and
    rows with null ids. Empty input returns no rows.
    """
    results = _evaluate_quality(documents, sketches, **options)
    return results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outlying_signals"
    )


def keep_good_documents(
    documents: DataFrame, sketches: DataFrame | None = None, **options
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with all columns. Filtering does not use ids."""
    rejected = _evaluate_quality(documents, sketches, **options).filter(~F.col("kept"))
    return drop_flagged_rows(
        documents, _row_key(), rejected.groupBy("key").agg(F.count("*").alias("copies"))
    )
