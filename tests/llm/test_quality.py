"""Tests for quality metrics against a Python reference, and adaptive limits. Junk text is synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_frames, assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    make_documents,
    random_text,
    read_parquet_rows,
    with_extra_columns,
    random_words,
)
from tripmill.llm import queries
from tripmill.llm.quality import (
    judge_quality,
    keep_good_documents,
    compute_quality_metrics,
    compute_scope_limits,
    sketch_signals,
)


def reference_quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_query_matches_reference_counts_and_agrees_with_labels(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir).collect()
    expected = [
        (doc_id, *reference_quality_counts(text))
        for doc_id, text, *_ in read_parquet_rows(sample_dir, "documents")
    ]
    assert_same_rows([row[:7] for row in verdicts], expected)
    assert not any(row.kept for row in verdicts if row.base_failed)

    labels = {
        doc_id: bool(is_good)
        for doc_id, is_good, _ in read_parquet_rows(sample_dir, "labels")
    }
    eval_rows = [
        row for row in verdicts if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept for row in eval_rows if labels[row.doc_id]]) > 0.99
    assert np.mean([row.kept for row in eval_rows if not labels[row.doc_id]]) < 0.1


def test_edge_case_documents_match_reference_counts_and_filtering(spark):
    phrase = random_text(5, "phrase")
    at_repetition_limit = f"{phrase} {random_text(40, 'between')} {phrase}"
    boundary_texts = [
        random_text(9, 1),
        random_text(10, 2),
        at_repetition_limit,
        f"{phrase} {random_text(39, 3)} {phrase}",
        "a " * 6,
        "a\n \n \na\r\na\n<&>",
    ]
    rows = EDGE_CASE_DOCUMENTS + make_documents(boundary_texts)
    documents_df = make_documents_df(spark, rows)
    expected = [
        (
            doc_id,
            *reference_quality_counts(text),
            not reference_quality_counts(text)[-1],
        )
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        collect_rows(judge_quality(documents_df).drop("outlying_signals")), expected
    )
    passing_rows = [row for row in rows if not reference_quality_counts(row[1])[-1]]
    assert_same_rows(
        collect_rows(keep_good_documents(documents_df)),
        with_extra_columns(passing_rows),
    )


def test_outlier_limits_are_computed_per_group(spark):
    def make_long_word_text(seed) -> str:
        return " ".join(word * 3 for word in random_words(40, seed))

    def make_code_text(seed) -> str:
        return " ".join(f"${word}" for word in random_words(40, seed))

    generators_by_group = {
        ("en", "web"): lambda seed: random_text(40, seed),
        ("de", "web"): make_long_word_text,
        ("en", None): make_code_text,
    }
    rows = [
        make_document(None, make_text(seed), *group)
        for group, make_text in generators_by_group.items()
        for seed in range(12)
    ]
    rows += [
        make_document(1, make_long_word_text("x"), "en", "web"),
        make_document(2, random_text(40, "x"), "de", "web"),
        make_document(3, make_code_text("x"), "en", "web"),
        make_document(4, random_text(40, "x").upper(), "en", "web"),
        make_document(5, random_text(40, "x"), "de", "too small to judge alone"),
        make_document(6, make_long_word_text("x"), "de", "too small to judge alone"),
    ]
    rejected_df = judge_quality(
        make_documents_df(spark, rows), min_group_documents=10
    ).filter("NOT kept")
    assert dict(collect_rows(rejected_df.select("doc_id", "outlying_signals"))) == {
        1: "word_length",
        2: "word_length",
        3: "symbols_per_word",
        4: "capital_share",
        5: "word_length",
    }


def test_merged_sketches_match_full_sketch_and_estimate_quartiles_within_one_percent(
    spark,
):
    texts = [
        " ".join(word * (1 + seed % 5) for word in random_words(20, seed))
        for seed in range(101)
    ]
    metrics_df = compute_quality_metrics(
        make_documents_df(spark, make_documents(texts))
    )
    partial_sketches_df = sketch_signals(metrics_df.filter("doc_id < 30")).union(
        sketch_signals(metrics_df.filter("doc_id >= 30"))
    )
    merged_limits_df = compute_scope_limits(partial_sketches_df, fence=0)
    assert_same_frames(
        merged_limits_df, compute_scope_limits(sketch_signals(metrics_df), fence=0)
    )

    mean_word_lengths = [reference_quality_counts(text)[1] / 20 for text in texts]
    quartiles = np.quantile(mean_word_lengths, [0.25, 0.75], method="inverted_cdf")
    assert list(merged_limits_df.first().limits.word_length) == pytest.approx(
        quartiles, rel=0.01
    )


@pytest.mark.parametrize("operator", [judge_quality, keep_good_documents])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).isEmpty()
