"""Tests for SimHash against a bit-counting reference, and for detecting injected contamination.

All benchmark items are synthetic.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents,
    random_text,
    read_parquet_rows,
    with_extra_columns,
    random_words,
)
from tripmill.llm import decontamination, queries, simhash
from tripmill.llm.decontamination import flag_contaminated, remove_contaminated


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_fingerprints_match_bitwise_majority(spark):
    rng = random.Random(1)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(90)]

    def bitwise_majority(start: int, size: int) -> int:
        window = hashes[start : start + size]
        return to_signed_int64(
            sum(
                (2 * sum(h >> bit & 1 for h in window) > size) << bit
                for bit in range(64)
            )
        )

    hashes_df = spark.createDataFrame([(hashes,)], "hashes array<long>")
    fingerprints_df = simhash.sliding_fingerprints(
        hashes_df, simhash.WINDOW_SIZES
    ).drop("hashes")
    expected = [
        (start, *(bitwise_majority(start, size) for size in simhash.WINDOW_SIZES))
        for start in range(88)
    ]
    assert collect_rows(fingerprints_df) == expected


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_block_keys_match_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    evenly_spread_mask = sum(1 << (i % 4 * 16 + i // 4) for i in range(radius))
    flip_masks = [
        evenly_spread_mask,
        *(sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(300)),
    ]
    pairs = [
        (to_signed_int64(bits := rng.getrandbits(64)), to_signed_int64(bits ^ mask))
        for mask in flip_masks
    ]
    probe_keys = simhash.probe_keys_within_radius(F.col("one"), F.lit(15), radius)
    keys_overlap = F.arrays_overlap(
        probe_keys, F.array(*simhash.block_keys(F.col("other"), 15))
    )
    assert (
        spark.createDataFrame(pairs, "one long, other long")
        .filter(~keys_overlap)
        .isEmpty()
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir
):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [normalize(text) for _, text in read_parquet_rows(sample_dir, "benchmark")]
    texts = {
        doc_id: normalize(text)
        for doc_id, text, *_ in read_parquet_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, sum(item in text for item in items)) for doc_id, text in texts.items()
    ]
    flagged_df = queries.benchmark_leaks(spark, sample_dir).select("doc_id", "n_items")
    assert_same_rows(collect_rows(flagged_df), expected)
    assert any(count for _, count in expected)


def test_detects_items_of_any_length_and_offset_across_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "INDEX_ROWS_PER_PASS", 1_000)
    items = {size: random_text(size, size) for size in (5, 6, 14, 30, 47, 64, 300)}
    cases = {
        **{text: (size, 0) for size, text in items.items()},
        **{
            f"{random_text(7, 'lead')}: “{text.upper()}”": (size, 7)
            for size, text in items.items()
        },
        f"{random_text(50_000, 'far')} {items[30].replace(' ', ', ')} and so on": (
            30,
            50_000,
        ),
    }
    clean_texts = [
        items[30][: len(items[30]) // 2],
        " ".join(reversed(random_words(47, 47))),
        "too few words here",
    ]
    contaminated_rows = make_documents(cases) * 2
    clean_rows = make_documents(clean_texts, first=100) + EDGE_CASE_DOCUMENTS
    edge_case_items = [
        (900, items[14]),
        (901, None),
        (902, ""),
        (None, "too few words here"),
    ]
    documents = make_documents_df(spark, contaminated_rows + clean_rows)
    benchmark = make_benchmark_df(spark, [*items.items(), *edge_case_items])

    expected = [
        (doc_id, True, 1, *cases[text], 1.0) for doc_id, text, *_ in contaminated_rows
    ]
    expected += [(doc_id, False, 0, None, None, None) for doc_id, *_ in clean_rows]
    assert_same_rows(collect_rows(flag_contaminated(documents, benchmark)), expected)
    assert_same_rows(
        collect_rows(remove_contaminated(documents, benchmark)),
        with_extra_columns(clean_rows),
    )


def test_edits_lower_similarity_and_shared_templates_are_downweighted(spark):
    template = random_words(40, "template")
    question = random_words(4, "question")
    other_question = random_words(4, "other")
    long_item = random_words(60, "long")
    items = [
        (1, " ".join(template + question)),
        (2, " ".join(template + other_question)),
        (3, " ".join(long_item)),
    ]
    texts = [
        random_words(9, "lead") + template + random_words(4, "unseen"),
        [*long_item[:30], "changed", *long_item[31:]],
        long_item[3:],
    ]
    documents = make_documents_df(spark, make_documents(map(" ".join, texts)))
    flagged_df = flag_contaminated(
        documents, make_benchmark_df(spark, items), threshold=0.5
    )
    assert_same_rows(
        collect_rows(flagged_df.select("doc_id", "item_id", "similarity")),
        [(0, 1, 18 / (18 + 4 + 4)), (1, 3, 51 / 61), (2, 3, 53 / 56)],
    )


def test_detects_all_passages_with_one_substituted_word(spark):
    items = [random_words(56, seed) for seed in range(100)]
    texts = [[*item[:25], "changed", *item[26:]] for item in items]
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    flagged_df = flag_contaminated(
        make_documents_df(spark, make_documents(map(" ".join, texts))), benchmark
    )
    assert flagged_df.filter("item_id = doc_id").count() == len(items)


def embed_mutated_item(item: list[str], rng: random.Random) -> list[str]:
    """Embed the item in random text after substitutions, an insertion, a deletion or truncation."""
    mutated = list(item)
    position = rng.randrange(len(item))
    match rng.choice(["change", "change", "add", "leave out", "cut"]):
        case "change":
            for index in rng.sample(
                range(len(item)), len(item) // 50 + rng.randint(0, 1)
            ):
                mutated[index] = f"changed{index}"
        case "add":
            mutated.insert(position, "added")
        case "leave out":
            del mutated[position]
        case "cut":
            return mutated[position // 4 :] + random_words(20, rng.random())
    return random_words(20, rng.random()) + mutated + random_words(20, rng.random())


def brute_force_max_similarity(item: list[str], text: list[str]) -> float:
    """Return the maximum Jaccard similarity between the item and any window of the same length.

    Partial windows at either end of the text are included.
    """

    def shingles(passage: list[str]) -> set[tuple]:
        return {tuple(passage[start : start + 5]) for start in range(len(passage) - 4)}

    item_shingles = shingles(item)
    window_ends = range(1, len(text) + len(item))
    windows = (shingles(text[max(end - len(item), 0) : end]) for end in window_ends)
    return max(
        len(item_shingles & window) / len(item_shingles | window) for window in windows
    )


@pytest.mark.parametrize(
    ("threshold", "radius"), [(0.8, decontamination.RADIUS), (0.6, 0)]
)
def test_flags_for_mutated_items_match_brute_force(spark, threshold, radius):
    rng = random.Random(threshold)
    items = [random_words(rng.randint(5, 130), f"item {seed}") for seed in range(400)]
    texts = [embed_mutated_item(item, rng) for item in items]
    expected = [
        (doc_id, brute_force_max_similarity(item, text) >= threshold)
        for doc_id, (item, text) in enumerate(zip(items, texts))
    ]
    documents = make_documents_df(spark, make_documents(map(" ".join, texts)))
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    flagged_df = flag_contaminated(
        documents, benchmark, threshold=threshold, radius=radius
    )
    assert_same_rows(
        collect_rows(flagged_df.select("doc_id", "contaminated")), expected
    )
    assert {is_contaminated for _, is_contaminated in expected} == {True, False}


def test_handles_empty_documents_or_benchmark(spark):
    documents = make_documents_df(spark, make_documents([random_text(9, 1)]))
    benchmark = make_benchmark_df(spark, [(1, random_text(9, 1))])
    assert flag_contaminated(make_documents_df(spark, []), benchmark).isEmpty()
    assert remove_contaminated(documents, make_benchmark_df(spark, [])).count() == 1
