"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents,
    random_text,
    read_parquet_rows,
    with_extra_columns,
)
from tripmill.llm import queries
from tripmill.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    mask_personal_data,
    summarise_spans,
)

SINGLE_ROUND_CONFIG = BootstrapConfig(rounds=1)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(terms) % 10 == 0


REFERENCE_PII_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_seed_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), rank, f"{pii_type}:{match.start()}:{match.end()}")
        for rank, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_TYPES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [span for *_, span in matches]


def assert_seeds_match_reference(report, rows) -> None:
    def summarise_seeds(seeds: list[str]) -> tuple:
        counts = (
            sum(span.startswith(pii_type) for span in seeds)
            for pii_type in REFERENCE_PII_TYPES
        )
        return *counts, hashlib.sha256(",".join(seeds).encode()).hexdigest(), seeds

    actual = [
        (
            *row[:-1],
            [
                span
                for span in row.spans.split(",")
                if span.split(":")[0] in REFERENCE_PII_TYPES
            ],
        )
        for row in report.collect()
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, *summarise_seeds(reference_seed_spans(text)))
            for doc_id, text, *_ in rows
        ],
    )


def test_query_matches_reference_seed_spans(spark, sample_dir):
    report = queries.personal_data_spans(spark, sample_dir)
    assert_seeds_match_reference(report, read_parquet_rows(sample_dir, "documents"))


def test_fuzzed_and_edge_case_texts_match_reference_seed_spans(spark):
    rng = random.Random(1)
    fragments = [
        *"@.-+_ ()\né😀a0",
        "ab.c",
        "@b.c",
        "255",
        "256",
        "007",
        ".1.2.3",
        "4111 1111 1111 1111",
        "+49 30 123456",
        "٣",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)
    ]
    long_texts = ["1 " * 30_000, "a@" + "b." * 30_000, "x@y.z 1.2.3.4, " * 3_000]
    rows = make_documents(fuzzed_texts + long_texts) + EDGE_CASE_DOCUMENTS
    spans_df = find_personal_data(make_documents_df(spark, rows), SINGLE_ROUND_CONFIG)
    assert_seeds_match_reference(summarise_spans(spans_df), rows)


@pytest.mark.parametrize("rounds, reach", [(1, 1), (3, 2)])
def test_bootstrapping_finds_new_identifiers_from_seed_patterns(spark, rounds, reach):
    local_numbers = [f"030 5550{n:03}" for n in range(20)]
    texts = [
        *(f"Call me at +44 20 7946 0{n:03}" for n in range(80)),
        *(f"call me at: {number}" for number in local_numbers),
        *(f"Our fax {number}" for number in local_numbers),
        "Our fax AB-55501999",
        f"{local_numbers[0]} stands alone",
        "call me at 2023-04-01",
        *["Order 4111 1111 1111 1111"] * 50,
        "Order 77123456",
    ]
    detections = find_personal_data(
        make_documents_df(spark, make_documents(texts)), BootstrapConfig(rounds=rounds)
    ).collect()
    identifiers = [
        texts[row.doc_id][span.start : span.end]
        for row in detections
        for span in row.spans
        if span.kind == "identifier"
    ]
    assert sorted(identifiers) == sorted(
        [*local_numbers * 2, *[local_numbers[0], "AB-55501999"][:reach]]
    )


def test_masking_replaces_only_detected_spans(spark):
    fillers = [random_text(count, "filler") + " 😀\n" for count in (400, 1_200, 400)]
    expected_by_text = {
        "a@b.org": "[EMAIL]",
        "é😀 10.0.0.1, 4111-1111-1111-1111; 10.0.0.256": "é😀 [IP], [CARD]; 10.0.0.256",
        "to root@10.0.0.1 or +1 (202) 555-0143.": "to [EMAIL] or [PHONE].",
        "a@b.org ".join(fillers): "[EMAIL] ".join(fillers),
    }
    documents_df = make_documents_df(
        spark, make_documents(expected_by_text) * 2 + EDGE_CASE_DOCUMENTS
    )
    masked_df = mask_personal_data(documents_df, SINGLE_ROUND_CONFIG)
    assert masked_df.dtypes == documents_df.dtypes
    assert_same_rows(
        collect_rows(masked_df),
        with_extra_columns(
            make_documents(expected_by_text.values()) * 2 + EDGE_CASE_DOCUMENTS
        ),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()
