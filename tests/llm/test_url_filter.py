"""Tests for URL filtering against a linear scan of the rules. All URLs are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import make_pages_df, read_parquet_rows, with_extra_columns
from tripmill.llm import queries
from tripmill.llm.url_filter import (
    filter_allowed_pages,
    build_rule_index,
    classify_urls,
    lookup_keys,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://EXAMPLE.Org/es/x?y#z",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://ÉXAMPLE.org?/es/",
    "http://a.example.org/en/1",
    "http://example.org/en/?1",
    "x://com/de/?to=http://org/",
    "http://" + "a." * 50_000 + "com/de/" + "b" * 100_000,
]


def reference_url_verdict(
    url: str | None, rules: list[tuple], default: str = "allow"
) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def make_rule_index(spark, rules, **options):
    return build_rule_index(
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        **options,
    )


def test_query_matches_linear_rule_scan(spark, sample_dir):
    expected = [
        (page_id, *reference_url_verdict(url, queries.URL_RULES))
        for page_id, url, _ in read_parquet_rows(sample_dir, "pages")
    ]
    assert_same_rows(collect_rows(queries.url_verdicts(spark, sample_dir)), expected)


def test_edge_case_urls_are_classified_and_filtered(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(EDGE_CASE_URLS)] + [
        (None, "a://com/de/", "")
    ] * 2
    pages_df = make_pages_df(spark, rows)
    index = make_rule_index(spark, queries.URL_RULES)
    expected = [
        (page_id, *reference_url_verdict(url, queries.URL_RULES))
        for page_id, url, _ in rows
    ]
    assert_same_rows(collect_rows(classify_urls(pages_df, index)), expected)
    allowed = [
        row
        for row in rows
        if reference_url_verdict(row[1], queries.URL_RULES, "block")[-1] == "allow"
    ]
    assert_same_rows(
        collect_rows(filter_allowed_pages(pages_df, index, default="block")),
        with_extra_columns(allowed),
    )
    assert classify_urls(make_pages_df(spark, []), index).isEmpty()


@pytest.mark.parametrize("local_copy_limit", [0, 2**30])
def test_multi_file_index_resolves_tied_and_conflicting_rules(spark, local_copy_limit):
    rng = random.Random(3)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "".join(
            f"/{segment}" for segment in rng.choices("xé", k=rng.randint(0, 3))
        )

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    rows = [
        (page_id, "http://" + "".join(random_host_and_path()), None)
        for page_id in range(1_000)
    ]
    index = make_rule_index(
        spark, rules, entries_per_file=60, local_copy_limit=local_copy_limit
    )
    assert len(index.files) > 2 and index.is_copied == bool(local_copy_limit)
    expected = [
        (page_id, *reference_url_verdict(url, rules)) for page_id, url, _ in rows
    ]
    assert_same_rows(
        collect_rows(classify_urls(make_pages_df(spark, rows), index)), expected
    )


@pytest.mark.parametrize(
    "rules, ruling",
    [
        ([], (None, "allow")),
        (
            [(None, "/", "block"), ("", "", "block"), ("a.or", "g/", "block")],
            (None, "allow"),
        ),
        ([("A.org", None, None)], ("a.org", "block")),
    ],
)
def test_missing_and_incomplete_rules(spark, rules, ruling):
    verdicts_df = classify_urls(
        make_pages_df(spark, [(1, "http://a.org/x", None)]),
        make_rule_index(spark, rules),
    )
    assert collect_rows(verdicts_df.select("rule", "verdict")) == [ruling]


def test_hash_collisions_are_resolved_by_comparing_keys():
    entries = pa.record_batch(
        {"digest": [-4, 7, 7, 7, 9], "key": ["low", "a", "b", "c", "high"]}
    )
    query_indices, entry_indices = lookup_keys(
        entries, np.array([7, 7, 9, 8, -4]), pa.array(["c", "d", "a", "high", "low"])
    )
    assert (query_indices.tolist(), entry_indices.tolist()) == ([0, 4], [3, 0])
