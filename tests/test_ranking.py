"""Tests for quantiles and rankings under both the small-table and large-table strategies."""

import random

import pytest

from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tripmill.operators import ranking
from tripmill.operators.quantiles import Histogram
from tripmill.queries import business
from tripmill.queries.sql import load_statements
from tripmill.schema import DOUBLE, TEXT, build_schema

VALUES_SCHEMA = build_schema(key=TEXT, value=DOUBLE)
PERCENTILES = (5, 25, 50, 55, 95, 100)


@pytest.fixture(autouse=True, params=["whole groups", "range by range"])
def ranking_strategy(request, monkeypatch):
    if request.param == "range by range":
        monkeypatch.setattr(ranking, "ONE_TASK_ROWS", -1)


def reference_percentile(values: list[float], percent: int) -> float:
    return sorted(values)[-(-len(values) * percent // 100) - 1]


def test_quantiles_are_exact_across_group_sizes_and_distributions(spark):
    rng = random.Random(1)
    groups = {f"size {n}": [float(i + 1) for i in range(n)] for n in range(1, 61)}
    groups["hot"] = [round(rng.lognormvariate(2, 1), 2) + 0.01 for _ in range(30_000)]
    groups["signed"] = [rng.uniform(-50, 50) for _ in range(200)] + [0.0]
    groups["constant"] = [4.5] * 200
    groups["narrow"] = [10 + rng.random() / 1e6 for _ in range(200)]
    groups[None] = [10.0 ** rng.randrange(-200, 200) for _ in range(99)] + [
        float("inf")
    ]
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]

    histogram = Histogram.of(make_df(spark, rows, VALUES_SCHEMA), ["key"], "value")
    result = histogram.quantiles(
        {f"p{p}": p / 100 for p in PERCENTILES}, histogram.size()
    )

    expected = [
        (key, len(values), *(reference_percentile(values, p) for p in PERCENTILES))
        for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(result), expected, tolerance=0)
    overall_median = spark.range(1).select(histogram.overall_median()).first()[0]
    assert overall_median == reference_percentile([row["value"] for row in rows], 50)


def test_empty_input_returns_no_groups_and_null_median(spark):
    histogram = Histogram.of(make_df(spark, [], VALUES_SCHEMA), ["key"], "value")
    assert histogram.quantiles({"median": 0.5}).isEmpty()
    assert spark.range(1).select(histogram.overall_median()).first()[0] is None


@pytest.mark.parametrize(
    "query",
    [
        business.top_vendor_revenue_share,
        business.vendor_weekly_ranking,
        business.fare_outliers,
    ],
)
def test_ranking_queries_match_reference_sql(spark, awkward_dir, query):
    assert_matches_sql(
        query(spark, awkward_dir), load_statements()[query.__name__], awkward_dir
    )
