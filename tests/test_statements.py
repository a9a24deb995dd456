"""Query discovery, plus empty-table tests for queries that have no DuckDB reference SQL."""

import inspect

import pytest

from tests.comparison import connect_duckdb
from tripmill.queries import (
    business,
    enrichment,
    geography,
    layers,
    modelling,
    quality,
    reports,
    streams,
)
from tripmill.queries.sql import load_statements

QUERIES = {
    name: function
    for module in (
        business,
        enrichment,
        geography,
        layers,
        modelling,
        quality,
        reports,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STATEMENTS = load_statements()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    expected_rows = 12 if name == "fare_feature_ablation" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_rows
