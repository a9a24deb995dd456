"""Tests for rounding, sums and means, checked against Python's decimal arithmetic."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, make_df
from tests.comparison import collect_rows
from tripmill.functions.exact import exact_sum, round_half_up, rounded_mean, rounded_sum
from tripmill.schema import DOUBLE, INT, build_schema

AMOUNTS_SCHEMA = build_schema(group=INT, amount=DOUBLE)


def round_to_cents(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_half_cents_round_away_from_zero(spark):
    mills_df = spark.range(-200_000, 200_000).select((F.col("id") * 5).alias("mills"))
    expected_cents = F.signum("mills") * F.floor((F.abs("mills") + 5) / 10)
    assert mills_df.filter(
        round_half_up(F.col("mills") / 1000, 2) != expected_cents / 100
    ).isEmpty()


def test_rounding_preserves_special_values_and_avoids_negative_zero(spark):
    values = [-0.001, NAN, math.inf, None, 14.924999999]
    zero, nan, *rest = (
        spark.range(1).select([round_half_up(F.lit(v), 2) for v in values]).first()
    )
    assert (str(zero), str(nan), rest) == ("0.0", "nan", [math.inf, None, 14.92])


@pytest.mark.parametrize("decimals", [2, 3])
@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_and_means_match_decimal_arithmetic(spark, decimals, partitions):
    rng = random.Random(decimals)
    amounts_by_group = {
        group: [
            Decimal(rng.randrange(-5_000, 90_000)).scaleb(-decimals)
            for _ in range(rng.choice([2, 4, 6, 40]))
        ]
        for group in range(1500)
    }
    rows = [
        {"group": g, "amount": float(x)}
        for g, amounts in amounts_by_group.items()
        for x in amounts
    ]
    amounts_df = make_df(spark, rows, AMOUNTS_SCHEMA).repartition(partitions)
    result_df = amounts_df.groupBy("group").agg(
        rounded_sum("amount"), rounded_mean("amount")
    )
    assert sorted(collect_rows(result_df)) == [
        (group, round_to_cents(sum(values)), round_to_cents(sum(values) / len(values)))
        for group, values in amounts_by_group.items()
    ]


def test_exact_sum_removes_floating_point_error_and_preserves_precision(spark):
    rows = [{"group": 1, "amount": x} for x in (0.1 + 0.2, -0.3)]
    rows += [{"group": 2, "amount": 1e-7 / 3}]
    sums = dict(
        collect_rows(
            make_df(spark, rows, AMOUNTS_SCHEMA)
            .groupBy("group")
            .agg(exact_sum("amount"))
        )
    )
    assert sums == {1: 0.0, 2: pytest.approx(1e-7 / 3, rel=1e-14, abs=0)}


def test_half_cent_mean_rounds_up_over_millions_of_rows(spark):
    fares_df = spark.range(20_000_000).select(
        ((1492 + F.col("id") % 2) / 100).alias("amount")
    )
    assert fares_df.agg(rounded_mean("amount"), rounded_sum("amount")).first() == (
        14.93,
        298_500_000,
    )
