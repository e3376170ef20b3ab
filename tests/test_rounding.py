"""Exact rounding against Python's Decimal, including halves and negative sums (values made up for the tests)."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripflow.functions import rounding as r


def expected_mean(values: list[Decimal], places: int) -> float | None:
    if not values:
        return None
    mean = sum(values) / Decimal(len(values))
    return float(mean.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


cents = st.integers(min_value=-10_000_00, max_value=10_000_00).map(lambda c: Decimal(c) / 100)


@settings(max_examples=25, deadline=None)
@given(st.lists(cents, min_size=0, max_size=12))
def test_mean_of_money_rounds_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = df.agg(r.mean_of(F.col("x"), 2).alias("m")).first()["m"]
    assert got == expected_mean(values, 2)


def test_halves_round_away_from_zero(spark):
    # means of exactly x.xx5 in both signs; binary doubles would round some of these down
    rows = [(1.00, 1.01), (-1.00, -1.01), (2.675, 2.675), (1.005, 1.005)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = df.select(r.round_div(r.as_decimal(F.col("a")) + r.as_decimal(F.col("b")), F.lit(2), 2).alias("m"))
    assert [row["m"] for row in got.collect()] == [1.01, -1.01, 2.68, 1.01]


def test_mean_minutes_from_seconds(spark):
    df = spark.createDataFrame([(61,), (62,), (60,)], "s long")
    # (61 + 62 + 60) / 3 / 60 = 1.01666... -> 1.02
    assert df.agg(r.mean_minutes(F.col("s")).alias("m")).first()["m"] == 1.02


def test_sum_rounded_and_empty_input(spark):
    df = spark.createDataFrame([(0.5,), (1.0,)], "x double")
    assert df.agg(r.sum_rounded(F.col("x")).alias("t")).first()["t"] == 2.0
    empty = spark.createDataFrame([], "x double")
    row = empty.agg(r.sum_rounded(F.col("x")).alias("t"), r.mean_of(F.col("x"), 2).alias("m")).first()
    assert row["t"] is None and row["m"] is None


def test_pct_null_when_whole_is_zero(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (2, 3)], "a long, b long")
    assert [x["p"] for x in df.select(r.pct(F.col("a"), F.col("b"), 1).alias("p")).collect()] == [33.3, None, 66.7]


def test_sql_text_quotient_handles_signs(spark):
    rows = [(1, -3), (-1, -3), (5, -10), (-5, 10), (0, -7), (2, 0), (None, 4)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r["q"] for r in df.select(r.round_div("a", "b", 1).alias("q")).collect()]
    assert got[:4] == [-0.3, 0.3, -0.5, -0.5]
    assert got[4] == 0.0 and got[5] is None and got[6] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(cents, min_size=1, max_size=8), st.integers(min_value=1, max_value=4))
def test_sql_text_and_column_paths_agree(spark, values, places):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    text = df.agg(r.mean_of("x", places).alias("m")).first()["m"]
    cols = df.agg(r.mean_of(F.col("x"), places).alias("m")).first()["m"]
    assert text == cols == expected_mean(values, places)
