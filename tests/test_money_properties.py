"""Exact money helpers against Python's decimal arithmetic on generated amounts."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions import money

cents = st.integers(min_value=-10**9, max_value=10**9)
groups = st.lists(st.lists(cents, min_size=1, max_size=12), min_size=1, max_size=40)


def half_up(value: Decimal, places: int) -> float:
    q = Decimal(1).scaleb(-places)
    return float(value.quantize(q, rounding=ROUND_HALF_UP))


@settings(max_examples=15, deadline=None)
@given(groups)
def test_sum_and_mean_round_half_up_exactly(spark, data):
    rows = [(g, c / 100.0) for g, amounts in enumerate(data) for c in amounts]
    df = spark.createDataFrame(rows, "g int, v double")
    agg = df.groupBy("g").agg(money.exact_sum("v").alias("s"), F.count("*").alias("n"))
    got = {r["g"]: (r["total"], r["mean"]) for r in agg.select(
        "g", money.round_half_up(F.col("s")).alias("total"),
        money.mean_half_up(F.col("s"), F.col("n")).alias("mean")).collect()}
    for g, amounts in enumerate(data):
        total = sum(Decimal(c) / 100 for c in amounts)
        assert got[g][0] == half_up(total, 2)
        assert got[g][1] == half_up(total / len(amounts), 2)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=50))
def test_ratio_rounds_half_up_exactly(spark, pairs):
    df = spark.createDataFrame([(i, a, a + b) for i, (a, b) in enumerate(pairs)], "i int, num long, den long")
    got = {r["i"]: r["r"] for r in df.select("i", money.ratio_half_up(F.col("num"), F.col("den"), 4).alias("r")).collect()}
    for i, (a, b) in enumerate(pairs):
        want = None if a + b == 0 else half_up(Decimal(a) / Decimal(a + b), 4)
        assert got[i] == want
