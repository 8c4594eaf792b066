"""Generic operators against Spark's own window functions and small hand-made cases."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.functions import money, parse
from tidewater.operators import governance as gov
from tidewater.operators.dedup import latest_per_key
from tidewater.operators.layout import cluster_by
from tidewater.operators.sequence import next_in_key


def canon(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_next_in_key_equals_lead_with_a_hot_key(spark):
    rnd = random.Random(3)
    # One key holds most rows, the others a few each.
    rows = [("hot" if rnd.random() < 0.7 else f"k{rnd.randint(0, 20)}", i, rnd.randint(0, 50)) for i in range(600)]
    rows.append((None, 1, 5))
    df = spark.createDataFrame(rows, "key string, seq int, val int")
    df = df.withColumn("time", F.expr("timestamp'2024-01-01' + make_interval(0, 0, 0, seq div 3)"))
    got = next_in_key(df, ["key"], ["time", "seq"], "val", "next_val", "time")
    want = df.withColumn("next_val", F.lead("val").over(Window.partitionBy("key").orderBy("seq")))
    assert canon(got.collect()) == canon(want.collect())


def test_latest_per_key_prefers_greatest_and_null_lowest(spark):
    rows = [("a", 1, None, "x"), ("a", 1, "b", "y"), ("a", 0, "z", "w"), ("b", None, None, "v"), ("b", None, "", "u")]
    df = spark.createDataFrame(rows, "k string, o1 int, o2 string, payload string")
    got = {r["k"]: r["payload"] for r in latest_per_key(df, ["k"], ["o1", "o2"]).collect()}
    assert got == {"a": "y", "b": "u"}


def test_parsers(spark):
    rows = [(" 3 ", "12.50", "2024-02-29 10:00:00", "2024-04-01T06:39:08+02:00"),
            ("2.5", "NaN", "2025-02-30 10:00:00", "2024-09-14T07:43:21.291Z"),
            ("two", "1e5", "2024-01-05T10:00:00", "2024-03-07T15:18:50"),
            ("99999999999", "", "not a date", "yesterday"),
            (None, "-4.00", "2024-01-05", None)]
    df = spark.createDataFrame(rows, "q string, a string, d string, e string")
    out = df.select(parse.whole_number("q").alias("q"), parse.plain_decimal("a").alias("a"),
                    parse.local_timestamp("d").alias("d"), parse.iso_timestamp("e").alias("e")).collect()
    assert [r["q"] for r in out] == [3, None, None, None, None]
    assert [r["a"] for r in out] == [12.5, None, None, None, -4.0]
    assert [r["d"] for r in out] == [dt.datetime(2024, 2, 29, 10), None, dt.datetime(2024, 1, 5, 10), None, None]
    assert [r["e"] for r in out] == [dt.datetime(2024, 4, 1, 4, 39, 8), dt.datetime(2024, 9, 14, 7, 43, 21, 291000),
                                     dt.datetime(2024, 3, 7, 15, 18, 50), None, None]


def test_money_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([("g", 1.005), ("g", 2.0), ("h", 0.015), ("h", 0.0), ("i", 2.675)], "k string, v double")
    agg = df.groupBy("k").agg(money.exact_sum("v").alias("s"), F.count("*").alias("n"))
    got = {r["k"]: (r["r"], r["m"]) for r in agg.select(
        "k", money.round_half_up(F.col("s")).alias("r"), money.mean_half_up(F.col("s"), F.col("n")).alias("m")).collect()}
    assert got == {"g": (3.01, 1.5), "h": (0.02, 0.01), "i": (2.68, 2.68)}
    ratio = spark.createDataFrame([(1, 8), (0, 0), (2, 3)], "a long, b long").select(
        money.ratio_half_up(F.col("a"), F.col("b"), 2).alias("r")).collect()
    assert [r["r"] for r in ratio] == [0.13, None, 0.67]


def test_email_mask_and_row_filter(spark):
    # Addresses made up for the test.
    rows = [("o1", "ab.cd@shop.example", "NY"), ("o2", "a@b.c", "ny"), ("o3", "nope", None),
            ("o4", None, "FL"), ("o5", "x@y@z", "TX")]
    df = spark.createDataFrame(rows, "order_id string, customer_email string, customer_state string")
    masked = {r["order_id"]: r["m"] for r in df.select("order_id", gov.masked_email("customer_email").alias("m")).collect()}
    assert masked == {"o1": "ab***@shop.example", "o2": "a@***@b.c", "o3": "no***@", "o4": None, "o5": "x@***@y"}
    analyst = gov.governed_view(df, [gov.EAST_ANALYSTS])
    assert sorted(r["order_id"] for r in analyst.collect()) == ["o1", "o4"]
    both = gov.governed_view(df, [gov.EAST_ANALYSTS, gov.ENGINEERS])
    assert both.count() == 5 and {r["customer_email"] for r in both.collect()} == {r["customer_email"] for r in df.collect()}
    dropped = gov.governed_view(df, [gov.EAST_ANALYSTS], mask=False, row_filter=False)
    assert canon(dropped.collect()) == canon(df.collect())


def test_tag_replay(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, "SET", "TABLE", "Orders", None, "tier", "gold "),
            (2, t, "SET", "TABLE", "orders", None, "tier", "silver"),
            (4, t + dt.timedelta(1), "UNSET", "TABLE", "ORDERS", None, "owner", None),
            (3, t, "SET", "TABLE", "orders", None, "owner", "ops")]
    df = spark.createDataFrame(rows, "command_id long, issued_at timestamp, action string, securable string, "
                                     "table_name string, column_name string, tag_key string, tag_value string")
    got = [tuple(r) for r in gov.current_tags(df, ["table_name"]).collect()]
    assert got == [("orders", "tier", "silver", t)]


def test_cluster_by_keeps_rows(spark):
    df = spark.range(0, 500).select(F.date_add(F.lit("2024-01-01"), (F.col("id") % 90).cast("int")).alias("d"),
                                    F.when(F.col("id") % 3 == 0, "DIGITAL").otherwise("RETAIL").alias("g"), "id")
    out = cluster_by(df, ["d", "g"], 4)
    assert canon(out.collect()) == canon(df.collect())
