"""Shop jobs whose results have no single exact statement: tolerances, brute force, retries."""

import os
import random
import re
import tempfile
from collections import Counter
from pyspark.sql import functions as F

from tidewater.plans import changes, events, gold, landing, orders, reports
from tidewater.session import read_table


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    silver = orders.silver_orders(spark, sf001)
    exact = {r[0]: (r[1], r[2]) for r in silver.groupBy(F.to_date("order_date")).agg(
        F.count("*"), F.count_distinct("customer_id")).collect()}
    approx = {r["order_date"]: r for r in gold.approx_daily_unique_customers(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for day, (n, d) in exact.items():
        assert approx[day]["orders"] == n and abs(approx[day]["approx_customers"] - d) <= 0.05 * d
    users = events.approx_event_users_daily(spark, sf001).collect()
    silver_e = events.build_silver_events(events.raw_events(spark, sf001))
    exact_u = {(r[0], r[1]): r[2] for r in silver_e.groupBy(F.to_date("event_time"), "device_type").agg(
        F.count_distinct("user_id")).collect()}
    assert len(users) == len(exact_u)
    for r in users:
        want = exact_u[(r["event_date"], r["device_type"])]
        assert abs(r["approx_users"] - want) <= 0.05 * want


def test_approx_quantiles_within_rank_error(spark, sf001):
    silver = orders.silver_orders(spark, sf001)
    values = {}
    for r in silver.select("category", "total_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in gold.approx_amount_quantiles(spark, sf001).collect():
        amounts = values[r["category"]]
        n = len(amounts)
        assert r["orders"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in amounts
            below = sum(a < v for a in amounts)
            at_or_below = sum(a <= v for a in amounts)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_schema_inference_matches_brute_force(spark, sf001):
    got = {r["column_name"]: r for r in landing.orders_schema_inference(spark, sf001).collect()}
    lines = read_table(spark, sf001, "shop_orders").toPandas()
    files = read_table(spark, sf001, "shop_files").filter("landing_dir = 'orders'").toPandas()
    files = files.sort_values(["modified_at", "file_path"])
    headers = [h.split("|") for h in files["header_line"]]
    for col in orders.ORDER_COLUMNS:
        values = [v for v in lines[col] if v is not None and v == v and v != ""]

        def all_match(pattern, extra=lambda v: True):
            return bool(values) and all(re.fullmatch(pattern, v) and extra(v) for v in values)
        if all_match(r"\s*[+-]?[0-9]+\s*", lambda v: -2**31 <= int(v) < 2**31):
            kind = "int"
        elif all_match(r"[+-]?[0-9]+(\.[0-9]+)?"):
            kind = "double"
        elif all_match(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"):
            kind = "timestamp"
        else:
            kind = "string"
        first = next(h for h in headers if col in h)
        missing = any(col not in h for h in headers)
        has_empty = any(v is None or v != v or v == "" for v in lines[col])
        assert got[col]["inferred_type"] == kind, col
        assert got[col]["ordinal"] == first.index(col) + 1, col
        assert got[col]["nullable"] == (missing or has_empty), col


def test_table_contracts_and_single_current(spark, sf001):
    from tidewater.plans import quality
    assert all(r["passed"] for r in quality.table_contracts(spark, sf001).collect())
    assert changes.scd2_single_current(spark, sf001).first()[0] == 0


def test_cluster_compact_and_incremental_refresh_keep_rows(spark, sf001):
    daily = gold.build_daily_revenue(orders.silver_orders(spark, sf001))
    key = lambda t: tuple((x is None, str(x)) for x in t)
    assert sorted(map(tuple, gold.gold_cluster_compact(spark, sf001).collect()), key=key) == \
        sorted(map(tuple, daily.collect()), key=key)


def test_forecast_beats_last_months_value_and_ignores_later_orders(spark, sf001):
    # Made-up sales: products sell around a level of their own, some months nothing.
    draw = random.Random(4)
    sold = {(f"P{p}", m): max(0, round(draw.gauss(p % 7, 2))) for p in range(200) for m in range(100, 112)}
    frame = lambda rows: spark.createDataFrame([(p, m, n) for (p, m), n in rows.items() if n], "product_id string, month int, units long")
    months = spark.createDataFrame([(m,) for m in range(109, 113)], "month int")
    got = {(r["product_id"], r["month"]): r for r in reports.forecast_units(frame(sold), months).collect()}
    assert len({p for p, _ in got}) == len({p for (p, m), n in sold.items() if n and m < 112})
    past = [k for k in got if k[1] < 112]
    assert all(got[k]["actual_units"] == sold[k] for k in past)
    error = sum(abs(got[k]["forecast_units"] - sold[k]) for k in past)
    assert error < sum(abs(sold[k[0], k[1] - 1] - sold[k]) for k in past)
    early = {r["product_id"]: r["forecast_units"] for r in reports.forecast_units(frame({k: n for k, n in sold.items() if k[1] < 110}), months).filter("month = 110").collect()}
    assert all(abs(got[p, 110]["forecast_units"] - f) < 1e-9 for p, f in early.items())
    rows = reports.product_demand_forecast(spark, sf001).toPandas()
    assert rows["month"].nunique() == 4 and (rows["actual_units"].isna() == (rows["month"] == rows["month"].max())).all()


def test_preview_and_status_counts_show_the_tables(spark, sf001):
    silver = {r["order_id"]: r for r in orders.latest_orders(spark, sf001).collect()}
    preview = orders.preview_limit(spark, sf001).collect()
    assert len({r["order_id"] for r in preview}) == 10
    assert all(r[c] == silver[r["order_id"]][c] for r in preview for c in r.asDict())
    table = changes.scd1_merge(spark, sf001).collect()
    counts = changes.scd1_status_counts(spark, sf001).collect()
    assert {(r[0], r[1]): r[2] for r in counts} == Counter((r["_is_deleted"], r["status"]) for r in table)
    assert [r[0] for r in counts] == sorted(r[0] for r in counts)
