"""Change-feed operators against brute-force replays and small hand-made feeds."""

import datetime as dt
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tidewater.operators import cdc
from tidewater.plans import changes
from tidewater.sources.tables import TableStore

ENVELOPE = ("op string, ts_ms long, before struct<order_id:string,customer_id:string,status:string,"
            "total_amount:double,updated_at:string>, after struct<order_id:string,customer_id:string,"
            "status:string,total_amount:double,updated_at:string>, _source_file string, _ingest_timestamp timestamp")


def envelope(op, key, ts, status=None, batch=1):
    image = (key, "C1", status, 10.0, None)
    before = image if op != "INSERT" else None
    after = image if op != "DELETE" else None
    load = dt.datetime(2024, 1, batch)
    return (op, ts, before, after, f"f{batch}", load)


def canon(df):
    """Rows of a frame as a sorted list, NULLs allowed anywhere."""
    return sorted(map(tuple, df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def feed(spark, rows):
    return cdc.usable(cdc.flatten(spark.createDataFrame(rows, ENVELOPE)))


def replay_scd1(df: pd.DataFrame) -> dict:
    """Apply load runs one by one, exactly as a per-batch merge does."""
    table = {}
    for _, batch in df.sort_values("_ingest_timestamp").groupby("_ingest_timestamp", sort=True):
        pref = ["ts_ms", "_ingest_timestamp", "_source_file", "op", "customer_id", "status", "total_amount",
                "updated_at"]
        latest = {}
        for row in batch.to_dict("records"):
            key = row["order_id"]
            rank = tuple((v is not None and v == v, v) if not isinstance(v, float) or v == v else (False, None)
                         for v in (row[c] for c in pref))
            if key not in latest or _gt(rank, latest[key][0]):
                latest[key] = (rank, row)
        for key, (_, c) in latest.items():
            ts = c["event_ts"]
            if key in table:
                if ts > table[key]["_event_ts"]:
                    if c["op"] == "DELETE":
                        table[key].update(_is_deleted=True, _event_ts=ts)
                    else:
                        table[key] = dict(customer_id=c["customer_id"], status=c["status"],
                                          total_amount=c["total_amount"], updated_at=c["updated_at"],
                                          _is_deleted=False, _event_ts=ts)
            elif c["op"] != "DELETE":
                table[key] = dict(customer_id=c["customer_id"], status=c["status"], total_amount=c["total_amount"],
                                  updated_at=c["updated_at"], _is_deleted=False, _event_ts=ts)
    return table


def _gt(a, b):
    for (pa, va), (pb, vb) in zip(a, b):
        if pa != pb:
            return pa and not pb
        if pa and va != vb:
            return va > vb
    return False


def test_scd1_matches_batch_by_batch_replay(spark, sf001):
    usable = changes.usable_changes(spark, sf001)
    expected = replay_scd1(usable.toPandas().astype(object).where(lambda d: d.notna(), None))
    got = {r["order_id"]: r for r in changes.build_scd1(spark, sf001).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        g = got[key]
        assert g["_is_deleted"] == row["_is_deleted"], key
        assert pd.Timestamp(g["_event_ts"]) == pd.Timestamp(row["_event_ts"]), key
        assert g["status"] == row["status"] and g["customer_id"] == row["customer_id"], key


def test_scd1_small_case(spark):
    # Batch 1: insert A, update A, insert B, delete an unknown C; batch 2: delete B; then batch 1 again.
    rows = [envelope("INSERT", "A", 1000, "pending", 1), envelope("UPDATE", "A", 2000, "shipped", 1),
            envelope("INSERT", "B", 1500, "pending", 1), envelope("DELETE", "C", 1600, None, 1),
            envelope("DELETE", "B", 3000, None, 2)]
    batches = changes.with_load_batch(feed(spark, rows))
    once = cdc.scd1_from_batches(batches)
    again = cdc.scd1_from_batches(batches.filter(F.col("_source_file") == "f1"), state=once)
    for table in (once, again):
        got = {r["order_id"]: r for r in table.collect()}
        assert set(got) == {"A", "B"}
        assert got["A"]["status"] == "shipped" and not got["A"]["_is_deleted"]
        assert got["B"]["_is_deleted"] and got["B"]["status"] == "pending"


def test_scd2_batches_and_single_batch_steps_agree(spark, sf001):
    usable = changes.with_load_batch(changes.usable_changes(spark, sf001))
    whole = cdc.scd2_from_batches(usable)
    batch_ids = sorted(r["_batch"] for r in usable.select("_batch").distinct().collect())
    state = None
    for b in batch_ids[:6]:
        state = cdc.scd2_apply_batch(state, usable.filter(F.col("_batch") == b)).checkpoint()
    first_six = cdc.scd2_from_batches(usable.filter(F.col("_batch").isin(batch_ids[:6])))
    assert canon(state) == canon(first_six)
    assert whole.filter("is_current").groupBy("order_id").count().filter("count > 1").count() == 0


def test_scd2_small_case(spark):
    rows = [envelope("INSERT", "A", 1000, "pending", 1), envelope("INSERT", "B", 1000, "pending", 1),
            envelope("UPDATE", "A", 2000, "shipped", 2), envelope("UPDATE", "A", 3000, "completed", 2),
            envelope("DELETE", "B", 2500, None, 2)]
    table = cdc.scd2_from_batches(changes.with_load_batch(feed(spark, rows))).collect()
    a = sorted((r for r in table if r["order_id"] == "A"), key=lambda r: r["effective_start"])
    b = [r for r in table if r["order_id"] == "B"]
    assert len(a) == 3 and [r["is_current"] for r in a] == [False, False, True]
    assert a[0]["effective_end"] == a[1]["effective_start"] and a[1]["effective_end"] == a[2]["effective_start"]
    assert len(b) == 1 and not b[0]["is_current"]


def test_auto_cdc_ignores_batch_split_order_and_replay(spark, sf001):
    usable = changes.with_load_batch(changes.usable_changes(spark, sf001))
    want = {True: changes.auto_cdc_scd2(spark, sf001), False: changes.auto_cdc_scd1(spark, sf001)}
    # Three arriving batches in reverse order, the last one replayed.
    parts = [usable.filter(F.col("_batch") % 3 == i).drop("_batch") for i in (2, 1, 0, 0)]
    for history, expected in want.items():
        table = cdc.auto_table(TableStore(spark, tempfile.mkdtemp()), "t", history)
        for i, part in enumerate(parts, 1):
            table.apply(part, version=i)
        table.apply(parts[0], version=4)
        assert canon(table.read().select(*expected.columns)) == canon(expected)


def test_latest_change_and_first_change(spark):
    rows = [envelope("INSERT", "A", 1000, "pending"), envelope("UPDATE", "A", 3000, "shipped"),
            envelope("UPDATE", "A", 2000, "completed"), envelope("DELETE", "B", 5000), envelope("INSERT", "B", 2000)]
    flat = feed(spark, rows)
    latest = {r["order_id"]: r for r in cdc.latest_change(flat).collect()}
    assert latest["A"]["status"] == "shipped" and latest["B"]["op"] == "DELETE" and latest["B"]["status"] is None
    first = {r["order_id"]: r["first_change_ts"] for r in cdc.first_change(flat).collect()}
    assert first["B"] == dt.datetime(1970, 1, 1, 0, 0, 2)
