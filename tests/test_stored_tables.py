"""Jobs that keep stored tables right over several loads.  The few rows are made up for the tests."""

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F
from tidewater.plans import customers, orders, retention, revisions
from tidewater.session import run_dir
from tidewater.sources.tables import TableStore


def _store(spark):
    return TableStore(spark, run_dir(spark, "test"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_customers_of_many_loads_are_merged_at_once_with_a_version_for_each(spark):
    draw = random.Random(7)
    start = dt.datetime(2025, 1, 1)
    rows = [(draw.choice("abcdef"), start + dt.timedelta(days=draw.randrange(90)), start + dt.timedelta(days=100 + draw.randrange(9)), start,
             f"f{i}", f"{i}@example.com", draw.choice(["x", None]), None) for i in range(60)]
    columns = ["customer_id", "order_date", "_ingest_timestamp", "_file_mod_time", "_source_file", *customers.CONTACT]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp' if c in columns[1:4] else 'string'}" for c in columns))

    def want(rows):
        return {key: (min(r[1] for r in rows if r[0] == key), max(r[1:5] for r in rows if r[0] == key)[3]) for key in {r[0] for r in rows}}

    def got(store, version=None):
        return {r["customer_id"]: (r["first_order_at"], r["newest"]["_source_file"]) for r in store.read(customers.TABLE, version).collect()}

    loads = sorted({r[2] for r in rows})
    store = _store(spark)
    customers.merge_runs(store, lines)
    for i, load in enumerate(loads):
        assert got(store, 2 + i) == want([r for r in rows if r[2] <= load])
    # All runs are one write of the log.
    written = store.history(customers.TABLE).filter("version > 1")
    assert written.count() == len(loads) and written.select("written_at").distinct().count() == 1

    other = _store(spark)
    for part in (lines.filter(F.col("_ingest_timestamp") > loads[4]), lines.filter(F.col("_ingest_timestamp") <= loads[4]), lines):
        customers.merge_runs(other, part)
    assert got(other) == want(rows)


def test_erased_values_are_in_no_stored_file(spark, odd):
    store = _store(spark)
    lines = orders.bronze_orders(spark, odd)
    store.overwrite(retention.BRONZE, lines)
    store.overwrite(retention.SILVER, orders.build_silver_orders(lines))
    before = store.read(retention.SILVER).agg(F.count("*"), F.sum(F.col("total_amount").cast("decimal(20,2)"))).first()
    gone = {r[0] for r in retention.idle_customers(store.read(retention.SILVER)).collect()}
    assert gone and retention.expire_personal_data(store) == []

    def shown(df):
        return df.filter(F.col("customer_id").isin(gone) & F.coalesce(*retention.PERSONAL).isNotNull()).count()

    for table in (retention.BRONZE, retention.SILVER):
        folders = glob.glob(f"{store.root}/{table}/_v=*")
        assert len(folders) == 1 and sum(shown(spark.read.parquet(f)) for f in folders) == 0
    assert shown(orders.build_silver_orders(store.read(retention.BRONZE))) == 0
    assert store.read(retention.SILVER).agg(F.count("*"), F.sum(F.col("total_amount").cast("decimal(20,2)"))).first() == before
    assert {r["table_name"] for r in store.read(retention.ERASURES).collect()} == {retention.BRONZE, retention.SILVER}
    versions = store.history().count()
    retention.expire_personal_data(store)
    assert store.history().count() == versions


def test_folders_of_other_runs_are_left_and_named(spark):
    first = _store(spark)
    for n in (1, 2):
        first.overwrite("t", spark.range(n))
    other = TableStore(spark, first.root)
    other.overwrite("t", spark.range(3))
    assert other.remove_earlier("t") == [f"{first.root}/t/_v=1", f"{first.root}/t/_v=2"]
    assert first.read("t", 1).count() == 1
    assert first.remove_earlier("t") == [] and other.read("t").count() == 3
    assert not os.path.exists(f"{first.root}/t/_v=1")


def _line(order, day, amount, load, file):
    values = dict.fromkeys(revisions.LINE) | {
        "order_id": order, "customer_id": "c", "quantity": "1", "total_amount": str(amount), "order_date": f"2025-{day} 10:00:00", "status": "completed",
        "_source_file": file, "_file_mod_time": dt.datetime(2025, 6, load), "_ingest_timestamp": dt.datetime(2025, 6, load)}
    return tuple(values[c] for c in revisions.LINE)


@pytest.fixture
def lines(spark, odd):
    schema = orders.bronze_orders(spark, odd).select(*revisions.LINE).schema
    return lambda *rows: spark.createDataFrame([_line(*r) for r in rows], schema)


def test_late_lines_write_only_their_days(spark, lines):
    first = [("a", "01-01", 10, 1, "f1"), ("b", "01-02", 20, 1, "f1"), ("c", "02-01", 30, 1, "f1")]
    late = [("b", "03-05", 25, 2, "f2"), ("a", "01-01", 5, 1, "f0")]
    store = _store(spark)
    revisions.load_lines(store, lines(*first))
    before = store.current_version(revisions.GOLD)
    revisions.load_lines(store, lines(*late))
    # The order moved from the second of January to March; the older line of "a" changes nothing.
    assert {(str(r["order_date"]), r["change"], r["orders_after"]) for r in revisions.revenue_changes(store, before).collect()} == {
        ("2025-01-02", "removed", None), ("2025-03-05", "added", 1)}
    assert {os.path.basename(f) for f in glob.glob(f"{store.root}/{revisions.GOLD}/_v=2/order_date=*")} == {"order_date=2025-03-05"}
    version = store.current_version(revisions.GOLD)
    revisions.load_lines(store, lines(*late))
    assert store.current_version(revisions.GOLD) == version

    other = _store(spark)
    for row in [*late, *first]:
        revisions.load_lines(other, lines(row))
    assert _rows(other.read(revisions.GOLD)) == _rows(store.read(revisions.GOLD))


def test_withdrawn_files_stay_away(spark, lines):
    good, bad = [("a", "01-01", 10, 1, "f1"), ("b", "01-02", 20, 1, "f1")], [("a", "01-01", 99, 2, "f2"), ("c", "01-03", 5, 2, "f2")]
    store, never = _store(spark), _store(spark)
    revisions.load_lines(never, lines(*good))
    revisions.load_lines(store, lines(*good, *bad))
    files = spark.createDataFrame([("f2",)], "_source_file string")
    found = {r["order_id"]: r["restored"] and r["restored"]["total_amount"] for r in revisions.withdraw_files(store, files).collect()}
    assert found == {"a": "10", "c": None}
    revisions.load_lines(store, lines(*bad))
    assert revisions.withdraw_files(store, files).count() == 0
    for table in (revisions.BRONZE, revisions.SILVER, revisions.GOLD):
        assert _rows(store.read(table)) == _rows(never.read(table))
    assert [(r["_source_file"], r["lines"]) for r in store.read(revisions.WITHDRAWN).collect()] == [("f2", 2)]
    revisions.load_lines(store, lines(("c", "01-03", 6, 3, "f3")))
    assert revisions.stored_orders(store).count() == 3


def test_a_first_load_picks_its_newest_lines_once(spark, lines, tmp_path, monkeypatch):
    steps, written = [], revisions.written
    monkeypatch.setattr(revisions, "written", lambda df, name: steps.append(name) or written(df, name))
    revisions.load_lines(TableStore(spark, str(tmp_path)), lines(("a", "01-01", 10, 1, "f1")))
    assert steps == ["new-lines"]
