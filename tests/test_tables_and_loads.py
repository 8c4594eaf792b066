"""The table store and the landing loaders on small files written by the tests."""

import os
import tempfile
from pathlib import Path
from tidewater.sources.tables import TableStore


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=os.environ.get("TMPDIR", "/tmp"))


def test_versions_stay_readable(spark):
    store = TableStore(spark, fresh("store-"))
    store.overwrite("t", spark.createDataFrame([(1,)], "a int"))
    store.append("t", spark.createDataFrame([(2, "x")], "a int, b string"))
    store.overwrite("t", spark.createDataFrame([(9,)], "a int"))
    assert sorted(r["a"] for r in store.read("t", version=2).collect()) == [1, 2]
    assert store.read("t", version=2).columns == ["a", "b"]
    assert [r["a"] for r in store.read("t").collect()] == [9]
    # A write with an explicit version already in the log is skipped.
    store.append("t", spark.createDataFrame([(5,)], "a int"), version=3)
    assert [r["a"] for r in store.read("t").collect()] == [9]
    runs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "run int, v string")
    store.append_runs("r", runs, "run")
    assert [store.read("r", version=v).count() for v in (1, 2)] == [2, 3]


def test_replace_partitions_touches_only_given_months(spark):
    store = TableStore(spark, fresh("store-"))
    base = spark.createDataFrame([(2024, 1, "a"), (2024, 2, "b")], "y int, m int, v string")
    store.overwrite("g", base, partition_by=["y", "m"])
    store.replace_partitions("g", spark.createDataFrame([(2024, 2, "c"), (2024, 3, "d")], "y int, m int, v string"),
                             ["y", "m"])
    assert sorted((r["m"], r["v"]) for r in store.read("g").collect()) == [(1, "a"), (2, "c"), (3, "d")]
    assert sorted((r["m"], r["v"]) for r in store.read("g", version=1).collect()) == [(1, "a"), (2, "b")]
    # Only the given months were written, and only their rows count.
    assert sorted(p.name for p in Path(store.root, "g/_v=2/y=2024").iterdir() if p.is_dir()) == ["m=2", "m=3"]
    assert store.rows_written("g", 2) == 2
    # An append keeps the table's partition columns, also through a new store object.
    TableStore(spark, store.root).append("g", spark.createDataFrame([(2025, 1, "e")], base.schema))
    assert TableStore(spark, store.root).read("g").count() == 4


def write(path, text, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))
