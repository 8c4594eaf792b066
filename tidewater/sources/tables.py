"""A small store of Parquet tables with numbered versions and a write log.

Each write lands in a folder of its own, ``<root>/<table>/_v=<n>``, and is never
changed.  The log ``<root>/_log`` gets one small row for each write: operation,
rows, input tables, schema, and whether the write starts the table anew, adds to
it, or takes the place of some partitions or of all rows with the same keys.  A
version exists only once its log row is written, so readers never see half of one,
and earlier versions stay readable.

A folder is read with the schema it was written with and fitted to the table's
current one, so files are never opened to find out their columns.  The store
assumes one writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidewater.sources.schema import fit, widened

LOG_SCHEMA = ("table_name string, version int, operation string, starts boolean, replaced array<string>, rows long, "
              "inputs array<string>, written_at timestamp, partition_by array<string>, schema string, keys array<string>")
#: In merged rows: true where a key has no rows any more.
REMOVED = "_removed"


class Write(NamedTuple):
    """What a read needs to know of one write."""

    version: int
    starts: bool
    replaced: list[str]
    rows: int
    partition_by: list[str]
    schema: str
    keys: list[str] | None = None


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # An empty append creates the log folder, so reading it never fails.
        spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(self._log_path)
        # The single writer keeps a table's writes in memory after one read.
        self._cache: dict[str, list[Write]] = {}
        # Folders this object has written; no others are ever removed.
        self._made: set[str] = set()

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_log"

    # ------------------------------------------------------------------ log
    def history(self, name: str | None = None) -> DataFrame:
        """All recorded writes, or those of one table."""
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path)
        if name is not None:
            log = log.filter(F.col("table_name") == name)
        return log

    def _writes(self, name: str, version: int | None = None) -> list[Write]:
        """The table's writes in order, up to ``version`` if given."""
        if name not in self._cache:
            self._cache[name] = sorted(Write(*r) for r in self.history(name).select(*Write._fields).collect())
        return [w for w in self._cache[name] if version is None or w.version <= version]

    def current_version(self, name: str) -> int:
        writes = self._writes(name)
        return writes[-1].version if writes else 0

    def exists(self, name: str) -> bool:
        return self.current_version(name) > 0

    def has_version(self, name: str, version: int) -> bool:
        return any(w.version == version for w in self._writes(name))

    def rows_written(self, name: str, version: int) -> int:
        """Rows that one version's write recorded in the log; 0 if there is no such version."""
        return sum(w.rows for w in self._writes(name) if w.version == version)

    def _record(self, name: str, writes: Sequence[Write], operation: str, inputs: Sequence[str]) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(name, w.version, operation, w.starts, w.replaced, w.rows, list(inputs), now, w.partition_by, w.schema, w.keys) for w in writes]
        known = self._writes(name)
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)
        self._cache[name] = sorted([*known, *writes])

    # ---------------------------------------------------------------- write
    def _write(self, name: str, df: DataFrame, operation: str, inputs: Sequence[str], partition_by: Sequence[str] = (),
               version: int | None = None, starts: bool = True, replaced: Sequence[str] = ()) -> int:
        version = version or self.current_version(name) + 1
        obs = Observation(f"{name}_v{version}_{id(df)}")
        schema = df.schema.json()
        if partition_by:
            # Few files for each partition value, while a large partition is split over several tasks.
            df = df.hint("rebalance", *partition_by)
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        folder = f"{self.root}/{name}/_v={version}"
        writer.parquet(folder)
        self._made.add(folder)
        self._record(name, [Write(version, starts, list(replaced), int(obs.get.get("rows", 0)), list(partition_by), schema)], operation, inputs)
        return version

    def overwrite(self, name: str, df: DataFrame, operation: str = "CREATE OR REPLACE",
                  inputs: Sequence[str] = (), partition_by: Sequence[str] = (), version: int | None = None) -> int:
        """Replace the table's rows and schema with ``df``; returns the new version.

        With an explicit ``version`` (for example a stream's batch id plus one)
        the write is idempotent: a version already in the log is not written again.
        """
        if version is not None and self.has_version(name, version):
            return version
        return self._write(name, df, operation, inputs, partition_by, version)

    def append(self, name: str, df: DataFrame, operation: str = "APPEND", inputs: Sequence[str] = (),
               version: int | None = None) -> int:
        """Add ``df``'s rows on top of the current version; the schema may widen.

        An explicit ``version`` makes a retried append a no-op, as in ``overwrite``.
        """
        if version is not None and self.has_version(name, version):
            return version
        before = self._writes(name)
        return self._write(name, df, operation, inputs, before[-1].partition_by if before else (), version, starts=not before)

    def append_runs(self, name: str, df: DataFrame, run_col: str, operation: str = "APPEND",
                    inputs: Sequence[str] = ()) -> list[int]:
        """Append several load runs in one job, one version per run in ascending ``run_col`` order.

        ``run_col`` holds consecutive run numbers starting at 1 on an empty
        table; each run's rows land in the folder of its version.
        """
        if self.exists(name):
            raise ValueError(f"append_runs starts a new table; {name} already exists")
        counts = sorted((r[0], r[1]) for r in df.groupBy(run_col).count().collect())
        rows = df.withColumn("_v", F.col(run_col)).drop(run_col)
        rows.write.mode("overwrite").partitionBy("_v").parquet(f"{self.root}/{name}")
        schema = rows.drop("_v").schema.json()
        self._record(name, [Write(int(run), i == 0, [], n, [], schema) for i, (run, n) in enumerate(counts)], operation, inputs)
        return [int(run) for run, _ in counts]

    def create(self, name: str, schema: StructType | str) -> None:
        """An empty table, if there is none of this name."""
        if not self.exists(name):
            self.overwrite(name, self.spark.createDataFrame([], schema), "CREATE")

    def merge_runs(self, name: str, df: DataFrame, run_col: str, runs: int, keys: Sequence[str], inputs: Sequence[str] = ()) -> None:
        """Merge several load runs into a table in one job, one version per run.

        ``run_col`` holds run numbers from 1 to ``runs``.  A run's rows take the
        place of all rows that their ``keys`` had before, and only they are
        written.  A row with ``_removed`` leaves its key without rows.
        """
        before = self._writes(name)
        start, folder = before[-1].version, f"{self.root}/{name}"
        rows = df.withColumn("_v", (F.col(run_col) + start).cast("int")).drop(run_col)
        # Only the folders of these versions are written anew.
        (rows.hint("rebalance", "_v").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_v").parquet(folder))
        schema = rows.drop("_v").schema
        versions = self.spark.read.schema(schema).parquet(folder).filter(F.col("_v") > start).groupBy("_v").count()
        # One row for each run.
        counts = dict(map(tuple, versions.collect()))
        self._made.update(f"{folder}/_v={v}" for v in counts)
        self._record(name, [Write(v, False, [], counts.get(v, 0), [], schema.json(), list(keys)) for v in range(start + 1, start + runs + 1)], "MERGE", inputs)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str], operation: str = "MERGE",
                           inputs: Sequence[str] = (), partitions: Sequence[Sequence[object]] | None = None) -> int:
        """A new version in which ``df`` takes the place of all rows in the partitions it holds.

        Only ``df`` is written; the files of other partitions stay as they are.
        ``partitions`` names the replaced ones, if known, also those left empty.
        """
        if not self.exists(name):
            return self.overwrite(name, df, operation, inputs, partition_by)
        if partitions is None:
            # One row for each partition: the names of the folders to write.
            partitions = df.select(*partition_by).distinct().collect()
        replaced = [json.dumps([None if v is None else str(v) for v in row]) for row in partitions]
        return self._write(name, df, operation, inputs, partition_by, starts=False, replaced=replaced)

    def remove_earlier(self, name: str) -> list[str]:
        """Remove the folders of versions that the table's current rows no longer need.

        Only folders written by this object are removed.  The others are
        returned, for their owner to delete.  Removed versions stay in the log,
        but reading them fails.
        """
        writes = self._writes(name)
        start = max((i for i, w in enumerate(writes) if w.starts), default=0)
        left = []
        for folder in (f"{self.root}/{name}/_v={w.version}" for w in writes[:start]):
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            if folder in self._made:
                files.delete(path, True)
                self._made.remove(folder)
            elif files.exists(path):
                left.append(folder)
        return left

    # ----------------------------------------------------------------- read
    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest)."""
        writes = self._writes(name, version)
        if not writes:
            raise ValueError(f"table {name} has no version {version} under {self.root}")
        live = writes[max(i for i, w in enumerate(writes) if w.starts):]
        keys = next((w.keys for w in live if w.keys), None)
        groups: dict[tuple, list[str]] = {}
        gone: tuple[str, ...] = ()
        for w in reversed(live):
            # A run that changed nothing has no folder.
            if w.rows or not w.keys:
                groups.setdefault((w.schema, tuple(w.partition_by), gone), []).append(f"{self.root}/{name}/_v={w.version}")
            if w.replaced:
                gone = tuple(sorted({*gone, *w.replaced}))
        groups = {group: folders[::-1] for group, folders in reversed(groups.items())}
        schemas = {text: StructType.fromJson(json.loads(text)) for text, _, _ in groups}
        current = reduce(widened, schemas.values())
        if keys:
            current = StructType([*current.fields, StructField("_v", IntegerType())])
        frames = []
        for (text, partition_by, gone), folders in groups.items():
            df = self.spark.read.schema(schemas[text]).option("basePath", f"{self.root}/{name}").parquet(*folders)
            if gone:
                df = df.filter(~_in_partitions(df, partition_by, [json.loads(g) for g in gone]))
            frames.append(fit(df if keys else df.drop("_v"), current))
        rows = reduce(DataFrame.unionByName, frames)
        return _newest_of_keys(rows, keys) if keys else rows


def numbered_runs(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` with ``_run``, the number of their load run from 1 in order of loading, and how many runs there are."""
    # One row for each load run.
    times = rows.select(F.col("_ingest_timestamp").alias("_loaded")).distinct()
    numbers = times.withColumn("_run", F.row_number().over(Window.orderBy("_loaded")))
    return rows.join(F.broadcast(numbers), F.col("_ingest_timestamp").eqNullSafe(F.col("_loaded"))).drop("_loaded"), times.count()


def _newest_of_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that each key got in its latest version."""
    latest = rows.groupBy(*keys).agg(F.max("_v").alias("_latest")).toDF(*[f"_key{i}" for i in range(len(keys))], "_latest")
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)))
    rows = rows.join(latest, same & (F.col("_v") == F.col("_latest")), "left_semi").drop("_v")
    return rows.filter(f"{REMOVED} is not true").drop(REMOVED) if REMOVED in rows.columns else rows


def _in_partitions(df: DataFrame, partition_by: Sequence[str], partitions: Sequence[Sequence[str | None]]) -> Column:
    """Whether a row is in one of ``partitions``, each given by its values as text."""
    if len(partition_by) == 1:
        # One list, however many partitions there are.
        column = F.col(partition_by[0])
        known = [F.lit(v).cast(df.schema[partition_by[0]].dataType) for (v,) in partitions if v is not None]
        return F.coalesce(column.isin(known), F.lit([None] in partitions))
    return reduce(lambda a, b: a | b, (
        reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lit(v).cast(df.schema[c].dataType)) for c, v in zip(partition_by, values)))
        for values in partitions))
