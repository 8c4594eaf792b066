"""Change feed of the order database: flattening, latest state, SCD1 and SCD2 tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parse import iso_timestamp
from tidewater.operators import cdc
from tidewater.operators.apply_changes import arrivals
from tidewater.operators.merge import conform
from tidewater.session import read_table, run_dir
from tidewater.sources.tables import TableStore

AS_OF_INSTANT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def raw_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change envelopes as loaded into bronze."""
    return read_table(spark, data_dir, "order_changes")


def usable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.usable(cdc.flatten(raw_changes(spark, data_dir)))


def with_load_batch(changes: DataFrame) -> DataFrame:
    """Number each change by its load run; runs sort by their shared load time."""
    return changes.withColumn("_batch", F.unix_micros("_ingest_timestamp"))


def build_scd1(spark: SparkSession, data_dir: str, replays: int = 1) -> DataFrame:
    batches = with_load_batch(usable_changes(spark, data_dir))
    state = cdc.scd1_from_batches(batches)
    for _ in range(replays - 1):
        state = cdc.scd1_from_batches(batches, state=state)
    return state


def build_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.scd2_from_batches(with_load_batch(usable_changes(spark, data_dir)))


def build_auto(spark: SparkSession, data_dir: str, history: bool) -> DataFrame:
    """The order-independent orders table, or its history, after every arriving batch is applied."""
    name = "silver_orders_history" if history else "silver_orders_current"
    table = cdc.auto_table(TableStore(spark, run_dir(spark, name)), name, history)
    for batch in arrivals(usable_changes(spark, data_dir), "_ingest_timestamp"):
        table.apply(batch, inputs=["bronze_orders_cdc"])
    return table.read()


# ---------------------------------------------------------------- queries


def flatten_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each envelope as one row: key, operation, commit time and after-image payload."""
    return cdc.flatten(raw_changes(spark, data_dir))


def cdc_latest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest applicable change per order, deletes included."""
    latest = cdc.latest_change(usable_changes(spark, data_dir))
    return latest.select("order_id", "op", "ts_ms", "event_ts", *cdc.PAYLOAD)


def cdc_first_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest change time per order."""
    return cdc.first_change(usable_changes(spark, data_dir))


def cdc_key_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the gaps between consecutive changes in milliseconds and how many changes arrive out of order.

    A replayed change counts once, at its first arrival.  A change is out of
    order if a later change of the same order was loaded before it.
    """
    once = usable_changes(spark, data_dir).groupBy("order_id", "ts_ms").agg(F.min("_ingest_timestamp").alias("arrived"))
    per_order = once.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct("ts_ms", "arrived"))).alias("all"))
    n, times = F.size("all"), F.col("all.ts_ms")
    # From the newest change back: the earliest arrival so far, and how many came after it.
    start = F.struct(F.lit(None).cast("timestamp").alias("earliest"), F.lit(0).cast("long").alias("late"))
    late = F.aggregate(F.reverse("all"), start, lambda seen, change: F.struct(
        F.least(seen["earliest"], change["arrived"]).alias("earliest"),
        (seen["late"] + F.when(change["arrived"] > seen["earliest"], 1).otherwise(0)).alias("late")), lambda seen: seen["late"])
    return per_order.select("order_id", n.cast("long").alias("changes"),
                            F.zip_with(F.slice(times, 2, n - 1), F.slice(times, 1, n - 1), lambda b, a: b - a).alias("gaps_ms"),
                            late.alias("out_of_order"))


def scd2_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All applicable changes as one batch of type-2 version rows."""
    return cdc.versions(usable_changes(spark, data_dir)).select(*cdc.SCD2_COLUMNS)


def scd1_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-1 orders table after applying every load run in order, with soft deletes."""
    store = TableStore(spark, run_dir(spark, "scd1_merge"))
    table = conform(build_scd1(spark, data_dir), cdc.SCD1_SCHEMA, not_null=["order_id"])
    store.overwrite("silver_orders_scd1", table, operation="MERGE", inputs=["bronze_orders_cdc"])
    return store.read("silver_orders_scd1").select(*cdc.SCD1_COLUMNS)


def scd1_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-1 table after every load run is applied a second time."""
    return build_scd1(spark, data_dir, replays=2).select(*cdc.SCD1_COLUMNS)


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history after applying every load run in order."""
    store = TableStore(spark, run_dir(spark, "scd2_merge"))
    table = conform(build_scd2(spark, data_dir), cdc.SCD2_SCHEMA, not_null=["order_id", "effective_start"])
    store.overwrite("silver_orders_scd2", table, operation="MERGE", inputs=["bronze_orders_cdc"])
    return store.read("silver_orders_scd2").select(*cdc.SCD2_COLUMNS)


def auto_cdc_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state per order, independent of arrival order; deleted orders are absent."""
    return build_auto(spark, data_dir, history=False).select("order_id", *cdc.PAYLOAD)


def auto_cdc_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full version history per order, independent of arrival order and replays."""
    return build_auto(spark, data_dir, history=True).select("order_id", *cdc.PAYLOAD, "effective_start", "effective_end", "is_current")


def cdc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records set aside before the change tables are updated, counted by reason."""
    raw = raw_changes(spark, data_dir).withColumn("reason", cdc.reject_reason())
    store = TableStore(spark, run_dir(spark, "cdc_rejects"))
    store.overwrite("cdc_rejects", raw.filter(F.col("reason").isNotNull()), inputs=["bronze_orders_cdc"])
    counts = store.read("cdc_rejects").agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in cdc.REJECT_REASONS])
    stack = ", ".join(f"'{r}', `{r}`" for r in cdc.REJECT_REASONS)
    return counts.selectExpr(f"stack({len(cdc.REJECT_REASONS)}, {stack}) AS (reason, rows)")


def cdc_op_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records per operation as delivered."""
    return raw_changes(spark, data_dir).groupBy("op").agg(F.count("*").alias("changes"))


def scd1_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-1 orders by deletion flag and status."""
    return (build_scd1(spark, data_dir).groupBy("_is_deleted", "status").agg(F.count("*").alias("orders"))
            .orderBy("_is_deleted", F.col("orders").desc(), F.col("status").asc_nulls_first()))


def scd2_busiest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All type-2 versions of the three orders with the most versions."""
    history = build_scd2(spark, data_dir)
    busiest = (history.groupBy("order_id").agg(F.count("*").alias("_n"))
               .orderBy(F.col("_n").desc(), "order_id").limit(3).select("order_id"))
    # At most three keys: broadcasting them is bounded by construction.
    return (history.join(F.broadcast(busiest), "order_id", "left_semi")
            .select("order_id", "status", "total_amount", "effective_start", "effective_end", "is_current",
                    "_cdc_operation")
            .orderBy("order_id", "effective_start", F.col("effective_end").asc_nulls_last()))


def scd2_single_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with more than one current type-2 version; zero for a correct history."""
    current = build_scd2(spark, data_dir).filter(F.col("is_current"))
    multiple = current.groupBy("order_id").agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
    return multiple.agg(F.count("*").alias("keys_with_multiple_current_versions"))


def scd2_as_of_snapshot(spark: SparkSession, data_dir: str, instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """Every order's state at a past instant, read from the type-2 history as [start, end)."""
    t = F.lit(instant).cast("timestamp")
    history = build_auto(spark, data_dir, history=True)
    alive = (F.col("effective_start") <= t) & (F.col("effective_end").isNull() | (F.col("effective_end") > t))
    return history.filter(alive).select("order_id", *cdc.PAYLOAD, "effective_start")


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often order updates move from one status to another, and how many orders do."""
    raw = raw_changes(spark, data_dir)
    flat = raw.select(
        F.coalesce(F.col("after.order_id"), F.col("before.order_id")).alias("order_id"), "op", "ts_ms",
        F.timestamp_millis("ts_ms").alias("event_ts"),
        F.col("after.customer_id").alias("customer_id"), F.col("after.status").alias("status"),
        F.col("after.total_amount").alias("total_amount"),
        F.col("after.updated_at").alias("_updated_raw"),
        "_source_file", "_ingest_timestamp",
        F.col("before.status").alias("from_status"),
        (F.col("before").isNotNull() & F.col("after").isNotNull()).alias("_both"),
    ).withColumn("updated_at", iso_timestamp(F.col("_updated_raw"))).drop("_updated_raw")
    kept = cdc.change_log(cdc.usable(flat))
    updates = kept.filter((F.col("op") == "UPDATE") & F.col("_both"))
    return (updates.groupBy("from_status", F.col("status").alias("to_status"))
            .agg(F.count("*").alias("transitions"), F.count_distinct("order_id").alias("orders")))


# ------------------------------------------------------------- reference SQL

ISO = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?'"

FLATTEN_CHANGES_SQL = f"""
SELECT coalesce(after.order_id, before.order_id) AS order_id, op, ts_ms,
  make_timestamp(ts_ms * 1000) AS event_ts, after.customer_id AS customer_id, after.status AS status,
  after.total_amount AS total_amount,
  CASE WHEN regexp_full_match(after.updated_at, {ISO}) THEN try_cast(after.updated_at AS TIMESTAMPTZ)::TIMESTAMP END
    AS updated_at,
  _source_file, _ingest_timestamp
FROM order_changes
"""

_USABLE = f"""usable AS (
  SELECT * FROM ({FLATTEN_CHANGES_SQL})
  WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND ts_ms IS NOT NULL AND order_id IS NOT NULL
)"""

_PREFERENCE_DESC = ("ts_ms DESC, _ingest_timestamp DESC NULLS LAST, _source_file DESC NULLS LAST, op DESC NULLS LAST, "
                    "customer_id DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST, "
                    "updated_at DESC NULLS LAST")
_PREFERENCE_ASC = ("ts_ms, _ingest_timestamp NULLS FIRST, _source_file NULLS FIRST, op NULLS FIRST, "
                   "customer_id NULLS FIRST, status NULLS FIRST, total_amount NULLS FIRST, updated_at NULLS FIRST")

CDC_LATEST_CHANGE_SQL = f"""
WITH {_USABLE}
SELECT order_id, op, ts_ms, event_ts, customer_id, status, total_amount, updated_at FROM usable
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_PREFERENCE_DESC}) = 1
"""

CDC_FIRST_CHANGE_SQL = f"""
WITH {_USABLE} SELECT order_id, min(event_ts) AS first_change_ts FROM usable GROUP BY order_id
"""

SCD2_VERSIONS_SQL = f"""
WITH {_USABLE}, chained AS (
  SELECT *, lead(event_ts) OVER (PARTITION BY order_id ORDER BY {_PREFERENCE_ASC}) AS effective_end FROM usable
)
SELECT order_id, customer_id, status, total_amount, updated_at, event_ts AS effective_start, effective_end,
  effective_end IS NULL AS is_current, op AS _cdc_operation
FROM chained WHERE op <> 'DELETE'
"""

SCD2_MERGE_SQL = f"""
WITH {_USABLE}, chained AS (
  SELECT *, lead(event_ts) OVER (PARTITION BY order_id, _ingest_timestamp ORDER BY {_PREFERENCE_ASC}) AS local_end
  FROM usable
), touched AS (
  SELECT order_id, _ingest_timestamp, min(event_ts) AS close_at FROM usable GROUP BY ALL
), nxt AS (
  SELECT *, lead(close_at) OVER (PARTITION BY order_id ORDER BY _ingest_timestamp) AS next_close FROM touched
)
SELECT c.order_id, customer_id, status, total_amount, updated_at, event_ts AS effective_start,
  coalesce(local_end, next_close) AS effective_end, coalesce(local_end, next_close) IS NULL AS is_current,
  op AS _cdc_operation
FROM chained c JOIN nxt n ON c.order_id = n.order_id AND c._ingest_timestamp = n._ingest_timestamp
WHERE op <> 'DELETE'
"""

AUTO_CDC_SCD1_SQL = f"""
SELECT order_id, customer_id, status, total_amount, updated_at FROM ({CDC_LATEST_CHANGE_SQL}) WHERE op <> 'DELETE'
"""

_LOG = f"""log AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY order_id, ts_ms ORDER BY {_PREFERENCE_DESC}) = 1
)"""

AUTO_CDC_SCD2_SQL = f"""
WITH {_USABLE}, {_LOG}, chained AS (
  SELECT *, lead(event_ts) OVER (PARTITION BY order_id ORDER BY ts_ms) AS effective_end FROM log
)
SELECT order_id, customer_id, status, total_amount, updated_at, event_ts AS effective_start, effective_end,
  effective_end IS NULL AS is_current
FROM chained WHERE op <> 'DELETE'
"""

CDC_REJECTS_SQL = """
WITH r AS (
  SELECT CASE WHEN op IS NULL THEN 'null_op'
              WHEN op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_op'
              WHEN ts_ms IS NULL THEN 'null_sequence'
              WHEN coalesce(after.order_id, before.order_id) IS NULL THEN 'null_key' END AS reason
  FROM order_changes
), reasons(reason) AS (VALUES ('null_op'), ('unknown_op'), ('null_sequence'), ('null_key'))
SELECT reasons.reason, count(r.reason) AS rows FROM reasons LEFT JOIN r ON r.reason = reasons.reason
GROUP BY reasons.reason
"""

CDC_OP_COUNTS_SQL = "SELECT op, count(*) AS changes FROM order_changes GROUP BY op"

SCD2_SINGLE_CURRENT_SQL = f"""
SELECT count(*) AS keys_with_multiple_current_versions FROM (
  SELECT order_id FROM ({SCD2_MERGE_SQL}) WHERE is_current GROUP BY order_id HAVING count(*) > 1)
"""

SCD2_BUSIEST_HISTORY_SQL = f"""
WITH h AS ({SCD2_MERGE_SQL}),
b AS (SELECT order_id FROM h GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 3)
SELECT order_id, status, total_amount, effective_start, effective_end, is_current, _cdc_operation
FROM h WHERE order_id IN (SELECT order_id FROM b) ORDER BY order_id, effective_start, effective_end NULLS LAST
"""

SCD2_AS_OF_SNAPSHOT_SQL = f"""
SELECT order_id, customer_id, status, total_amount, updated_at, effective_start FROM ({AUTO_CDC_SCD2_SQL})
WHERE effective_start <= TIMESTAMP '2025-01-01 00:00:00'
  AND (effective_end IS NULL OR effective_end > TIMESTAMP '2025-01-01 00:00:00')
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH flat AS (
  SELECT coalesce(after.order_id, before.order_id) AS order_id, op, ts_ms, _ingest_timestamp, _source_file,
    after.customer_id AS customer_id, after.status AS status, after.total_amount AS total_amount,
    CASE WHEN regexp_full_match(after.updated_at, {ISO}) THEN try_cast(after.updated_at AS TIMESTAMPTZ)::TIMESTAMP END
      AS updated_at,
    before.status AS from_status, before IS NOT NULL AND after IS NOT NULL AS both_images
  FROM order_changes
), usable AS (
  SELECT * FROM flat WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND ts_ms IS NOT NULL AND order_id IS NOT NULL
), {_LOG}
SELECT from_status, status AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM log WHERE op = 'UPDATE' AND both_images GROUP BY ALL
"""

CDC_KEY_TIMELINE_SQL = f"""
WITH c AS (
  SELECT order_id, ts_ms, min(_ingest_timestamp) AS arrived FROM ({FLATTEN_CHANGES_SQL})
  WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND ts_ms IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL
), w AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY order_id ORDER BY ts_ms) - ts_ms AS gap,
    min(arrived) OVER (PARTITION BY order_id ORDER BY ts_ms ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS earliest
  FROM c
)
SELECT order_id, count(*) AS changes, coalesce(list(gap ORDER BY ts_ms) FILTER (WHERE gap IS NOT NULL), []) AS gaps_ms,
  count(*) FILTER (WHERE arrived > earliest) AS out_of_order
FROM w GROUP BY order_id
"""
