"""Change data capture: change envelopes to type-1 and type-2 tables.

A change envelope carries ``op``, a commit time ``ts_ms`` in epoch
milliseconds, and ``before`` / ``after`` images of the row.  The operators
here are generic over the key; the payload columns come from the after image.

Two families live here:

* batch-ordered merges (``scd1_from_batches``, ``scd2_from_batches`` and the
  one-batch ``scd2_apply_batch``) reproduce applying load runs one after the
  other to a table, including their known blind spots;
* order-independent tables (``auto_table``) end the same for any batch split, order
  or replay.

Per-key work is either a max-of-struct aggregate (partial aggregation keeps
hot keys cheap) or runs over rows already reduced to one per key and batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, StringType, StructField, StructType,
                               TimestampType)

from tidewater.functions.parse import iso_timestamp
from tidewater.operators.apply_changes import ChangeTable
from tidewater.operators.dedup import latest_per_key
from tidewater.operators.merge import merge_when
from tidewater.operators.sequence import next_in_key
from tidewater.sources.tables import TableStore

OPERATIONS = ["INSERT", "UPDATE", "DELETE"]
PAYLOAD = ["customer_id", "status", "total_amount", "updated_at"]
FLAT_COLUMNS = ["order_id", "op", "ts_ms", "event_ts"] + PAYLOAD + ["_source_file", "_ingest_timestamp"]
# Tie-break after the commit time: load time, file, then the change itself.
TIE_BREAK = ["_ingest_timestamp", "_source_file", "op"] + PAYLOAD
SCD1_COLUMNS = ["order_id"] + PAYLOAD + ["_is_deleted", "_event_ts"]
# Declared types of the stored change tables; order_id (and effective_start) are NOT NULL.
SCD1_SCHEMA = StructType([StructField("order_id", StringType(), False), StructField("customer_id", StringType()),
                          StructField("status", StringType()), StructField("total_amount", DoubleType()),
                          StructField("updated_at", TimestampType()), StructField("_is_deleted", BooleanType()),
                          StructField("_event_ts", TimestampType()), StructField("_last_updated", TimestampType())])
SCD2_SCHEMA = StructType([StructField("order_id", StringType(), False), StructField("customer_id", StringType()),
                          StructField("status", StringType()), StructField("total_amount", DoubleType()),
                          StructField("updated_at", TimestampType()),
                          StructField("effective_start", TimestampType(), False),
                          StructField("effective_end", TimestampType()), StructField("is_current", BooleanType()),
                          StructField("_cdc_operation", StringType())])
SCD2_COLUMNS = ["order_id"] + PAYLOAD + ["effective_start", "effective_end", "is_current", "_cdc_operation"]


def flatten(raw: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per envelope: key from the after image (else before), commit time, after payload."""
    after = F.col("after")
    return raw.select(
        F.coalesce(after[key], F.col("before")[key]).alias(key),
        "op", "ts_ms",
        F.timestamp_millis("ts_ms").alias("event_ts"),
        after["customer_id"].alias("customer_id"),
        after["status"].alias("status"),
        after["total_amount"].alias("total_amount"),
        iso_timestamp(after["updated_at"]).alias("updated_at"),
        "_source_file", "_ingest_timestamp",
    )


def usable(flat: DataFrame, key: str = "order_id") -> DataFrame:
    """Changes that can be applied: a known operation, a commit time and a key."""
    return flat.filter(F.col("op").isin(*OPERATIONS) & F.col("ts_ms").isNotNull() & F.col(key).isNotNull())


# Reasons a change cannot be applied, checked in this order.
REJECT_REASONS = ["null_op", "unknown_op", "null_sequence", "null_key"]


def reject_reason(key: str = "order_id") -> Column:
    """The first reason a raw envelope cannot be applied, or NULL."""
    no_key = F.coalesce(F.col("after")[key], F.col("before")[key]).isNull()
    return (F.when(F.col("op").isNull(), "null_op")
            .when(~F.col("op").isin(*OPERATIONS), "unknown_op")
            .when(F.col("ts_ms").isNull(), "null_sequence")
            .when(no_key, "null_key"))


def preference() -> list[Column]:
    """Greatest first: commit time, then the tie-break columns; NULL lowest."""
    return [F.col("ts_ms")] + [F.col(c) for c in TIE_BREAK]


def latest_change(changes: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """The newest change per key, deletes included."""
    return latest_per_key(changes, list(keys), preference())


def first_change(changes: DataFrame, key: str = "order_id") -> DataFrame:
    """The earliest commit time per key."""
    return changes.groupBy(key).agg(F.min("event_ts").alias("first_change_ts"))


def versions(changes: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Type-2 version rows: each INSERT or UPDATE is valid from its commit time to the key's
    next change (deletes included); the last one stays open."""
    chained = next_in_key(changes, keys, ["ts_ms"] + TIE_BREAK, "event_ts", "effective_end", "event_ts")
    return (chained.filter(F.col("op") != "DELETE")
            .withColumns({"effective_start": F.col("event_ts"),
                          "is_current": F.col("effective_end").isNull(),
                          "_cdc_operation": F.col("op")}))


# ------------------------------------------------------------- batch-ordered


def scd1_from_batches(changes: DataFrame, state: DataFrame | None = None, key: str = "order_id",
                      batch: str = "_batch") -> DataFrame:
    """Apply numbered batches of usable changes, in ascending ``batch`` order, to a type-1 table.

    Per batch each key's newest change acts only if it is strictly newer than
    the row's ``_event_ts``: a DELETE sets ``_is_deleted`` and keeps the values,
    an INSERT or UPDATE replaces them.  A key not in the table is inserted
    unless the change is a DELETE.  The result equals applying the batches one
    by one, but runs as one pass: after the per-batch reduction each key has at
    most one row per batch, so the per-key window stays small.
    """
    per_batch = latest_change(changes, [key, batch]).select(
        key, F.col(batch).cast("long").alias("_b"), "op", F.col("event_ts").alias("_ts"), *PAYLOAD,
        F.current_timestamp().alias("_last_updated"))
    if state is not None:
        prior = state.select(
            key, F.lit(-1).cast("long").alias("_b"),
            F.when(F.col("_is_deleted"), "DELETE").otherwise("STATE").alias("op"),
            F.col("_event_ts").alias("_ts"), *PAYLOAD, "_last_updated")
        per_batch = per_batch.unionByName(prior)
    carries_values = (F.col("op") != "DELETE") | (F.col("_b") < 0)
    by_key = Window.partitionBy(key)
    in_order = by_key.orderBy("_b")
    present = (per_batch
               .withColumn("_start", F.min(F.when(carries_values, F.col("_b"))).over(by_key))
               .filter(F.col("_b") >= F.col("_start")))
    acting = (present
              .withColumn("_prev", F.max("_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
              .filter(F.col("_prev").isNull() | (F.col("_ts") > F.col("_prev"))))
    carry = F.when(carries_values, F.struct("_ts", *PAYLOAD, "_last_updated"))
    final = acting.groupBy(key).agg(
        F.max(F.struct("_ts", (F.col("op") == "DELETE").alias("_del"), "_last_updated")).alias("_last"),
        F.max(carry).alias("_vals"))
    return final.select(
        key, *[F.col("_vals")[c].alias(c) for c in PAYLOAD],
        F.col("_last._del").alias("_is_deleted"), F.col("_last._ts").alias("_event_ts"),
        F.col("_last._last_updated").alias("_last_updated"))


def _batch_versions(changes: DataFrame, key: str, batch: str) -> tuple[DataFrame, DataFrame]:
    local = versions(changes, [key, batch])
    touched = changes.groupBy(key, batch).agg(F.min("event_ts").alias("_close_at"))
    return local, touched


def scd2_from_batches(changes: DataFrame, key: str = "order_id", batch: str = "_batch") -> DataFrame:
    """Apply numbered batches of usable changes, in order, to an empty type-2 table.

    Per batch, each touched key's current rows close at the key's least commit
    time in the batch, even when that is before their start; then the batch's
    own versions, chained within the batch alone, are appended.  Nothing guards
    against late or replayed batches, exactly as a per-batch merge behaves.
    """
    local, touched = _batch_versions(changes, key, batch)
    nxt = (touched.withColumn("_next_close", F.lead("_close_at").over(Window.partitionBy(key).orderBy(batch)))
           .select(key, batch, "_next_close"))
    end = F.coalesce(F.col("effective_end"), F.col("_next_close"))
    return (local.join(nxt, [key, batch], "left")
            .withColumns({"effective_end": end, "is_current": end.isNull()})
            .select(*SCD2_COLUMNS))


def scd2_apply_batch(state: DataFrame | None, batch_changes: DataFrame, key: str = "order_id") -> DataFrame:
    """One batch onto a stored type-2 table: close current rows of touched keys, append versions."""
    staged = batch_changes.withColumn("_one_batch", F.lit(0))
    local, touched = _batch_versions(staged, key, "_one_batch")
    new_rows = local.select(*SCD2_COLUMNS)
    if state is None:
        return new_rows
    closing = touched.select(key, "_close_at")
    closed = (state.join(closing, key, "left")
              .withColumns({
                  "effective_end": F.when(F.col("is_current") & F.col("_close_at").isNotNull(),
                                          F.col("_close_at")).otherwise(F.col("effective_end")),
                  "is_current": F.col("is_current") & F.col("_close_at").isNull()})
              .select(*SCD2_COLUMNS))
    return closed.unionByName(new_rows)


# ----------------------------------------------------------- order-independent


def change_log(changes: DataFrame, key: str = "order_id") -> DataFrame:
    """Usable changes reduced to one per key and commit time, the preferred one; replays vanish."""
    return latest_change(changes, [key, "ts_ms"])


def auto_table(store: TableStore, name: str, history: bool) -> ChangeTable:
    """The orders table, or its history, that doesn't depend on how the change feed arrives."""
    return ChangeTable(store, name, ["order_id"], "event_ts", "op = 'DELETE'", TIE_BREAK,
                       left_out=["op", "ts_ms", "event_ts", "_source_file", "_ingest_timestamp"], history=history)


def scd1_merge_batch(target: DataFrame | None, batch_changes: DataFrame, key: str = "order_id") -> DataFrame:
    """One batch onto a stored type-1 table as a guarded MERGE of each key's newest change.

    Matched rows change only when the change is strictly newer than ``_event_ts``:
    a DELETE sets the flag and time, anything else replaces the values.  Keys
    not in the table are inserted unless the change is a DELETE.
    """
    latest = latest_change(batch_changes, [key]).select(key, "op", "event_ts", *PAYLOAD)
    now = F.current_timestamp()
    if target is None:
        target = latest.sparkSession.createDataFrame(
            [], f"{key} string, customer_id string, status string, total_amount double, updated_at timestamp, "
                "_is_deleted boolean, _event_ts timestamp, _last_updated timestamp")

    def s(c: str) -> Column:
        return F.col(f"`s.{c}`")

    newer = s("event_ts") > F.col("`t._event_ts`")
    is_delete = s("op") == "DELETE"
    stamp = {"_is_deleted": is_delete, "_event_ts": s("event_ts"), "_last_updated": now}
    values = {c: s(c) for c in PAYLOAD}
    return merge_when(target, latest, [key], matched=[(newer & is_delete, stamp), (newer, values | stamp)],
                      not_matched=[(~is_delete, {key: s(key)} | values | stamp)], check_unique=False)
