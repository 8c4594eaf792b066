"""The customer table, merged load run by load run from the order files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.merge import merge_when
from tidewater.plans.orders import SILVER_ORDERS_SQL, bronze_orders, cast_orders, valid_raw_lines
from tidewater.session import run_dir, written
from tidewater.sources.tables import TableStore, numbered_runs

CONTACT = ["customer_email", "customer_city", "customer_state"]
#: What makes a customer's newest order line, greatest first; the contact details themselves come last.
NEWEST = ["order_date", "_ingest_timestamp", "_file_mod_time", "_source_file", *CONTACT]
TABLE = "silver_customers"


def customers_of_runs(lines: DataFrame) -> DataFrame:
    """One row per customer and load run of valid lines: first order time and newest line."""
    return lines.groupBy("customer_id", "_ingest_timestamp").agg(F.min("order_date").alias("first_order_at"), F.max(F.struct(*NEWEST)).alias("newest"))


def merge_runs(store: TableStore, lines: DataFrame) -> None:
    """Merge each load run of ``lines`` into the stored customers, in order; each is a version of the table.

    Dates and contact details have their own order: a newer line brings new
    contact details, an older one can only move the first order back.  So what a
    run finds is a least and a greatest value over the runs before it, and one
    job merges all of them, however many there are.
    """
    found, runs = numbered_runs(written(customers_of_runs(lines), "customers-of-runs"))
    store.create(TABLE, found.select("customer_id", "first_order_at", "newest").schema)
    # One row for each customer and load run.
    so_far = Window.partitionBy("customer_id").orderBy("_run").rowsBetween(Window.unboundedPreceding, 0)
    known = found.select("customer_id", "_run", F.struct("first_order_at", "newest").alias("own"),
                         F.min("first_order_at").over(so_far).alias("first_order_at"), F.max("newest").over(so_far).alias("newest"))
    known = known.filter("own.first_order_at = first_order_at or own.newest = newest").drop("own")
    s, t = (lambda c: F.col(f"`s.{c}`")), (lambda c: F.col(f"`t.{c}`"))
    first = {"first_order_at": F.least(s("first_order_at"), t("first_order_at")), "_run": s("_run")}
    merged = merge_when(store.read(TABLE).withColumn("_run", F.lit(None).cast("int")), known, ["customer_id"], check_unique=False,
                        matched=[(s("newest") > t("newest"), first | {"newest": s("newest")}),
                                 (s("first_order_at") < t("first_order_at"), first)],
                        not_matched=[(None, {c: s(c) for c in known.columns})])
    # Customers that no run changes stay as they are stored.
    store.merge_runs(TABLE, merged.filter("_run is not null"), "_run", runs, ["customer_id"], ["bronze_sales_orders"])


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's newest contact details, first and last order."""
    store = TableStore(spark, run_dir(spark, TABLE))
    merge_runs(store, cast_orders(valid_raw_lines(bronze_orders(spark, data_dir))))
    return store.read(TABLE).select("customer_id", *[f"newest.{c}" for c in CONTACT], "first_order_at", F.col("newest.order_date").alias("last_order_at"))


SILVER_CUSTOMERS_SQL = SILVER_ORDERS_SQL[:SILVER_ORDERS_SQL.index("), valid AS (")] + """), valid AS (
  SELECT * FROM typed
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND od_ts IS NOT NULL AND ta_d > 0 AND isfinite(ta_d) AND q_int > 0
)
SELECT customer_id, customer_email, customer_city, customer_state,
  min(od_ts) OVER (PARTITION BY customer_id) AS first_order_at, max(od_ts) OVER (PARTITION BY customer_id) AS last_order_at
FROM valid
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY od_ts DESC, _ingest_timestamp DESC, _file_mod_time DESC, _source_file DESC,
  customer_email DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1
"""
