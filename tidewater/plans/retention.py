"""Personal data that is erased once its customer has gone."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.orders import SILVER_ORDERS_SQL, bronze_orders, build_silver_orders
from tidewater.session import run_dir, written
from tidewater.sources.tables import TableStore

PERSONAL = ["customer_email", "customer_city", "customer_state"]
BRONZE, SILVER, ERASURES = "bronze_sales_orders", "silver_sales_orders", "personal_data_erasures"


def idle_customers(orders: DataFrame, days: int = 365) -> DataFrame:
    """``customer_id`` of all whose latest order is more than ``days`` times 24 hours before the latest of all orders."""
    last = orders.groupBy("customer_id").agg(F.max("order_date").alias("last"))
    newest = last.agg(F.max("last").alias("newest"))  # one row
    return last.join(F.broadcast(newest)).filter(F.col("last") < F.col("newest") - F.expr(f"INTERVAL {24 * days} HOURS")).select("customer_id")


def erase_personal_data(store: TableStore, tables: Sequence[str], customers: DataFrame) -> list[str]:
    """Set the personal columns of ``customers`` to NULL in each of the stored ``tables``, and in their history.

    ``customers`` holds distinct ids.  A table with nothing to erase isn't
    written.  Each erasure is recorded with its numbers of customers and rows.
    Earlier versions would still show the values, so they are removed; folders
    that another run wrote are returned, and must be deleted by their owner.
    The raw tables come first in ``tables``, so a run that breaks off can't
    leave values there that a rebuild would bring back.
    """
    left = []
    for table in tables:
        rows = store.read(table)
        marked = rows.join(customers.select("customer_id", F.lit(True).alias("_gone")), "customer_id", "left")
        gone = F.col("_gone").isNotNull()
        shown = reduce(lambda a, b: a | b, (F.col(c).isNotNull() for c in PERSONAL))
        found = marked.filter(gone & shown).groupBy("customer_id").count().agg(
            F.lit(table).alias("table_name"), F.count("*").alias("customers"), F.coalesce(F.sum("count"), F.lit(0)).alias("rows"))
        found = written(found, "erasures")
        if found.filter("rows > 0").isEmpty():
            left += store.remove_earlier(table)
            continue
        erased = marked.withColumns({c: F.when(~gone, F.col(c)) for c in PERSONAL}).select(*rows.columns)
        store.overwrite(table, erased, operation="ERASE", inputs=[table])
        store.append(ERASURES, found.withColumn("erased_at", F.current_timestamp()), inputs=[table])
        left += store.remove_earlier(table)
    return left


def expire_personal_data(store: TableStore) -> list[str]:
    """Erase the personal data of idle customers from the stored orders of both layers; see ``erase_personal_data``."""
    customers = written(idle_customers(store.read(SILVER)), "idle-customers")
    return erase_personal_data(store, [BRONZE, SILVER], customers)


def personal_data_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders after email, city and state of customers without an order for a year are erased.

    Orders, their dates and amounts stay, so revenue reports don't change.
    """
    store = TableStore(spark, run_dir(spark, "personal_data_expiry"))
    store.overwrite(BRONZE, bronze_orders(spark, data_dir), inputs=["shop_orders"])
    store.overwrite(SILVER, build_silver_orders(store.read(BRONZE)), inputs=[BRONZE])
    expire_personal_data(store)
    silver = store.read(SILVER)
    idle = idle_customers(silver).select("customer_id", F.lit(True).alias("_gone"))
    return silver.join(idle, "customer_id", "left").select(
        "order_id", "customer_id", "order_date", "total_amount", *PERSONAL, F.col("_gone").isNotNull().alias("expired"))


# ------------------------------------------------------------- reference SQL

PERSONAL_DATA_EXPIRY_SQL = f"""
WITH s AS ({SILVER_ORDERS_SQL}), marked AS (
  SELECT *, max(order_date) OVER (PARTITION BY customer_id) < max(order_date) OVER () - INTERVAL 365 DAYS AS expired FROM s
)
SELECT order_id, customer_id, order_date, total_amount,
  CASE WHEN NOT expired THEN customer_email END AS customer_email, CASE WHEN NOT expired THEN customer_city END AS customer_city,
  CASE WHEN NOT expired THEN customer_state END AS customer_state, expired
FROM marked
"""
