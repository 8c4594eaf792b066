"""Stored orders and daily revenue kept right when order files arrive late or are taken back.

The store keeps all order lines as loaded, the newest valid line of each order by
order month, and daily revenue by day.  A change of files touches only the orders
in them: their months of orders and their days of revenue are written, and all
other partitions stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parse import local_timestamp
from tidewater.plans.gold import DAILY_COLUMNS, GOLD_DAILY_REVENUE_SQL, build_daily_revenue
from tidewater.plans.orders import (ORDER_COLUMNS, PROVENANCE, SILVER_ORDERS_SQL, bronze_orders, business_columns, cast_orders,
                                    newest_lines, valid_raw_lines)
from tidewater.session import run_dir, written
from tidewater.sources.tables import TableStore

BRONZE, SILVER, GOLD, WITHDRAWN = "bronze_sales_orders", "silver_sales_orders", "gold_daily_revenue", "withdrawn_files"
LINE = [*ORDER_COLUMNS, *PROVENANCE]
GROUP = ["order_date", "channel_group", "category", "revenue_band"]
#: What daily revenue depends on, as given in the files.
REVENUE_FACTS = ["order_date", "channel", "category", "total_amount", "quantity", "customer_id", "status"]


def load_lines(store: TableStore, lines: DataFrame) -> None:
    """Take new order lines into all three tables.

    Lines may come in any order and division, and more than once: an order's
    newest line stays the same.  Lines of withdrawn files are left out.
    """
    lines = lines.select(*LINE)
    if store.exists(WITHDRAWN):
        lines = lines.join(store.read(WITHDRAWN).select("_source_file"), "_source_file", "left_anti").select(*LINE)
    store.append(BRONZE, lines, inputs=["shop_orders"])
    new = written(newest_lines(valid_raw_lines(lines)), "new-lines")
    if not store.exists(SILVER):
        revise_orders(store, new.limit(0), new)
        return
    old = written(store.read(SILVER).select(*LINE).join(new.select("order_id"), "order_id", "left_semi").select(*LINE), "old-lines")
    revise_orders(store, old, written(newest_lines(old.unionByName(new)), "newest-lines"))


def withdraw_files(store: TableStore, files: DataFrame) -> DataFrame:
    """Take back the lines of ``files`` (``_source_file``) from all three tables; returns the withdrawn and the restored lines.

    Orders whose newest line goes get the newest of their remaining lines, or
    disappear.  The files are remembered with their numbers of lines, so they
    aren't loaded again; withdrawing them again changes nothing.
    """
    bronze = store.read(BRONZE)
    lines = bronze.join(files.distinct(), "_source_file", "left_semi").groupBy("_source_file").agg(F.count("*").alias("lines"))
    lines = written(lines, "withdrawn-files")
    kept = bronze.join(lines, "_source_file", "left_anti").select(*LINE)
    old = written(store.read(SILVER).select(*LINE).join(lines, "_source_file", "left_semi").select(*LINE), "old-lines")
    now = written(newest_lines(valid_raw_lines(kept.join(old.select("order_id"), "order_id", "left_semi"))), "restored-lines")
    if not lines.isEmpty():
        # Remembered first: a run that breaks off can be repeated, and no load brings the files back meanwhile.
        store.append(WITHDRAWN, lines.withColumn("withdrawn_at", F.current_timestamp()), inputs=[BRONZE])
        revise_orders(store, old, now)
        store.overwrite(BRONZE, kept, operation="DELETE", inputs=[BRONZE, WITHDRAWN])
    return old.select("order_id", F.struct(*LINE).alias("withdrawn")).join(now.select("order_id", F.struct(*LINE).alias("restored")), "order_id", "left")


def revise_orders(store: TableStore, old: DataFrame, now: DataFrame) -> None:
    """Put the lines ``now`` in the place of the stored lines ``old``, one row per order in each, and bring revenue up to date."""
    month = F.date_format(local_timestamp("order_date"), "yyyy-MM")
    now = now.withColumn("order_month", month)
    if not store.exists(SILVER):
        store.overwrite(SILVER, now, inputs=[BRONZE], partition_by=["order_month"])
        store.overwrite(GOLD, build_daily_revenue(stored_orders(store)), inputs=[SILVER], partition_by=["order_date"])
        return
    both = old.select("order_id", F.struct(*LINE).alias("old")).join(now.select("order_id", F.struct(*LINE).alias("now")), "order_id", "full_outer")
    changed = written(both.filter("not (old <=> now)"), "changed-orders")
    if changed.isEmpty():
        return
    dates = changed.select(F.explode(F.array("old.order_date", "now.order_date")).alias("order_date"), (
        ~F.struct(*[f"old.{c}" for c in REVENUE_FACTS]).eqNullSafe(F.struct(*[f"now.{c}" for c in REVENUE_FACTS]))).alias("counts"))
    # At most one row for each day of the calendar.
    days = dates.select(F.to_date(local_timestamp("order_date")).alias("day"), "counts").filter("day is not null").groupBy("day").agg(F.max("counts")).collect()
    months = sorted({f"{day:%Y-%m}" for day, _ in days})
    stored = store.read(SILVER).filter(F.col("order_month").isin(months))
    kept = stored.join(changed.select("order_id"), "order_id", "left_anti").select(*now.columns)
    revised = changed.filter("now is not null").select("now.*").withColumn("order_month", month)
    store.replace_partitions(SILVER, kept.unionByName(revised), ["order_month"], inputs=[BRONZE], partitions=[(m,) for m in months])
    days = sorted(day for day, counts in days if counts)
    if days:
        orders = stored_orders(store, sorted({f"{day:%Y-%m}" for day in days})).filter(F.to_date("order_date").isin(days))
        store.replace_partitions(GOLD, build_daily_revenue(orders), ["order_date"], inputs=[SILVER], partitions=[(day,) for day in days])


def stored_orders(store: TableStore, months: list[str] | None = None) -> DataFrame:
    """Typed silver orders from the store, of all or some months."""
    lines = store.read(SILVER)
    if months is not None:
        lines = lines.filter(F.col("order_month").isin(months))
    return business_columns(cast_orders(lines.select(*LINE)))


def revenue_changes(store: TableStore, since: int) -> DataFrame:
    """Groups of daily revenue that differ between version ``since`` and now."""
    values = F.struct(*[c for c in DAILY_COLUMNS if c not in GROUP])
    before, after = (store.read(GOLD, version).select(*GROUP, F.lit(new).alias("new"), values.alias("v")) for version, new in ((since, False), (None, True)))
    # A group has one row in each version; grouping joins them, groups with missing keys too.
    both = before.union(after).groupBy(*GROUP).agg(F.max(F.when(~F.col("new"), F.col("v"))).alias("old"), F.max(F.when(F.col("new"), F.col("v"))).alias("now"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return both.filter("not (old <=> now)").select(
        *GROUP, change.alias("change"), F.col("old.order_count").alias("orders_before"), F.col("now.order_count").alias("orders_after"),
        F.col("old.total_revenue").alias("revenue_before"), F.col("now.total_revenue").alias("revenue_after"))


# ---------------------------------------------------------------- queries

FIRST_LOADS_END = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
FAULTY_FROM, FAULTY_UNTIL = (dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc) for month in (1, 4))


def gold_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the files loaded from July 2025 on change in the daily revenue stored before."""
    store = TableStore(spark, run_dir(spark, "gold_late_backfill"))
    lines = bronze_orders(spark, data_dir)
    early = F.coalesce(F.col("_ingest_timestamp") < F.lit(FIRST_LOADS_END), F.lit(False))
    load_lines(store, lines.filter(early))
    before = store.current_version(GOLD)
    load_lines(store, lines.filter(~early))
    return revenue_changes(store, before)


def withdraw_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that change when the files written in the first quarter of 2025 are taken back, and what they become."""
    store = TableStore(spark, run_dir(spark, "withdraw_order_files"))
    load_lines(store, bronze_orders(spark, data_dir))
    faulty = store.read(BRONZE).filter((F.col("_file_mod_time") >= F.lit(FAULTY_FROM)) & (F.col("_file_mod_time") < F.lit(FAULTY_UNTIL)))
    orders = withdraw_files(store, faulty.select("_source_file"))
    restored = cast_orders(orders.select("restored.*")).select("order_id", "order_date", "status", "total_amount", "_source_file")
    return orders.select("order_id", F.when(F.col("restored").isNull(), "removed").otherwise("restored").alias("outcome")).join(restored, "order_id", "left")


# ------------------------------------------------------------- reference SQL

_EARLY = "FROM (SELECT * FROM shop_orders WHERE _ingest_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS early"
_GOOD = """FROM (SELECT * FROM shop_orders WHERE NOT coalesce(_file_mod_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND _file_mod_time < TIMESTAMPTZ '2025-04-01 00:00:00+00', false)) AS good"""

GOLD_LATE_BACKFILL_SQL = f"""
WITH o AS ({GOLD_DAILY_REVENUE_SQL.replace("FROM shop_orders", _EARLY)}), n AS ({GOLD_DAILY_REVENUE_SQL})
SELECT coalesce(o.order_date, n.order_date) AS order_date, coalesce(o.channel_group, n.channel_group) AS channel_group,
  coalesce(o.category, n.category) AS category, coalesce(o.revenue_band, n.revenue_band) AS revenue_band,
  CASE WHEN o.order_count IS NULL THEN 'added' WHEN n.order_count IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.order_count AS orders_before, n.order_count AS orders_after, o.total_revenue AS revenue_before, n.total_revenue AS revenue_after
FROM o FULL JOIN n ON o.order_date = n.order_date AND o.channel_group = n.channel_group AND o.revenue_band = n.revenue_band
  AND o.category IS NOT DISTINCT FROM n.category
WHERE (o.order_count, o.total_revenue, o.avg_order_value, o.total_units_sold, o.unique_customers, o.fulfilled_orders)
  IS DISTINCT FROM (n.order_count, n.total_revenue, n.avg_order_value, n.total_units_sold, n.unique_customers, n.fulfilled_orders)
"""

WITHDRAW_ORDER_FILES_SQL = f"""
WITH a AS ({SILVER_ORDERS_SQL}), b AS ({SILVER_ORDERS_SQL.replace("FROM shop_orders", _GOOD)}), f AS (
  SELECT DISTINCT _source_file FROM shop_orders
  WHERE _file_mod_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND _file_mod_time < TIMESTAMPTZ '2025-04-01 00:00:00+00'
)
SELECT a.order_id, CASE WHEN b.order_id IS NULL THEN 'removed' ELSE 'restored' END AS outcome, b.order_date, b.status, b.total_amount, b._source_file
FROM a JOIN f USING (_source_file) LEFT JOIN b ON a.order_id = b.order_id
"""
