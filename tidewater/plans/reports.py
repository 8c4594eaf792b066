"""Reports that set the shop's tables against time and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import money
from tidewater.operators.dedup import latest_per_key
from tidewater.plans import changes, events
from tidewater.plans.orders import ORDER_COLUMNS, SILVER_ORDERS_SQL, bronze_orders, cast_orders, latest_orders, valid_raw_lines
from tidewater.session import run_dir
from tidewater.sources.tables import TableStore

RECONCILED = ["customer_id", "status", "total_amount"]


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per order month as they were known at the end of each month of loading.

    Each version of an order counts from the month that loaded it until the next
    version.  So it adds to its order month then, and takes away again later;
    running sums of these changes give every month's figures in one pass.
    """
    bronze = bronze_orders(spark, data_dir)
    loaded = F.trunc("_ingest_timestamp", "month")
    order = ["_ingest_timestamp", "_file_mod_time", "_source_file", *ORDER_COLUMNS[1:]]
    # An order's last line in a month is its version at the month's end.
    newest = latest_per_key(valid_raw_lines(bronze).withColumn("as_of", loaded), ["order_id", "as_of"], order)
    versions = cast_orders(newest).select(
        "order_id", "as_of", F.trunc("order_date", "month").alias("order_month"), money.exact("total_amount").alias("amount"))
    until = F.lead("as_of").over(Window.partitionBy("order_id").orderBy("as_of"))
    signed = versions.withColumn("until", until).select("order_month", F.explode(F.array(
        F.struct("as_of", F.lit(1).alias("n"), "amount"), F.struct(F.col("until").alias("as_of"), F.lit(-1).alias("n"), (-F.col("amount")).alias("amount")))).alias("c"))
    per_month = signed.filter("c.as_of is not null").groupBy("order_month", "c.as_of").agg(F.sum("c.n").alias("n"), F.sum("c.amount").alias("amount"))
    # From here on there is one row for each pair of months.
    by_time = Window.partitionBy("order_month").orderBy("as_of")
    known = per_month.select("order_month", "as_of", F.sum("n").over(by_time).alias("orders"), F.sum("amount").over(by_time).alias("amount"),
                             F.lead("as_of").over(by_time).alias("until"))
    months = bronze.select(loaded.alias("as_of_month")).distinct()
    last = months.agg(F.max("as_of_month").alias("last"))
    # Unchanged figures hold until the next change; one row with the last month is joined to all.
    filled = known.join(F.broadcast(last)).select("order_month", "orders", "amount", F.explode(F.expr(
        "sequence(as_of, coalesce(add_months(until, -1), last), interval 1 month)")).alias("as_of_month"))
    return filled.join(months, "as_of_month").filter("orders > 0").select(
        "as_of_month", "order_month", "orders", money.round_half_up(F.col("amount")).alias("revenue"))


def order_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders on which the silver table, built from files, and the order database's change feed disagree, and how."""
    silver = latest_orders(spark, data_dir).select("order_id", F.struct(*RECONCILED).alias("file"))
    feed = changes.cdc_latest_change(spark, data_dir).select("order_id", F.struct(*RECONCILED).alias("source"), (F.col("op") == "DELETE").alias("deleted"))
    differing = F.filter(F.array(*[F.when(~F.col(f"file.{c}").eqNullSafe(F.col(f"source.{c}")), c) for c in RECONCILED]), lambda c: c.isNotNull())
    outcome = (F.when(F.col("deleted").isNull(), "missing_in_feed").when(F.col("deleted") & F.col("file").isNotNull(), "deleted_in_source")
               .when(~F.col("deleted") & F.col("file").isNull(), "missing_in_silver")
               .when(~F.col("deleted") & (F.size(differing) > 0), "different"))
    found = silver.join(feed, "order_id", "full_outer").select("order_id", outcome.alias("outcome"), differing.alias("differing"))
    none = F.array().cast("array<string>")
    return found.filter("outcome is not null").withColumn("differing", F.when(F.col("outcome") == "different", F.col("differing")).otherwise(none))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and carts of each product and month beside its orders, units and revenue."""
    clicks = events.build_silver_events(events.raw_events(spark, data_dir)).select(
        "product_id", F.trunc("event_time", "month").alias("month"), "event_type").groupBy("product_id", "month").agg(
        F.count_if(F.col("event_type") == "page_view").alias("views"), F.count_if(F.col("event_type") == "add_to_cart").alias("carts"))
    sales = latest_orders(spark, data_dir).groupBy("product_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("quantity").alias("units"), money.exact_sum("total_amount").alias("amount"))
    # Both sides hold one row for each product and month, so adding them up joins them, products without id too.
    both = clicks.unionByName(sales, allowMissingColumns=True).groupBy("product_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("views", "carts", "orders", "units", "amount")])
    return both.select("product_id", "month", "views", "carts", "orders", "units", money.round_half_up(F.col("amount")).alias("revenue"),
                       money.ratio_half_up(F.col("orders"), F.col("views"), 4).alias("orders_per_view"))


#: How much less a month weighs in the forecast than the month after it.
FADING = 0.9


def forecast_units(monthly: DataFrame, months: DataFrame) -> DataFrame:
    """``month``, ``product_id``, ``forecast_units``, ``actual_units`` for the months to forecast.

    ``monthly`` has ``product_id``, ``month`` (a running number) and ``units``,
    ``months`` the months to forecast.  The forecast is the mean of all months since
    the product's first sale, those without sales included, later ones weighing
    more; it never sees the month itself or a later one.
    """
    ahead = F.col("target") - 1 - F.col("month")
    found = monthly.join(F.broadcast(months.select(F.col("month").alias("target"))), F.col("month") <= F.col("target")).groupBy("product_id", "target").agg(
        F.sum(F.when(ahead >= 0, F.col("units") * F.pow(F.lit(FADING), ahead))).alias("sold"),
        F.min(F.when(ahead >= 0, F.col("month"))).alias("first"),
        F.coalesce(F.sum(F.when(ahead < 0, F.col("units"))), F.lit(0)).alias("actual_units"))
    weights = (1 - F.pow(F.lit(FADING), F.col("target") - F.col("first"))) / (1 - FADING)
    return found.filter("first is not null").select(F.col("target").alias("month"), "product_id", (F.col("sold") / weights).alias("forecast_units"), "actual_units")


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's expected units in the coming month, and what the same model would have said of the last three."""
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    silver = latest_orders(spark, data_dir)
    monthly = silver.filter("product_id is not null").groupBy("product_id", number.alias("month")).agg(F.sum("quantity").alias("units"))
    last = silver.filter("product_id is not null").agg(F.max(number).alias("last"))
    found = forecast_units(monthly, last.select(F.explode(F.expr("sequence(last - 2, last + 1)")).alias("month")))
    store = TableStore(spark, run_dir(spark, "product_demand_forecast"))
    date = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    joined = found.join(F.broadcast(last)).withColumn("coming", F.col("month") > F.col("last"))
    rows = joined.select(date.alias("month"), "product_id", "forecast_units", F.when(~F.col("coming"), F.col("actual_units")).alias("actual_units"), "coming")
    store.overwrite("forecast_backtest", rows.filter("not coming").drop("coming"), inputs=["silver_sales_orders"])
    store.overwrite("coming_month_forecast", rows.filter("coming").drop("coming"), inputs=["silver_sales_orders"])
    return store.read("forecast_backtest").unionByName(store.read("coming_month_forecast"))


# ------------------------------------------------------------- reference SQL

_VALID = SILVER_ORDERS_SQL[:SILVER_ORDERS_SQL.index("), valid AS (")] + """), valid AS (
  SELECT * FROM typed
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND od_ts IS NOT NULL AND ta_d > 0 AND isfinite(ta_d) AND q_int > 0
)"""

REVENUE_AS_REPORTED_SQL = _VALID + f""", months AS (
  SELECT DISTINCT date_trunc('month', _ingest_timestamp)::DATE AS as_of_month FROM shop_orders
), known AS (
  SELECT as_of_month, od_ts, ta_d FROM months JOIN valid ON _ingest_timestamp < as_of_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY as_of_month, order_id ORDER BY _ingest_timestamp DESC, _file_mod_time DESC, _source_file DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in ORDER_COLUMNS[1:])}) = 1
)
SELECT as_of_month, date_trunc('month', od_ts)::DATE AS order_month, count(*) AS orders, sum(ta_d::DECIMAL(38, 10))::DECIMAL(38, 2)::DOUBLE AS revenue
FROM known GROUP BY ALL
"""

ORDER_SOURCE_RECONCILE_SQL = f"""
WITH s AS ({SILVER_ORDERS_SQL}), f AS ({changes.CDC_LATEST_CHANGE_SQL}), j AS (
  SELECT coalesce(s.order_id, f.order_id) AS order_id, s.order_id IS NOT NULL AS in_silver, f.op,
    list_filter([{", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in RECONCILED)}], lambda x: x IS NOT NULL) AS differing
  FROM s FULL JOIN f ON s.order_id = f.order_id
), o AS (
  SELECT order_id, CASE WHEN op IS NULL THEN 'missing_in_feed' WHEN in_silver AND op = 'DELETE' THEN 'deleted_in_source'
    WHEN NOT in_silver AND op <> 'DELETE' THEN 'missing_in_silver' WHEN in_silver AND len(differing) > 0 THEN 'different' END AS outcome, differing FROM j
)
SELECT order_id, outcome, CASE WHEN outcome = 'different' THEN differing ELSE [] END AS differing FROM o WHERE outcome IS NOT NULL
"""

PRODUCT_CONVERSION_SQL = f"""
WITH e AS (
  SELECT product_id, date_trunc('month', event_time)::DATE AS month, count(*) FILTER (event_type = 'page_view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS carts FROM ({events.SILVER_EVENTS_SQL}) GROUP BY ALL
), o AS (
  SELECT product_id, date_trunc('month', order_date)::DATE AS month, count(*) AS orders, sum(quantity)::BIGINT AS units,
    sum(total_amount::DECIMAL(38, 10))::DECIMAL(38, 2)::DOUBLE AS revenue FROM ({SILVER_ORDERS_SQL}) GROUP BY ALL
)
SELECT coalesce(e.product_id, o.product_id) AS product_id, coalesce(e.month, o.month) AS month, coalesce(views, 0) AS views,
  coalesce(carts, 0) AS carts, coalesce(orders, 0) AS orders, coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue,
  CASE WHEN views > 0 THEN ((coalesce(orders, 0) * 20000 + views) // (2 * views)) / 10000.0 END AS orders_per_view
FROM e FULL JOIN o ON e.product_id IS NOT DISTINCT FROM o.product_id AND e.month = o.month
"""
