"""Gold tables over silver orders: revenue by day, products, customers and quarters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tidewater.functions import money
from tidewater.operators.rfm import customer_segments
from tidewater.operators.tiles import rank_within
from tidewater.plans.catalog import build_silver_products, catalog
from tidewater.operators.layout import cluster_by
from tidewater.operators.merge import upsert
from tidewater.operators.sketches import distinct_estimate
from tidewater.plans.orders import SILVER_ORDERS_SQL, bronze_orders as orders_bronze, build_silver_orders, latest_orders, silver_orders
from tidewater.session import run_dir
from tidewater.sources.tables import TableStore

DAILY_KEYS = ["order_date", "order_year", "order_month", "order_quarter", "channel_group", "category",
              "revenue_band"]
DAILY_COLUMNS = DAILY_KEYS + ["order_count", "total_revenue", "avg_order_value", "total_units_sold",
                              "unique_customers", "fulfilled_orders", "fulfillment_rate"]


def _fulfilled_share(places: int):
    """Share of true among non-NULL fulfilment flags, rounded half up; NULL when all are NULL."""
    return money.ratio_half_up(F.count_if(F.col("is_fulfilled")), F.count("is_fulfilled"), places)


def build_daily_revenue(silver: DataFrame) -> DataFrame:
    """Orders, revenue, units, customers and fulfilment per day, channel group, category and band.

    Unfulfilled and NULL-status orders stay in the revenue and in the rate's divisor.
    """
    n = F.count("*")
    total = money.exact_sum("total_amount")
    return (silver.withColumn("order_date", F.to_date("order_date"))
            .groupBy(*DAILY_KEYS)
            .agg(n.alias("order_count"), total.alias("_sum"),
                 F.sum("quantity").cast("long").alias("total_units_sold"),
                 F.count_distinct("customer_id").alias("unique_customers"),
                 F.count_if(F.col("is_fulfilled")).alias("fulfilled_orders"))
            .withColumns({
                "total_revenue": money.round_half_up(F.col("_sum")),
                "avg_order_value": money.mean_half_up(F.col("_sum"), F.col("order_count")),
                "fulfillment_rate": money.ratio_half_up(F.col("fulfilled_orders"), F.col("order_count"), 4),
            })
            .select(*DAILY_COLUMNS))


def build_daily_revenue_by_channel(silver: DataFrame) -> DataFrame:
    """Orders, revenue, customers and fulfilment rate per day and channel group."""
    return (silver.groupBy(F.to_date("order_date").alias("order_date"), "channel_group")
            .agg(F.count("*").alias("orders"),
                 money.round_half_up(money.exact_sum("total_amount")).alias("revenue"),
                 F.count_distinct("customer_id").alias("customers"),
                 _fulfilled_share(4).alias("fulfillment_rate")))


PRODUCT_KEYS = ["product_id", "product_name", "category", "order_year", "order_quarter"]


def _product_quarters(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*PRODUCT_KEYS).agg(
        F.count("*").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        F.round(money.exact_sum("total_amount"), 2).alias("_revenue"),
    )


CATEGORY_QUARTER = ["category", "order_year", "order_quarter"]


def _rank_in_category(df: DataFrame) -> DataFrame:
    """Revenue rank within category and quarter; ties share a rank and the next rank is skipped.

    A category may hold a large share of all products, so the ranking is
    spread over tasks instead of sorting each category in one.
    """
    return rank_within(df, CATEGORY_QUARTER, "_revenue", out="rank_in_category")


def build_product_rank(silver: DataFrame) -> DataFrame:
    """Units and revenue per product and quarter, ranked by revenue within category and quarter."""
    ranked = _rank_in_category(_product_quarters(silver))
    return ranked.select(*PRODUCT_KEYS, "units", F.col("_revenue").cast("double").alias("revenue"),
                         "rank_in_category")


def build_product_performance(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Product-quarter orders, units, revenue, stock, rank and share of the category's revenue."""
    stock = products.groupBy("product_id").agg(F.max("warehouse_qty").alias("current_stock"))
    ranked = _rank_in_category(_product_quarters(silver))
    totals = ranked.groupBy(*CATEGORY_QUARTER).agg(F.sum("_revenue").alias("_cat_total"))
    cond = None
    for k in CATEGORY_QUARTER:
        c = ranked[k].eqNullSafe(totals[k])
        cond = c if cond is None else cond & c
    share = F.call_function("div", F.col("_revenue") * F.lit(20000) + F.col("_cat_total"),
                            F.col("_cat_total") * 2)
    return (ranked.join(totals, cond, "left").select(ranked["*"], totals["_cat_total"])
            .withColumn("category_share", F.when(F.col("_cat_total") > 0, share.cast("double") / 10000.0))
            .join(stock, "product_id", "left")
            .select(*PRODUCT_KEYS, "orders", "units", F.col("_revenue").cast("double").alias("revenue"),
                    "current_stock", "rank_in_category", "category_share"))


def build_executive_summary(silver: DataFrame, segments: DataFrame) -> DataFrame:
    """Quarterly revenue, orders, customers, fulfilment, and champions and at-risk customers
    counted in the quarter of their last order."""
    quarters = silver.groupBy("order_year", "order_quarter").agg(
        money.round_half_up(money.exact_sum("total_amount")).alias("revenue"),
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("active_customers"),
        _fulfilled_share(4).alias("fulfillment_rate"),
    )
    last_active = (segments
                   .groupBy(F.year("last_order_date").alias("order_year"),
                            F.quarter("last_order_date").alias("order_quarter"))
                   .agg(F.count_if(F.col("customer_segment") == "Champion").alias("champions_last_active"),
                        F.count_if(F.col("customer_segment") == "At Risk").alias("at_risk_last_active")))
    return (quarters.join(last_active, ["order_year", "order_quarter"], "left")
            .fillna(0, ["champions_last_active", "at_risk_last_active"])
            .orderBy("order_year", "order_quarter"))


def fulfilled(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("is_fulfilled"))


# ---------------------------------------------------------------- queries


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, run_dir(spark, name))


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace the gold daily revenue table, stamped with the run time."""
    store = _store(spark, "gold_daily_revenue")
    daily = build_daily_revenue(latest_orders(spark, data_dir))
    store.overwrite("gold_daily_revenue", daily.withColumn("_gold_timestamp", F.current_timestamp()),
                    inputs=["silver_sales_orders"], partition_by=MONTH_PARTITIONS)
    return store.read("gold_daily_revenue").select(*DAILY_COLUMNS)


def daily_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, revenue, customers and fulfilment rate per channel group."""
    return build_daily_revenue_by_channel(latest_orders(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and in-category revenue rank per product and quarter."""
    return build_product_rank(latest_orders(spark, data_dir))


def gold_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace the gold product performance table."""
    store = _store(spark, "gold_product_performance")
    perf = build_product_performance(latest_orders(spark, data_dir), build_silver_products(catalog(spark, data_dir)))
    store.overwrite("gold_product_performance", perf, inputs=["silver_sales_orders", "silver_products"])
    return store.read("gold_product_performance")


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top three products by revenue per category and quarter, ties included."""
    perf = build_product_performance(latest_orders(spark, data_dir), build_silver_products(catalog(spark, data_dir)))
    return (perf.filter(F.col("rank_in_category") <= 3)
            .orderBy("order_year", "order_quarter", "category", "rank_in_category", "product_id"))


def gold_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace the RFM customer segments over fulfilled orders."""
    store = _store(spark, "gold_customer_segments")
    segments = customer_segments(fulfilled(latest_orders(spark, data_dir)))
    store.overwrite("gold_customer_segments", segments, inputs=["silver_sales_orders"])
    return store.read("gold_customer_segments")


def customer_segments_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM segments with recency measured to 2025-06-30; later orders still count."""
    return customer_segments(fulfilled(latest_orders(spark, data_dir)), as_of=dt.date(2025, 6, 30))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product-quarter's rounded revenue over its category-quarter total, 4 dp."""
    perf = build_product_performance(latest_orders(spark, data_dir), build_silver_products(catalog(spark, data_dir)))
    return perf.select(*PRODUCT_KEYS, "revenue", "category_share")


def quantile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's recency, frequency and monetary quintile (5 is best)."""
    segments = customer_segments(fulfilled(latest_orders(spark, data_dir)))
    return segments.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def recency_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each customer's last fulfilled order to the latest one of all customers."""
    per_customer = fulfilled(latest_orders(spark, data_dir)).groupBy("customer_id").agg(
        F.max(F.to_date("order_date")).alias("last_order_date"))
    anchor = per_customer.agg(F.max("last_order_date")).scalar()
    return per_customer.withColumn("recency_days", F.datediff(anchor, F.col("last_order_date")))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per RFM segment, largest first."""
    segments = customer_segments(fulfilled(latest_orders(spark, data_dir)))
    return (segments.groupBy("customer_segment").agg(F.count("*").alias("customers"))
            .orderBy(F.col("customers").desc(), "customer_segment"))


def gold_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace the quarterly executive summary."""
    silver = silver_orders(spark, data_dir)
    store = _store(spark, "gold_executive_summary")
    summary = build_executive_summary(silver, customer_segments(fulfilled(silver)))
    store.overwrite("gold_executive_summary", summary, inputs=["silver_sales_orders", "gold_customer_segments"])
    return store.read("gold_executive_summary").orderBy("order_year", "order_quarter")


def channel_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and fulfilled share by channel group and quarter."""
    silver = latest_orders(spark, data_dir)
    return (silver.groupBy("channel_group", "order_year", "order_quarter")
            .agg(F.count("*").alias("orders"),
                 money.round_half_up(money.exact_sum("total_amount")).alias("revenue"),
                 _fulfilled_share(3).alias("fulfilled_share"))
            .orderBy("order_year", "order_quarter", F.col("revenue").desc(), "channel_group"))


INITIAL_LOAD_CUTOFF = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
MONTH_PARTITIONS = ["order_year", "order_month"]


def refresh_latest_month(store: TableStore, silver: DataFrame, table: str = "gold_daily_revenue") -> int:
    """Recompute daily revenue for silver's latest month and upsert it into the stored table.

    The latest (year, month) is one small value brought to the driver, so the
    month filter is a literal: on a month-partitioned silver table only that
    partition is read.  Keys match NULL to NULL.  Other months of the gold table stay as stored.
    """
    latest = silver.agg(F.max(F.struct(*MONTH_PARTITIONS)).alias("m")).first()["m"]
    if latest is None:
        return store.current_version(table)
    month = silver.filter((F.col("order_year") == latest["order_year"]) & (F.col("order_month") == latest["order_month"]))
    fresh = build_daily_revenue(month).withColumn("_gold_timestamp", F.current_timestamp())
    keys = ["order_date", "channel_group", "category", "revenue_band"]
    stored = store.read(table).filter((F.col("order_year") == latest["order_year"])
                                      & (F.col("order_month") == latest["order_month"]))
    merged = upsert(stored.select(*fresh.columns), fresh, keys)
    return store.replace_partitions(table, merged, MONTH_PARTITIONS, operation="MERGE",
                                    inputs=["silver_sales_orders"])


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest month of daily revenue into a gold table built from earlier loads."""
    bronze = orders_bronze(spark, data_dir)
    store = _store(spark, "gold_incremental_refresh")
    early = build_daily_revenue(build_silver_orders(bronze.filter(F.col("_ingest_timestamp") < F.lit(INITIAL_LOAD_CUTOFF))))
    store.overwrite("gold_daily_revenue", early.withColumn("_gold_timestamp", F.current_timestamp()),
                    inputs=["silver_sales_orders"], partition_by=MONTH_PARTITIONS)
    # Silver after every load, stored by month as the refresh reads it.
    store.overwrite("silver_sales_orders", build_silver_orders(bronze), inputs=["bronze_sales_orders"],
                    partition_by=MONTH_PARTITIONS)
    refresh_latest_month(store, store.read("silver_sales_orders"))
    return store.read("gold_daily_revenue").select(*DAILY_COLUMNS)


ROWS_PER_FILE_TARGET = 1_000_000


def gold_cluster_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite gold daily revenue clustered on order date and channel group; rows do not change."""
    store = _store(spark, "gold_cluster_compact")
    store.overwrite("gold_daily_revenue", build_daily_revenue(latest_orders(spark, data_dir)),
                    inputs=["silver_sales_orders"])
    rows = store.history("gold_daily_revenue").agg(F.max("rows")).first()[0] or 0
    current = store.read("gold_daily_revenue")
    files = max(1, -(-rows // ROWS_PER_FILE_TARGET))
    store.overwrite("gold_daily_revenue", cluster_by(current, ["order_date", "channel_group"], files),
                    operation="OPTIMIZE ZORDER BY (order_date, channel_group)", inputs=["gold_daily_revenue"])
    return store.read("gold_daily_revenue").select(*DAILY_COLUMNS)


def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per order day (one mergeable sketch per day)."""
    silver = latest_orders(spark, data_dir)
    est = distinct_estimate(silver, [F.to_date("order_date")], "customer_id", "approx_customers", "orders")
    return est.select(F.col("_k0").alias("order_date"), "orders", "approx_customers")


def customer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers with a second fulfilled order within 30, 60 and 90 days, per month of their first.

    Orders are counted per customer and day first, so a window holds at most
    one row for each day, however many orders a customer has.
    """
    days = fulfilled(latest_orders(spark, data_dir)).groupBy("customer_id", F.to_date("order_date").alias("first")).count()
    per_customer = Window.partitionBy("customer_id").orderBy("first")
    firsts = (days.select("first", F.row_number().over(per_customer).alias("n"),
                          F.when(F.col("count") > 1, F.col("first")).otherwise(F.lead("first").over(per_customer)).alias("second"))
              .filter("n = 1").withColumn("gap", F.datediff("second", "first")))
    return firsts.groupBy(F.trunc("first", "month").alias("first_order_month")).agg(
        F.count("*").alias("customers"),
        *[money.ratio_half_up(F.count_if(F.col("gap") <= d), F.count("*"), 4).alias(f"rate_{d}") for d in (30, 60, 90)])


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per category.

    The quantile sketch merges map-side, so a category holding most orders is
    summarised in parallel; rank error is about 1/10,000.
    """
    silver = latest_orders(spark, data_dir)
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], 10000)
    return (silver.groupBy("category").agg(F.count("*").alias("orders"), q.alias("_q"))
            .select("category", "orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that gold daily revenue conserves silver's order count and revenue."""
    silver = latest_orders(spark, data_dir)
    daily = build_daily_revenue(silver)
    s = silver.agg(F.count("*").alias("silver_orders"), money.exact_sum("total_amount").alias("_s"))
    g = daily.agg(F.struct(F.sum("order_count").alias("gold_orders"),
                           F.sum(F.col("total_revenue").cast(DecimalType(38, 2))).alias("_g"),
                           F.count("*").alias("gold_groups"))).scalar()
    # The gold side is a one-row aggregate read as a scalar subquery.
    both = s.select("*", g.getField("gold_orders").alias("gold_orders"), g.getField("_g").alias("_g"),
                    g.getField("gold_groups").alias("gold_groups"))
    return both.select(
        "silver_orders", F.coalesce("gold_orders", F.lit(0)).cast("long").alias("gold_orders"),
        money.round_half_up(F.col("_s")).alias("silver_revenue"),
        money.round_half_up(F.col("_g")).alias("gold_revenue"),
        "gold_groups",
        (F.col("silver_orders") == F.coalesce("gold_orders", F.lit(0))).alias("counts_match"),
        (F.abs(F.coalesce(F.round("_s", 2), F.lit(0)) - F.coalesce("_g", F.lit(0)))
         <= F.col("gold_groups") * F.lit(0.005)).alias("revenue_match"),
    )


# ------------------------------------------------------------- reference SQL

_SILVER = f"silver AS ({SILVER_ORDERS_SQL})"

GOLD_DAILY_REVENUE_SQL = f"""
WITH {_SILVER}, g AS (
  SELECT CAST(order_date AS DATE) AS order_date, order_year, order_month, order_quarter, channel_group,
    category, revenue_band, count(*) AS n, sum(CAST(round(total_amount * 100) AS BIGINT)) AS cents,
    CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT customer_id) AS customers,
    CAST(count(*) FILTER (WHERE is_fulfilled) AS BIGINT) AS fulfilled
  FROM silver GROUP BY ALL
)
SELECT order_date, order_year, order_month, order_quarter, channel_group, category, revenue_band,
  n AS order_count, cents / 100.0 AS total_revenue,
  ((2 * cents + n) // (2 * n)) / 100.0 AS avg_order_value, units AS total_units_sold,
  customers AS unique_customers, fulfilled AS fulfilled_orders,
  ((20000 * fulfilled + n) // (2 * n)) / 10000.0 AS fulfillment_rate
FROM g
"""

DAILY_REVENUE_BY_CHANNEL_SQL = f"""
WITH {_SILVER}
SELECT CAST(order_date AS DATE) AS order_date, channel_group, count(*) AS orders,
  sum(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS revenue, count(DISTINCT customer_id) AS customers,
  CASE WHEN count(is_fulfilled) > 0 THEN
    ((20000 * count(*) FILTER (WHERE is_fulfilled) + count(is_fulfilled)) // (2 * count(is_fulfilled))) / 10000.0 END
    AS fulfillment_rate
FROM silver GROUP BY ALL
"""

PRODUCT_RANK_SQL = f"""
WITH {_SILVER}, p AS (
  SELECT product_id, product_name, category, order_year, order_quarter,
    CAST(sum(quantity) AS BIGINT) AS units, sum(CAST(round(total_amount * 100) AS BIGINT)) AS cents
  FROM silver GROUP BY ALL
)
SELECT product_id, product_name, category, order_year, order_quarter, units, cents / 100.0 AS revenue,
  CAST(rank() OVER (PARTITION BY category, order_year, order_quarter ORDER BY cents DESC) AS INTEGER)
    AS rank_in_category
FROM p
"""

SILVER_PRODUCTS_CTE = """
silver_products AS (
  SELECT product_id, product_name, category, base_price, sum(warehouse_qty) AS warehouse_qty,
    count(DISTINCT supplier_id) AS active_suppliers, min(lead_days) AS min_lead_days
  FROM product_catalog WHERE is_active GROUP BY ALL
)"""

GOLD_PRODUCT_PERFORMANCE_SQL = f"""
WITH {_SILVER}, {SILVER_PRODUCTS_CTE}, p AS (
  SELECT product_id, product_name, category, order_year, order_quarter, count(*) AS orders,
    CAST(sum(quantity) AS BIGINT) AS units, sum(CAST(round(total_amount * 100) AS BIGINT)) AS cents
  FROM silver GROUP BY ALL
), s AS (SELECT product_id, max(warehouse_qty) AS current_stock FROM silver_products GROUP BY product_id),
r AS (
  SELECT p.*, CAST(rank() OVER (PARTITION BY category, order_year, order_quarter ORDER BY cents DESC) AS INTEGER)
      AS rank_in_category,
    sum(cents) OVER (PARTITION BY category, order_year, order_quarter) AS cat_cents
  FROM p
)
SELECT r.product_id, product_name, category, order_year, order_quarter, orders, units, cents / 100.0 AS revenue,
  CAST(current_stock AS BIGINT) AS current_stock, rank_in_category,
  ((20000 * cents + cat_cents) // (2 * cat_cents)) / 10000.0 AS category_share
FROM r LEFT JOIN s ON r.product_id = s.product_id
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT * FROM ({GOLD_PRODUCT_PERFORMANCE_SQL}) WHERE rank_in_category <= 3
ORDER BY order_year, order_quarter, category NULLS FIRST, rank_in_category, product_id
"""


def _segments_sql(anchor: str) -> str:
    return f"""
WITH {_SILVER}, c AS (
  SELECT customer_id, max(CAST(order_date AS DATE)) AS last_order_date, count(*) AS frequency,
    sum(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS monetary
  FROM silver WHERE is_fulfilled GROUP BY customer_id
), r AS (
  SELECT *, CAST(date_diff('day', last_order_date, {anchor}) AS INTEGER) AS recency_days FROM c
), s AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
  FROM r
)
SELECT customer_id, last_order_date, frequency, monetary, recency_days, r_score, f_score, m_score,
  r_score + f_score + m_score AS rfm_score,
  CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champion' WHEN r_score + f_score + m_score >= 10 THEN 'Loyal'
       WHEN r_score + f_score + m_score >= 7 THEN 'Potential' WHEN r_score + f_score + m_score >= 4 THEN 'At Risk'
       ELSE 'Lost' END AS customer_segment
FROM s
"""


GOLD_CUSTOMER_SEGMENTS_SQL = _segments_sql("(SELECT max(last_order_date) FROM c)")
CUSTOMER_SEGMENTS_AS_OF_SQL = _segments_sql("DATE '2025-06-30'")

CATEGORY_SHARE_SQL = f"""
SELECT product_id, product_name, category, order_year, order_quarter, revenue, category_share
FROM ({GOLD_PRODUCT_PERFORMANCE_SQL})
"""

QUANTILE_SCORES_SQL = f"""
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score FROM ({GOLD_CUSTOMER_SEGMENTS_SQL})
"""

RECENCY_AS_OF_SQL = f"""
SELECT customer_id, last_order_date, recency_days FROM ({GOLD_CUSTOMER_SEGMENTS_SQL})
"""

SEGMENT_DISTRIBUTION_SQL = f"""
SELECT customer_segment, count(*) AS customers FROM ({GOLD_CUSTOMER_SEGMENTS_SQL})
GROUP BY customer_segment ORDER BY customers DESC, customer_segment
"""

GOLD_EXECUTIVE_SUMMARY_SQL = f"""
WITH {_SILVER}, q AS (
  SELECT order_year, order_quarter, sum(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS revenue,
    count(*) AS orders, count(DISTINCT customer_id) AS active_customers,
    CASE WHEN count(is_fulfilled) > 0 THEN
      ((20000 * count(*) FILTER (WHERE is_fulfilled) + count(is_fulfilled)) // (2 * count(is_fulfilled))) / 10000.0 END
      AS fulfillment_rate
  FROM silver GROUP BY ALL
), seg AS ({GOLD_CUSTOMER_SEGMENTS_SQL}),
l AS (
  SELECT CAST(year(last_order_date) AS INTEGER) AS order_year, CAST(quarter(last_order_date) AS INTEGER) AS order_quarter,
    count(*) FILTER (WHERE customer_segment = 'Champion') AS champions, count(*) FILTER (WHERE customer_segment = 'At Risk') AS at_risk
  FROM seg GROUP BY ALL
)
SELECT q.order_year, q.order_quarter, revenue, orders, active_customers, fulfillment_rate,
  CAST(coalesce(champions, 0) AS BIGINT) AS champions_last_active,
  CAST(coalesce(at_risk, 0) AS BIGINT) AS at_risk_last_active
FROM q LEFT JOIN l ON q.order_year = l.order_year AND q.order_quarter = l.order_quarter
ORDER BY q.order_year, q.order_quarter
"""

CHANNEL_QUARTER_REVENUE_SQL = f"""
WITH {_SILVER}
SELECT channel_group, order_year, order_quarter, count(*) AS orders,
  sum(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS revenue,
  CASE WHEN count(is_fulfilled) > 0 THEN
    ((2000 * count(*) FILTER (WHERE is_fulfilled) + count(is_fulfilled)) // (2 * count(is_fulfilled))) / 1000.0 END
    AS fulfilled_share
FROM silver GROUP BY ALL
ORDER BY order_year, order_quarter, revenue DESC, channel_group
"""

GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH {_SILVER}, early_silver AS ({SILVER_ORDERS_SQL.replace("FROM shop_orders", "FROM shop_orders WHERE _ingest_timestamp < TIMESTAMPTZ '2025-12-01 00:00:00+00'")}),
latest AS (SELECT max(order_year * 100 + order_month) AS ym FROM silver),
early AS ({GOLD_DAILY_REVENUE_SQL.replace("FROM silver GROUP BY ALL", "FROM early_silver GROUP BY ALL")}),
fresh AS ({GOLD_DAILY_REVENUE_SQL.replace("FROM silver GROUP BY ALL",
                                          "FROM silver WHERE order_year * 100 + order_month = (SELECT ym FROM latest) GROUP BY ALL")})
SELECT * FROM early e WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.order_date IS NOT DISTINCT FROM e.order_date
    AND f.channel_group IS NOT DISTINCT FROM e.channel_group AND f.category IS NOT DISTINCT FROM e.category
    AND f.revenue_band IS NOT DISTINCT FROM e.revenue_band)
UNION ALL SELECT * FROM fresh
"""

GOLD_CLUSTER_COMPACT_SQL = GOLD_DAILY_REVENUE_SQL

RECONCILE_LAYERS_SQL = f"""
WITH {_SILVER}, g AS ({GOLD_DAILY_REVENUE_SQL}),
s AS (SELECT count(*) AS n, sum(CAST(round(total_amount * 100) AS BIGINT)) AS cents FROM silver),
t AS (SELECT CAST(sum(order_count) AS BIGINT) AS n, sum(CAST(round(total_revenue * 100) AS BIGINT)) AS cents,
        count(*) AS groups FROM g)
SELECT s.n AS silver_orders, t.n AS gold_orders, s.cents / 100.0 AS silver_revenue, t.cents / 100.0 AS gold_revenue,
  t.groups AS gold_groups, s.n = t.n AS counts_match,
  abs(s.cents - t.cents) / 100.0 <= t.groups * 0.005 AS revenue_match
FROM s, t
"""

CUSTOMER_REPEAT_RATE_SQL = f"""
WITH {_SILVER}, o AS (
  SELECT customer_id, CAST(order_date AS DATE) AS d, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS rn
  FROM silver WHERE is_fulfilled
), c AS (
  SELECT min(d) FILTER (WHERE rn = 1) AS f, min(d) FILTER (WHERE rn = 2) AS s FROM o GROUP BY customer_id
), m AS (
  SELECT CAST(date_trunc('month', f) AS DATE) AS first_order_month, count(*) AS n, count(*) FILTER (WHERE s - f <= 30) AS a,
    count(*) FILTER (WHERE s - f <= 60) AS b, count(*) FILTER (WHERE s - f <= 90) AS c FROM c GROUP BY ALL
)
SELECT first_order_month, n AS customers, ((20000 * a + n) // (2 * n)) / 10000.0 AS rate_30,
  ((20000 * b + n) // (2 * n)) / 10000.0 AS rate_60, ((20000 * c + n) // (2 * n)) / 10000.0 AS rate_90
FROM m
"""
