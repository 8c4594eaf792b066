"""Quality checks: bronze profiling, named expectations, table contracts and layer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import parse
from tidewater.operators.quality import Expectation, dq_metrics, expectation_report, keep_expected, stack_counts
from tidewater.plans import changes, events, orders
from tidewater.plans.catalog import build_silver_products, catalog
from tidewater.session import run_dir
from tidewater.sources.tables import TableStore

# Rules of the streaming silver orders: five drop rules and two warn rules.
ORDER_RULES = [
    Expectation("valid_order_id", "order_id IS NOT NULL"),
    Expectation("valid_customer", "customer_id IS NOT NULL"),
    Expectation("valid_order_date", "order_date IS NOT NULL"),
    Expectation("positive_amount", "total_amount > 0"),
    Expectation("positive_quantity", "quantity > 0"),
    Expectation("known_status", "status IN ({})".format(", ".join(f"'{v}'" for v in orders.ORDER_STATUSES)), "warn"),
    Expectation("known_channel", "channel IN ({})".format(", ".join(f"'{v}'" for v in orders.CHANNELS)), "warn"),
]


def bronze_order_checks(bronze: DataFrame) -> DataFrame:
    """Ten checks over raw bronze orders: five not-null, two positive, three accepted-value."""
    return dq_metrics(
        bronze, "bronze_orders",
        not_null=["order_id", "customer_id", "product_id", "total_amount", "order_date"],
        positive={"quantity": parse.whole_number("quantity"), "unit_price": parse.plain_decimal("unit_price")},
        accepted={"status": orders.ORDER_STATUSES, "payment_type": orders.PAYMENT_TYPES,
                  "channel": orders.CHANNELS})


def streaming_silver_orders_rows(bronze: DataFrame) -> DataFrame:
    """Typed, enriched order rows before the rules are applied (no deduplication)."""
    return orders.business_columns(orders.cast_orders(bronze))


# ---------------------------------------------------------------- queries


def bronze_dq_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten bronze order checks, counted in one pass, without writing them anywhere."""
    return bronze_order_checks(orders.bronze_orders(spark, data_dir))


EXPECTED_ORDER_COLUMNS = orders.ORDER_COLUMNS + ["_source_file", "revenue_band", "is_fulfilled", "channel_group",
                                                 "order_year", "order_month", "order_quarter"]


def expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, enriched order lines that pass the five drop rules; warn rules keep their rows."""
    rows = streaming_silver_orders_rows(orders.bronze_orders(spark, data_dir))
    return keep_expected(rows, ORDER_RULES).select(*EXPECTED_ORDER_COLUMNS)


def orders_dq_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw bronze orders in one pass and append the results to the quality log."""
    store = TableStore(spark, run_dir(spark, "orders_dq_log"))
    store.append("silver_dq_log", bronze_order_checks(orders.bronze_orders(spark, data_dir)),
                 inputs=["bronze_sales_orders"])
    return store.read("silver_dq_log")


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed rows per named rule of the streaming silver orders and events."""
    order_rows = streaming_silver_orders_rows(orders.bronze_orders(spark, data_dir))
    event_rows = events.flatten(events.raw_events(spark, data_dir))
    return (expectation_report(order_rows, "silver_orders", ORDER_RULES)
            .unionByName(expectation_report(event_rows, "silver_events", events.EVENT_RULES)))


def table_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts on silver orders and the type-1 change table, one row per check."""
    silver = orders.silver_orders(spark, data_dir)
    scd1 = changes.build_scd1(spark, data_dir)
    s = silver.agg(
        F.count("*").alias("_n"),
        F.count_if(F.col("order_id").isNull()).alias("silver_null_order_id"),
        F.count_if(F.coalesce(F.col("total_amount") <= 0, F.lit(True))).alias("silver_nonpositive_amount"))
    dup_silver = silver.groupBy("order_id").count().filter(F.col("count") > 1).agg(F.count("*")).scalar()
    dup_scd1 = scd1.groupBy("order_id").count().filter(F.col("count") > 1).agg(F.count("*")).scalar()
    # The duplicate counts are one-row aggregates read as scalar subqueries.
    one = s.select("*", dup_silver.alias("silver_duplicate_order_id"), dup_scd1.alias("scd1_duplicate_order_id"),
                   F.when(F.col("_n") == 0, 1).otherwise(0).alias("silver_not_empty"))
    names = ["silver_not_empty", "silver_null_order_id", "silver_nonpositive_amount", "silver_duplicate_order_id",
             "scd1_duplicate_order_id"]
    rows = stack_counts(one.select(*[F.col(n).cast("long").alias(n) for n in names]), names, "check", "failures")
    return rows.select("check", "failures", (F.col("failures") == 0).alias("passed"))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the bronze and silver tables after a full run."""
    tables = {
        "bronze_sales_orders": orders.bronze_orders(spark, data_dir),
        "silver_sales_orders": orders.latest_orders(spark, data_dir),
        "bronze_customer_events": events.raw_events(spark, data_dir),
        "silver_customer_events": events.build_silver_events(events.raw_events(spark, data_dir)),
        "silver_products": build_silver_products(catalog(spark, data_dir)),
    }
    out = None
    for name, df in tables.items():
        part = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------- reference SQL

ORDERS_DQ_COUNTS_SQL = r"""
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE order_id IS NULL) AS c1, count(*) FILTER (WHERE customer_id IS NULL) AS c2,
    count(*) FILTER (WHERE product_id IS NULL) AS c3, count(*) FILTER (WHERE total_amount IS NULL) AS c4,
    count(*) FILTER (WHERE order_date IS NULL) AS c5,
    count(*) FILTER (WHERE try_cast(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0) AS c6,
    count(*) FILTER (WHERE regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?') AND try_cast(unit_price AS DOUBLE) <= 0) AS c7,
    count(*) FILTER (WHERE status NOT IN ('completed', 'pending', 'shipped', 'cancelled', 'returned')) AS c8,
    count(*) FILTER (WHERE payment_type NOT IN ('credit_card', 'debit_card', 'paypal', 'apple_pay', 'bank_transfer'))
      AS c9,
    count(*) FILTER (WHERE channel NOT IN ('web', 'mobile_app', 'marketplace', 'in_store')) AS c10
  FROM shop_orders
)
SELECT 'bronze_orders' AS table_name, "check", bad_rows, total AS total_rows,
  CASE WHEN bad_rows = 0 THEN 'PASS' ELSE 'WARN' END AS status
FROM c, LATERAL (VALUES ('not_null:order_id', c1), ('not_null:customer_id', c2), ('not_null:product_id', c3),
  ('not_null:total_amount', c4), ('not_null:order_date', c5), ('positive:quantity', c6), ('positive:unit_price', c7),
  ('accepted_values:status', c8), ('accepted_values:payment_type', c9), ('accepted_values:channel', c10))
  v("check", bad_rows)
"""


def _expectations_sql() -> str:
    from tidewater.plans.events import FLATTEN_EVENTS_SQL
    from tidewater.plans.orders import VALID_ORDERS_SQL
    typed = VALID_ORDERS_SQL.split("SELECT order_id, customer_id, q_int")[0]
    return typed + f""", o AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE order_id IS NOT NULL) AS valid_order_id,
    count(*) FILTER (WHERE customer_id IS NOT NULL) AS valid_customer,
    count(*) FILTER (WHERE od_ts IS NOT NULL) AS valid_order_date,
    count(*) FILTER (WHERE ta_d > 0) AS positive_amount,
    count(*) FILTER (WHERE q_int > 0) AS positive_quantity,
    count(*) FILTER (WHERE status IN ('completed', 'pending', 'shipped', 'cancelled', 'returned')) AS known_status,
    count(*) FILTER (WHERE channel IN ('web', 'mobile_app', 'marketplace', 'in_store')) AS known_channel,
    count(*) FILTER (WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND od_ts IS NOT NULL AND ta_d > 0
      AND q_int > 0) AS out_rows
  FROM typed
), e AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE event_id IS NOT NULL) AS valid_event_id,
    count(*) FILTER (WHERE user_id IS NOT NULL) AS valid_user,
    count(*) FILTER (WHERE event_time IS NOT NULL) AS valid_event_time,
    count(*) FILTER (WHERE event_type IN ('page_view', 'add_to_cart', 'purchase', 'search', 'wishlist_add', 'review'))
      AS known_event_type,
    count(*) FILTER (WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL) AS out_rows
  FROM ({FLATTEN_EVENTS_SQL})
)
SELECT 'silver_orders' AS dataset, rule, action, passed AS passed_rows, total - passed AS failed_rows,
  out_rows AS output_rows
FROM o, LATERAL (VALUES ('valid_order_id', 'drop', valid_order_id), ('valid_customer', 'drop', valid_customer),
  ('valid_order_date', 'drop', valid_order_date), ('positive_amount', 'drop', positive_amount),
  ('positive_quantity', 'drop', positive_quantity), ('known_status', 'warn', known_status),
  ('known_channel', 'warn', known_channel)) v(rule, action, passed)
UNION ALL
SELECT 'silver_events', rule, action, passed, total - passed, out_rows
FROM e, LATERAL (VALUES ('valid_event_id', 'drop', valid_event_id), ('valid_user', 'drop', valid_user),
  ('valid_event_time', 'drop', valid_event_time), ('known_event_type', 'warn', known_event_type)) v(rule, action, passed)
"""


EXPECTATION_METRICS_SQL = _expectations_sql()


def _expect_or_drop_sql() -> str:
    from tidewater.plans.orders import SILVER_ORDERS_SQL
    return SILVER_ORDERS_SQL.split("), ranked AS (")[0] + """)
SELECT order_id, customer_id, product_id, product_name, category, q_int AS quantity,
  up_d AS unit_price, ta_d AS total_amount, od_ts AS order_date, status, payment_type, channel,
  customer_email, customer_city, customer_state, d_int AS discount_pct, _source_file,
  CASE WHEN ta_d >= 500 THEN 'HIGH' WHEN ta_d >= 100 THEN 'MEDIUM' ELSE 'LOW' END AS revenue_band,
  CASE WHEN status IS NULL THEN NULL ELSE status IN ('completed', 'shipped') END AS is_fulfilled,
  CASE WHEN channel IN ('web', 'mobile_app') THEN 'DIGITAL' WHEN channel = 'marketplace' THEN 'MARKETPLACE'
       ELSE 'RETAIL' END AS channel_group,
  CAST(year(od_ts) AS INTEGER) AS order_year, CAST(month(od_ts) AS INTEGER) AS order_month,
  CAST(quarter(od_ts) AS INTEGER) AS order_quarter
FROM valid
"""


EXPECT_OR_DROP_SQL = _expect_or_drop_sql()


def _layer_counts_sql() -> str:
    from tidewater.plans.catalog import SILVER_PRODUCTS_SQL
    from tidewater.plans.events import SILVER_EVENTS_SQL
    from tidewater.plans.orders import SILVER_ORDERS_SQL
    return f"""
SELECT 'bronze_sales_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows
UNION ALL SELECT 'silver_sales_orders', (SELECT count(*) FROM ({SILVER_ORDERS_SQL}))
UNION ALL SELECT 'bronze_customer_events', (SELECT count(*) FROM click_events)
UNION ALL SELECT 'silver_customer_events', (SELECT count(*) FROM ({SILVER_EVENTS_SQL}))
UNION ALL SELECT 'silver_products', (SELECT count(*) FROM ({SILVER_PRODUCTS_SQL}))
"""


LAYER_ROW_COUNTS_SQL = _layer_counts_sql()
