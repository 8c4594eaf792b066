"""Order lines: typing, validation, deduplication and the silver orders table.

Bronze order lines keep every CSV cell as raw text.  Silver converts the
numeric and time columns with strict rules, drops lines that break the silver
contract, keeps the newest valid line per order and adds business columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import parse
from tidewater.operators.dedup import latest_per_key
from tidewater.session import read_table, run_dir
from tidewater.sources.tables import TableStore

# The sixteen data columns of an order landing file, in table order.
ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "product_name", "category", "quantity",
    "unit_price", "total_amount", "order_date", "status", "payment_type", "channel",
    "customer_email", "customer_city", "customer_state", "discount_pct",
]
PROVENANCE = ["_source_file", "_file_mod_time", "_ingest_timestamp"]

# Accepted values of the order enumerations.
ORDER_STATUSES = ["completed", "pending", "shipped", "cancelled", "returned"]
PAYMENT_TYPES = ["credit_card", "debit_card", "paypal", "apple_pay", "bank_transfer"]
CHANNELS = ["web", "mobile_app", "marketplace", "in_store"]

SILVER_COLUMNS = ORDER_COLUMNS + [
    "_source_file", "_ingest_timestamp", "revenue_band", "is_fulfilled", "channel_group",
    "order_year", "order_month", "order_quarter",
]


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded order lines: raw text cells plus file provenance."""
    return read_table(spark, data_dir, "shop_orders")


def typed_columns() -> dict[str, Column]:
    """Conversions of the typed order columns; bad text becomes NULL."""
    return {
        "quantity": parse.whole_number("quantity"),
        "discount_pct": parse.whole_number("discount_pct"),
        "unit_price": parse.plain_decimal("unit_price"),
        "total_amount": parse.plain_decimal("total_amount"),
        "order_date": parse.local_timestamp("order_date"),
    }


def cast_orders(bronze: DataFrame) -> DataFrame:
    """Convert quantity, discount, prices and order date; no row is lost."""
    return bronze.withColumns(typed_columns())


def valid_order(prefix: str = "") -> Column:
    """The silver contract on a typed line: keys and date present, positive amount and quantity.

    NULL results count as failures; NaN and infinities are not positive amounts.
    """
    amount = F.col(prefix + "total_amount")
    return (
        F.col(prefix + "order_id").isNotNull()
        & F.col(prefix + "customer_id").isNotNull()
        & F.col(prefix + "order_date").isNotNull()
        & F.coalesce((amount > 0) & ~F.isnan(amount) & (amount < float("inf")), F.lit(False))
        & F.coalesce(F.col(prefix + "quantity") > 0, F.lit(False))
    )


def business_columns(df: DataFrame) -> DataFrame:
    """Revenue band, fulfilment flag, channel group and calendar parts of the order date."""
    amount, status, channel, ts = F.col("total_amount"), F.col("status"), F.col("channel"), F.col("order_date")
    return df.withColumns({
        "revenue_band": F.when(amount >= 500, "HIGH").when(amount >= 100, "MEDIUM").otherwise("LOW"),
        "is_fulfilled": status.isin("completed", "shipped"),
        "channel_group": F.when(channel.isin("web", "mobile_app"), "DIGITAL")
        .when(channel == "marketplace", "MARKETPLACE")
        .otherwise("RETAIL"),
        "order_year": F.year(ts),
        "order_month": F.month(ts),
        "order_quarter": F.quarter(ts),
    })


def valid_raw_lines(bronze: DataFrame) -> DataFrame:
    """Raw lines whose converted values pass the silver contract, exact repeats kept.

    The conversions are evaluated for the check only; the lines stay raw text,
    so deduplication carries each value once and converts after.
    """
    typed = typed_columns()
    check = valid_order("_chk_")
    return (bronze.withColumns({f"_chk_{c}": e for c, e in typed.items()})
            .withColumns({f"_chk_{c}": F.col(c) for c in ("order_id", "customer_id")})
            .filter(check)
            .select(*ORDER_COLUMNS, *PROVENANCE))


def newest_lines(valid_raw: DataFrame) -> DataFrame:
    """Newest valid line per order id, by load time, file time, file, then raw text; still raw.

    The newest of several groups' newest lines is the newest of all, so the
    result can be stored and later merged with new lines.
    """
    order = ["_ingest_timestamp", "_file_mod_time", "_source_file"] + ORDER_COLUMNS[1:]
    return latest_per_key(valid_raw, ["order_id"], order)


def dedup_orders(valid_raw: DataFrame) -> DataFrame:
    """The newest valid line per order id, typed."""
    return cast_orders(newest_lines(valid_raw))


def build_silver_orders(bronze: DataFrame) -> DataFrame:
    """Type, validate, keep the latest version of each order, add business columns."""
    latest = dedup_orders(valid_raw_lines(bronze))
    return business_columns(latest).select(*SILVER_COLUMNS)


# ---------------------------------------------------------------- queries


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of silver orders, computed where they are used."""
    return build_silver_orders(bronze_orders(spark, data_dir))


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace silver orders: one typed, valid, newest line per order, stamped with the run time."""
    store = TableStore(spark, run_dir(spark, "silver_orders"))
    store.overwrite("silver_sales_orders", latest_orders(spark, data_dir).withColumn("_silver_timestamp", F.current_timestamp()),
                    inputs=["bronze_sales_orders"])
    return store.read("silver_sales_orders").select(*SILVER_COLUMNS)


def safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze line with quantity, discount, prices and order date converted; none is lost."""
    return cast_orders(bronze_orders(spark, data_dir)).select(*ORDER_COLUMNS, *PROVENANCE)


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines that pass the silver contract, before deduplication."""
    typed = cast_orders(bronze_orders(spark, data_dir)).filter(valid_order())
    return typed.select("order_id", "customer_id", "quantity", "unit_price", "total_amount", "order_date",
                        "status", "channel", "_source_file", "_ingest_timestamp")


def business_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business columns for every valid order line, repeats kept."""
    typed = cast_orders(bronze_orders(spark, data_dir)).filter(valid_order())
    return business_columns(typed).select(
        "order_id", "_source_file", "total_amount", "status", "channel", "revenue_band",
        "is_fulfilled", "channel_group", "order_year", "order_month", "order_quarter")


def dedup_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid line per order id: the latest ingested, with a full tie-break."""
    latest = dedup_orders(valid_raw_lines(bronze_orders(spark, data_dir)))
    return latest.select("order_id", "_source_file", "_ingest_timestamp", "status", "total_amount", "quantity")


# Reasons a line fails the silver contract, in report order.
QUARANTINE_REASONS = ["missing_order_id", "missing_customer_id", "bad_order_date", "bad_total_amount", "bad_quantity"]


def quarantine(bronze: DataFrame) -> DataFrame:
    """Lines that fail the silver contract, with every failing reason in order."""
    raw = bronze.withColumns({"total_amount_raw": F.col("total_amount"), "quantity_raw": F.col("quantity")})
    typed = cast_orders(raw)
    amount = F.col("total_amount")
    checks = [
        F.col("order_id").isNull(),
        F.col("customer_id").isNull(),
        F.col("order_date").isNull(),
        F.coalesce(~((amount > 0) & ~F.isnan(amount) & (amount < float("inf"))), F.lit(True)),
        F.coalesce(F.col("quantity") <= 0, F.lit(True)),
    ]
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, QUARANTINE_REASONS)]),
        lambda r: r.isNotNull(),
    )
    return (typed.withColumn("reasons", reasons)
            .filter(F.size("reasons") > 0)
            .select("order_id", "_source_file", "total_amount_raw", "quantity_raw", "reasons"))


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines set aside in their own table with the reasons they fail the silver contract."""
    store = TableStore(spark, run_dir(spark, "order_quarantine"))
    store.overwrite("order_quarantine", quarantine(bronze_orders(spark, data_dir)), inputs=["bronze_sales_orders"])
    return store.read("order_quarantine")


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids delivered more than once: lines, files, distinct versions, first and last load."""
    bronze = bronze_orders(spark, data_dir).filter(F.col("order_id").isNotNull())
    # A version is one distinct combination of the data columns, NULL equal to NULL.
    version = F.struct(*[F.col(c) for c in ORDER_COLUMNS[1:]])
    return (bronze.groupBy("order_id")
            .agg(F.count("*").alias("lines"),
                 F.count_distinct("_source_file").alias("files"),
                 F.count_distinct(version).alias("versions"),
                 F.min("_ingest_timestamp").alias("first_ingest"),
                 F.max("_ingest_timestamp").alias("last_ingest"))
            .filter(F.col("lines") > 1))


def preview_limit(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ten whole rows of silver orders."""
    return latest_orders(spark, data_dir).select(
        "order_id", "customer_id", "status", "total_amount", "order_date").limit(n)


def table_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver orders as a table, then read that table as a stream of its files into a copy."""
    from tidewater.streaming.declarative import stream_table

    root = run_dir(spark, "table_stream_read")
    store = TableStore(spark, f"{root}/tables")
    store.overwrite("silver_sales_orders", build_silver_orders(bronze_orders(spark, data_dir)))

    def copy(batch: DataFrame, batch_id: int) -> None:
        store.append("silver_sales_orders_copy", batch, operation="STREAMING UPDATE", version=batch_id + 1)

    query = (stream_table(spark, store, "silver_sales_orders").writeStream.foreachBatch(copy)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read("silver_sales_orders_copy").select(*SILVER_COLUMNS)


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded order rows per landing file, in path order."""
    return (bronze_orders(spark, data_dir).groupBy("_source_file").agg(F.count("*").alias("rows"))
            .orderBy("_source_file"))


# ------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what the jobs above return.

SILVER_ORDERS_SQL = r"""
WITH typed AS (
  SELECT *,
    try_cast(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS q_int,
    try_cast(regexp_extract(discount_pct, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS d_int,
    CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?') THEN unit_price::DOUBLE END AS up_d,
    CASE WHEN regexp_full_match(total_amount, '[+-]?[0-9]+(\.[0-9]+)?') THEN total_amount::DOUBLE END AS ta_d,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(order_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS od_ts
  FROM shop_orders
), valid AS (
  SELECT * FROM typed
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND od_ts IS NOT NULL
    AND ta_d > 0 AND q_int > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
    _ingest_timestamp DESC, _file_mod_time DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, product_name DESC NULLS LAST,
    category DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
    total_amount DESC NULLS LAST, order_date DESC NULLS LAST, status DESC NULLS LAST,
    payment_type DESC NULLS LAST, channel DESC NULLS LAST, customer_email DESC NULLS LAST,
    customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
  FROM valid
)
SELECT order_id, customer_id, product_id, product_name, category, q_int AS quantity,
  up_d AS unit_price, ta_d AS total_amount, od_ts AS order_date, status, payment_type, channel,
  customer_email, customer_city, customer_state, d_int AS discount_pct, _source_file, _ingest_timestamp,
  CASE WHEN ta_d >= 500 THEN 'HIGH' WHEN ta_d >= 100 THEN 'MEDIUM' ELSE 'LOW' END AS revenue_band,
  CASE WHEN status IS NULL THEN NULL ELSE status IN ('completed', 'shipped') END AS is_fulfilled,
  CASE WHEN channel IN ('web', 'mobile_app') THEN 'DIGITAL' WHEN channel = 'marketplace' THEN 'MARKETPLACE'
       ELSE 'RETAIL' END AS channel_group,
  CAST(year(od_ts) AS INTEGER) AS order_year, CAST(month(od_ts) AS INTEGER) AS order_month,
  CAST(quarter(od_ts) AS INTEGER) AS order_quarter
FROM ranked WHERE rn = 1
"""

SAFE_CAST_SQL = r"""
SELECT order_id, customer_id, product_id, product_name, category,
  try_cast(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS quantity,
  CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?') THEN unit_price::DOUBLE END AS unit_price,
  CASE WHEN regexp_full_match(total_amount, '[+-]?[0-9]+(\.[0-9]+)?') THEN total_amount::DOUBLE END AS total_amount,
  CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(replace(order_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_date,
  status, payment_type, channel, customer_email, customer_city, customer_state,
  try_cast(regexp_extract(discount_pct, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS discount_pct,
  _source_file, _file_mod_time, _ingest_timestamp
FROM shop_orders
"""

VALID_ORDERS_SQL = r"""
WITH typed AS (
  SELECT *,
    try_cast(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS q_int,
    CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?') THEN unit_price::DOUBLE END AS up_d,
    CASE WHEN regexp_full_match(total_amount, '[+-]?[0-9]+(\.[0-9]+)?') THEN total_amount::DOUBLE END AS ta_d,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(order_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS od_ts
  FROM shop_orders
)
SELECT order_id, customer_id, q_int AS quantity, up_d AS unit_price, ta_d AS total_amount,
  od_ts AS order_date, status, channel, _source_file, _ingest_timestamp
FROM typed
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND od_ts IS NOT NULL AND ta_d > 0 AND q_int > 0
"""

BUSINESS_COLUMNS_SQL = f"""
SELECT order_id, _source_file, total_amount, status, channel,
  CASE WHEN total_amount >= 500 THEN 'HIGH' WHEN total_amount >= 100 THEN 'MEDIUM' ELSE 'LOW' END AS revenue_band,
  CASE WHEN status IS NULL THEN NULL ELSE status IN ('completed', 'shipped') END AS is_fulfilled,
  CASE WHEN channel IN ('web', 'mobile_app') THEN 'DIGITAL' WHEN channel = 'marketplace' THEN 'MARKETPLACE'
       ELSE 'RETAIL' END AS channel_group,
  CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
  CAST(quarter(order_date) AS INTEGER) AS order_quarter
FROM ({VALID_ORDERS_SQL})
"""

DEDUP_LATEST_ORDERS_SQL = f"""
SELECT order_id, _source_file, _ingest_timestamp, status, total_amount, quantity FROM ({SILVER_ORDERS_SQL})
"""

ORDER_QUARANTINE_SQL = r"""
WITH typed AS (
  SELECT order_id, customer_id, _source_file, total_amount AS total_amount_raw, quantity AS quantity_raw,
    try_cast(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS q_int,
    CASE WHEN regexp_full_match(total_amount, '[+-]?[0-9]+(\.[0-9]+)?') THEN total_amount::DOUBLE END AS ta_d,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(order_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS od_ts
  FROM shop_orders
), r AS (
  SELECT *, list_filter([
    CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN od_ts IS NULL THEN 'bad_order_date' END,
    CASE WHEN ta_d IS NULL OR NOT (ta_d > 0) THEN 'bad_total_amount' END,
    CASE WHEN q_int IS NULL OR q_int <= 0 THEN 'bad_quantity' END], lambda x: x IS NOT NULL) AS reasons
  FROM typed
)
SELECT order_id, _source_file, total_amount_raw, quantity_raw, reasons FROM r WHERE len(reasons) > 0
"""

DUPLICATE_ORDER_REPORT_SQL = """
WITH b AS (SELECT * FROM shop_orders WHERE order_id IS NOT NULL),
v AS (SELECT DISTINCT order_id, customer_id, product_id, product_name, category, quantity, unit_price,
        total_amount, order_date, status, payment_type, channel, customer_email, customer_city,
        customer_state, discount_pct FROM b)
SELECT b.order_id, count(*) AS lines, count(DISTINCT _source_file) AS files,
  (SELECT count(*) FROM v WHERE v.order_id = b.order_id) AS versions,
  min(_ingest_timestamp) AS first_ingest, max(_ingest_timestamp) AS last_ingest
FROM b GROUP BY b.order_id HAVING count(*) > 1
"""

ROWS_PER_FILE_SQL = """
SELECT _source_file, count(*) AS rows FROM shop_orders GROUP BY _source_file ORDER BY _source_file
"""
