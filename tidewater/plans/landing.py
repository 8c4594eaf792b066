"""Order landing files: rescued values, schema inference and load versions of bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.orders import ORDER_COLUMNS, bronze_orders
from tidewater.session import read_table, run_dir
from tidewater.sources import schema
from tidewater.sources.tables import TableStore

# Target types of the typed order columns; the rest stay text.
ORDER_TYPES = {"quantity": "int", "discount_pct": "int", "unit_price": "double", "total_amount": "double",
               "order_date": "timestamp"}


def orders_rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded order line, the raw values that failed their type, as a JSON object."""
    typed = schema.with_rescued(bronze_orders(spark, data_dir), ORDER_TYPES)
    store = TableStore(spark, run_dir(spark, "orders_rescued_values"))
    store.overwrite("bronze_sales_orders_typed", typed, inputs=["bronze_sales_orders"])
    return (store.read("bronze_sales_orders_typed").filter(F.col("_rescued_data").isNotNull())
            .select("order_id", "_source_file", F.col("_rescued_data").alias("rescued")))


def header_columns(files: DataFrame) -> DataFrame:
    """Each column of each order file header with its 1-based position, files in arrival order."""
    orders = files.filter(F.col("landing_dir") == "orders")
    return orders.select("file_path", "modified_at",
                         F.posexplode(F.split("header_line", r"\|")).alias("pos", "column_name"))


def infer_order_schema(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Column, position in the first header that has it, inferred type, and nullability."""
    cols = header_columns(files)
    n_files = files.filter(F.col("landing_dir") == "orders").agg(F.count("*")).scalar()
    per_col = cols.groupBy("column_name").agg(
        F.min_by(F.col("pos") + 1, F.struct("modified_at", "file_path")).cast("int").alias("ordinal"),
        F.count_distinct("file_path").alias("_in_files"))
    present = [c for c in ORDER_COLUMNS if c in lines.columns]
    types = schema.infer_text_types(lines, present)
    return (per_col.join(types, "column_name", "left")
            .select("column_name", "ordinal", F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
                    (F.coalesce("has_missing", F.lit(True)) | (F.col("_in_files") < n_files)).alias("nullable")))


def orders_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and record the column types of the order landing files."""
    inferred = infer_order_schema(bronze_orders(spark, data_dir), read_table(spark, data_dir, "shop_files"))
    store = TableStore(spark, run_dir(spark, "orders_schema_inference"))
    store.overwrite("_schemas/bronze_sales_orders", inferred, inputs=["shop_files", "bronze_sales_orders"])
    return store.read("_schemas/bronze_sales_orders").select("column_name", "ordinal", "inferred_type", "nullable")


def bronze_snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the bronze orders table as of each load version, against the current count."""
    bronze = bronze_orders(spark, data_dir)
    runs = bronze.select("_ingest_timestamp").distinct()
    # Numbering runs over the distinct load times only: one row per load run.
    numbered = runs.withColumn("_run", F.row_number().over(Window.orderBy("_ingest_timestamp")))
    store = TableStore(spark, run_dir(spark, "bronze_snapshot_versions"))
    store.append_runs("bronze_sales_orders", bronze.join(numbered, "_ingest_timestamp"), "_run",
                      operation="STREAMING UPDATE", inputs=["landing/orders"])
    log = store.history("bronze_sales_orders").select(F.col("version"), F.col("rows").alias("rows_added"))
    # Running totals over the write log: one row per version.
    w = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (log.join(numbered.withColumnRenamed("_run", "version"), "version")
            .withColumn("rows_as_of", F.sum("rows_added").over(w))
            .withColumn("rows_now", F.sum("rows_added").over(Window.partitionBy()))
            .select(F.col("version").cast("int"), F.col("_ingest_timestamp").alias("load_ts"),
                    F.col("rows_added").cast("long"), F.col("rows_as_of").cast("long"),
                    F.col("rows_now").cast("long")).orderBy("version"))


def content_end_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest business time each landing file carries: order date, event time or commit time."""
    from tidewater.functions.parse import iso_timestamp, local_timestamp
    orders_end = (read_table(spark, data_dir, "shop_orders").groupBy("_source_file")
                  .agg(F.max(local_timestamp("order_date")).alias("content_end")))
    events_end = (read_table(spark, data_dir, "click_events").groupBy("_source_file")
                  .agg(F.max(iso_timestamp("event_time")).alias("content_end")))
    changes_end = (read_table(spark, data_dir, "order_changes").groupBy("_source_file")
                   .agg(F.max(F.timestamp_millis("ts_ms")).alias("content_end")))
    return orders_end.unionByName(events_end).unionByName(changes_end)


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that arrived after a file of the same folder carrying newer content, with the lag.

    Files are taken in arrival order (modification time, then path) per
    landing folder; a file is late when its newest business time is older than
    the newest business time of any file that arrived before it.  The lag says
    how far back a load must look to take late files in.
    """
    files = read_table(spark, data_dir, "shop_files").select("file_path", "landing_dir", "modified_at")
    ends = content_end_per_file(spark, data_dir).withColumnRenamed("_source_file", "file_path")
    # One row per file: the per-folder window runs over the listing, not over data rows.
    w = (Window.partitionBy("landing_dir").orderBy("modified_at", "file_path")
         .rowsBetween(Window.unboundedPreceding, -1))
    ranked = files.join(ends, "file_path").withColumn("newest_before", F.max("content_end").over(w))
    late = ranked.filter(F.col("content_end") < F.col("newest_before"))
    lag = (F.unix_micros("newest_before") - F.unix_micros("content_end")) / F.lit(3_600_000_000.0)
    return late.select("landing_dir", "file_path", "modified_at", "content_end", "newest_before",
                       F.round(lag, 3).alias("lag_hours"))


# ------------------------------------------------------------- reference SQL

LATE_FILE_REPORT_SQL = r"""
WITH ends AS (
  SELECT _source_file AS file_path, max(CASE WHEN regexp_full_match(order_date,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(replace(order_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) AS content_end
  FROM shop_orders GROUP BY 1
  UNION ALL
  SELECT _source_file, max(CASE WHEN regexp_full_match(event_time,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
    THEN try_cast(event_time AS TIMESTAMPTZ)::TIMESTAMP END) FROM click_events GROUP BY 1
  UNION ALL
  SELECT _source_file, max(make_timestamp(ts_ms * 1000)) FROM order_changes GROUP BY 1
), r AS (
  SELECT f.landing_dir, f.file_path, f.modified_at, e.content_end,
    max(e.content_end) OVER (PARTITION BY f.landing_dir ORDER BY f.modified_at, f.file_path
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM shop_files f JOIN ends e ON f.file_path = e.file_path
)
SELECT landing_dir, file_path, modified_at, content_end, newest_before,
  round((epoch_us(newest_before) - epoch_us(content_end)) / 3600000000.0, 3) AS lag_hours
FROM r WHERE content_end < newest_before
"""

BRONZE_SNAPSHOT_VERSIONS_SQL = """
WITH r AS (SELECT _ingest_timestamp AS load_ts, count(*) AS rows_added FROM shop_orders GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY load_ts) AS INTEGER) AS version, load_ts, rows_added,
  CAST(sum(rows_added) OVER (ORDER BY load_ts) AS BIGINT) AS rows_as_of,
  CAST(sum(rows_added) OVER () AS BIGINT) AS rows_now
FROM r ORDER BY version
"""

ORDERS_RESCUED_VALUES_SQL = r"""
WITH f AS (
  SELECT order_id, _source_file,
    CASE WHEN quantity IS NOT NULL AND try_cast(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL
         THEN quantity END AS quantity,
    CASE WHEN unit_price IS NOT NULL AND NOT regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?') THEN unit_price END
      AS unit_price,
    CASE WHEN total_amount IS NOT NULL AND NOT regexp_full_match(total_amount, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN total_amount END AS total_amount,
    CASE WHEN order_date IS NOT NULL AND (NOT regexp_full_match(order_date,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
           OR try_strptime(replace(order_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL) THEN order_date END AS order_date,
    CASE WHEN discount_pct IS NOT NULL
           AND try_cast(regexp_extract(discount_pct, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL
         THEN discount_pct END AS discount_pct
  FROM shop_orders
)
SELECT order_id, _source_file, '{' || array_to_string(list_filter([
    CASE WHEN quantity IS NOT NULL THEN '"quantity":' || to_json(quantity) END,
    CASE WHEN unit_price IS NOT NULL THEN '"unit_price":' || to_json(unit_price) END,
    CASE WHEN total_amount IS NOT NULL THEN '"total_amount":' || to_json(total_amount) END,
    CASE WHEN order_date IS NOT NULL THEN '"order_date":' || to_json(order_date) END,
    CASE WHEN discount_pct IS NOT NULL THEN '"discount_pct":' || to_json(discount_pct) END], lambda x: x IS NOT NULL),
  ',') || '}' AS rescued
FROM f
WHERE coalesce(quantity, unit_price, total_amount, order_date, discount_pct) IS NOT NULL
"""
