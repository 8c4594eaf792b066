"""Clickstream: flattening nested events, silver events, activity and funnel reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tidewater.functions import money
from tidewater.functions.parse import iso_timestamp
from tidewater.operators.dedup import latest_per_key
from tidewater.operators.sketches import distinct_estimate
from tidewater.operators.quality import Expectation, dq_metrics, keep_expected
from tidewater.session import read_table, run_dir
from tidewater.sources.tables import TableStore

USER_FIELDS = ["user_id", "session_id", "device_type", "browser", "country", "city"]
PRODUCT_FIELDS = ["product_id", "product_name", "category"]
# Known event types of the clickstream.
EVENT_TYPES = ["page_view", "add_to_cart", "purchase", "search", "wishlist_add", "review"]
FLAT_COLUMNS = (["event_id", "event_type", "event_time", "platform", "search_query", "referrer", "_source_file"]
                + USER_FIELDS + PRODUCT_FIELDS + ["unit_price", "in_stock"])
SILVER_COLUMNS = FLAT_COLUMNS[:7] + ["_ingest_timestamp"] + FLAT_COLUMNS[7:]

# Rules of the streaming silver events: three drop rules and one warn rule.
EVENT_RULES = [
    Expectation("valid_event_id", "event_id IS NOT NULL"),
    Expectation("valid_user", "user_id IS NOT NULL"),
    Expectation("valid_event_time", "event_time IS NOT NULL"),
    Expectation("known_event_type", "event_type IN ({})".format(", ".join(f"'{t}'" for t in EVENT_TYPES)), "warn"),
]


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_events")


def flatten(events: DataFrame, *kept: str) -> DataFrame:
    """Lift user and product fields, type price, stock flag and event time, drop the structs; columns ``kept`` stay.

    Raw ISO text times are parsed; a bronze table whose time is already typed keeps it.
    """
    user, product = F.col("user"), F.col("product")
    typed_time = isinstance(events.schema["event_time"].dataType, TimestampType)
    event_time = F.col("event_time") if typed_time else iso_timestamp("event_time")
    return events.select(
        "event_id", "event_type", event_time.alias("event_time"), "platform", "search_query",
        "referrer", "_source_file", "_ingest_timestamp",
        *[user[f].alias(f) for f in USER_FIELDS],
        *[product[f].alias(f) for f in PRODUCT_FIELDS], *kept,
        product["price"].cast("double").alias("unit_price"),
        product["in_stock"].cast("boolean").alias("in_stock"))


def newest_events(events: DataFrame, keys: Sequence[str] = ("event_id",)) -> DataFrame:
    """Raw events with id, user and time present, one row per event id (newest load wins), or per other ``keys``.

    Rows that tie on load time and file are ranked by their values as given, in
    the order of the raw columns, so the choice doesn't depend on how they are typed.
    """
    time = F.col("event_time") if isinstance(events.schema["event_time"].dataType, TimestampType) else iso_timestamp("event_time")
    usable = events.filter(F.col("event_id").isNotNull() & F.col("user.user_id").isNotNull() & time.isNotNull())
    # A missing struct ranks as one whose fields are all missing.
    user, product = (F.struct(*[F.col(f"{c}.{f}") for f in events.schema[c].dataType.names]) for c in ("user", "product"))
    order = ["_ingest_timestamp", "_source_file", "event_type", "event_time", "platform", user, product, "search_query", "referrer"]
    return latest_per_key(usable, list(keys), order)


def build_silver_events(events: DataFrame) -> DataFrame:
    """The newest usable row of each event, flattened."""
    return flatten(newest_events(events)).select(*SILVER_COLUMNS)


def streaming_silver_events(events: DataFrame) -> DataFrame:
    """Flattened events through the drop rules, without deduplication; works on streams too."""
    return keep_expected(flatten(events), EVENT_RULES).select(*FLAT_COLUMNS)


def build_event_funnel(silver: DataFrame) -> DataFrame:
    """Per device and day: page views, carts, purchases and the two step rates."""
    counts = silver.groupBy("device_type", F.to_date("event_time").alias("event_date")).agg(
        *[F.count_if(F.col("event_type") == t).alias(t) for t in ("page_view", "add_to_cart", "purchase")])
    return counts.withColumns({
        "cart_rate": money.ratio_half_up(F.col("add_to_cart"), F.col("page_view"), 4),
        "purchase_rate": money.ratio_half_up(F.col("purchase"), F.col("add_to_cart"), 4)})


# ---------------------------------------------------------------- queries


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clickstream record flattened, nothing filtered."""
    return flatten(raw_events(spark, data_dir)).select(*FLAT_COLUMNS)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace the silver events table, stamped with the run time."""
    store = TableStore(spark, run_dir(spark, "silver_events"))
    built = build_silver_events(raw_events(spark, data_dir)).withColumn("_silver_timestamp", F.current_timestamp())
    store.overwrite("silver_customer_events", built, inputs=["bronze_customer_events"])
    return store.read("silver_customer_events").select(*SILVER_COLUMNS)


def event_device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users by event type and device, busiest first."""
    flat = flatten(raw_events(spark, data_dir))
    return (flat.groupBy("event_type", "device_type")
            .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
            .orderBy(F.col("events").desc(), "event_type", "device_type"))


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily funnel per device over the non-deduplicated silver events."""
    return build_event_funnel(streaming_silver_events(raw_events(spark, data_dir)))


def events_dq_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null, positive and accepted-value checks over flattened events."""
    flat = flatten(raw_events(spark, data_dir))
    return dq_metrics(flat, "silver_events", not_null=["event_id", "user_id", "event_time"],
                      positive={"unit_price": F.col("unit_price")}, accepted={"event_type": EVENT_TYPES})


SNAPSHOT_COLUMNS = ["event_id", "event_type", "event_time", "platform", "user_id", "device_type", "product_id",
                    "product_price", "_source_file"]


def snapshot(events: DataFrame) -> DataFrame:
    """The flat nine-column snapshot of raw events; a bad event time becomes NULL."""
    return events.select(
        "event_id", "event_type", iso_timestamp("event_time").alias("event_time"), "platform",
        F.col("user.user_id").alias("user_id"), F.col("user.device_type").alias("device_type"),
        F.col("product.product_id").alias("product_id"),
        F.col("product.price").cast("double").alias("product_price"), "_source_file")


def events_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-shot snapshot of the clickstream into a flat table, replacing any earlier one."""
    store = TableStore(spark, run_dir(spark, "events_snapshot_load"))
    store.overwrite("ctas_customer_events", snapshot(raw_events(spark, data_dir)), operation="CREATE OR REPLACE",
                    inputs=["click_events"])
    return store.read("ctas_customer_events").select(*SNAPSHOT_COLUMNS)


def approx_event_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily distinct users per device type (HyperLogLog++, exact for small groups)."""
    silver = build_silver_events(raw_events(spark, data_dir))
    est = distinct_estimate(silver, [F.to_date("event_time"), F.col("device_type")], "user_id", "approx_users",
                            "events")
    return est.select(F.col("_k0").alias("event_date"), F.col("_k1").alias("device_type"), "events", "approx_users")


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart additions that the user followed with no purchase, at the same time or up to 24 hours later.

    A purchase that settles an addition is on the same day, not before it, or on
    the next day, no later than a day after it.  So of each user's day only the last
    purchase, and of the day after it the first, need to be known: one row for
    each user and day, however busy the user is.
    """
    silver = build_silver_events(raw_events(spark, data_dir))
    day = F.to_date("event_time")
    bought = (silver.filter(F.col("event_type") == "purchase").groupBy("user_id", day.alias("day"))
              .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")))
    around = bought.select("user_id", F.explode(F.array(
        F.struct("day", "last", F.lit(None).cast("timestamp").alias("next")),
        F.struct(F.date_sub("day", 1).alias("day"), F.lit(None).cast("timestamp").alias("last"), F.col("first").alias("next")))).alias("p"))
    around = around.groupBy("user_id", "p.day").agg(F.max("p.last").alias("last"), F.min("p.next").alias("next"))
    carts = silver.filter(F.col("event_type") == "add_to_cart").withColumn("day", day).join(around, ["user_id", "day"], "left")
    settled = (F.col("last") >= F.col("event_time")) | (F.col("next") <= F.col("event_time") + F.expr("INTERVAL 24 HOURS"))
    return carts.filter(~F.coalesce(settled, F.lit(False))).select("event_id", "user_id", "product_id", "event_time", "unit_price")


# ------------------------------------------------------------- reference SQL

ISO = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?'"
_EVENT_TIME = f"CASE WHEN regexp_full_match(event_time, {ISO}) THEN try_cast(event_time AS TIMESTAMPTZ)::TIMESTAMP END"

FLATTEN_EVENTS_SQL = f"""
SELECT event_id, event_type, {_EVENT_TIME} AS event_time, platform, search_query, referrer, _source_file,
  "user".user_id AS user_id, "user".session_id AS session_id, "user".device_type AS device_type,
  "user".browser AS browser, "user".country AS country, "user".city AS city,
  product.product_id AS product_id, product.product_name AS product_name, product.category AS category,
  CAST(product.price AS DOUBLE) AS unit_price, product.in_stock AS in_stock
FROM click_events
"""

SILVER_EVENTS_SQL = f"""
WITH f AS (
  SELECT event_id, event_type, {_EVENT_TIME} AS event_time, event_time AS time_text, platform, search_query, referrer,
    _source_file,
    _ingest_timestamp,
    "user".user_id AS user_id, "user".session_id AS session_id, "user".device_type AS device_type,
    "user".browser AS browser, "user".country AS country, "user".city AS city,
    product.product_id AS product_id, product.product_name AS product_name, product.category AS category,
    CAST(product.price AS DOUBLE) AS unit_price, product.in_stock AS in_stock
  FROM click_events
)
SELECT * EXCLUDE (time_text) FROM f WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
  event_type DESC NULLS LAST, time_text DESC NULLS LAST, platform DESC NULLS LAST, user_id DESC NULLS LAST,
  session_id DESC NULLS LAST, device_type DESC NULLS LAST, browser DESC NULLS LAST, country DESC NULLS LAST,
  city DESC NULLS LAST, product_id DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
  unit_price DESC NULLS LAST, in_stock DESC NULLS LAST, search_query DESC NULLS LAST, referrer DESC NULLS LAST) = 1
"""

EVENT_DEVICE_ACTIVITY_SQL = f"""
SELECT event_type, device_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM ({FLATTEN_EVENTS_SQL}) GROUP BY ALL
ORDER BY events DESC, event_type NULLS FIRST, device_type NULLS FIRST
"""

EVENT_FUNNEL_SQL = f"""
WITH s AS (
  SELECT * FROM ({FLATTEN_EVENTS_SQL})
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
), c AS (
  SELECT device_type, CAST(event_time AS DATE) AS event_date,
    count(*) FILTER (WHERE event_type = 'page_view') AS page_view,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchase
  FROM s GROUP BY ALL
)
SELECT *,
  CASE WHEN page_view > 0 THEN ((20000 * add_to_cart + page_view) // (2 * page_view)) / 10000.0 END AS cart_rate,
  CASE WHEN add_to_cart > 0 THEN ((20000 * purchase + add_to_cart) // (2 * add_to_cart)) / 10000.0 END
    AS purchase_rate
FROM c
"""

EVENTS_SNAPSHOT_LOAD_SQL = f"""
SELECT event_id, event_type, {_EVENT_TIME} AS event_time, platform, "user".user_id AS user_id,
  "user".device_type AS device_type, product.product_id AS product_id, CAST(product.price AS DOUBLE) AS product_price,
  _source_file
FROM click_events
"""

# Events dq checks without the run time, for comparisons.
EVENTS_DQ_COUNTS_SQL = f"""
WITH f AS ({FLATTEN_EVENTS_SQL}), c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE event_id IS NULL) AS a, count(*) FILTER (WHERE user_id IS NULL) AS b,
    count(*) FILTER (WHERE event_time IS NULL) AS c,
    count(*) FILTER (WHERE unit_price IS NOT NULL AND unit_price <= 0) AS d,
    count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN
      ('page_view', 'add_to_cart', 'purchase', 'search', 'wishlist_add', 'review')) AS e
  FROM f
)
SELECT 'silver_events' AS table_name, "check", bad_rows, total AS total_rows,
  CASE WHEN bad_rows = 0 THEN 'PASS' ELSE 'WARN' END AS status
FROM c, (VALUES ('not_null:event_id'), ('not_null:user_id'), ('not_null:event_time'), ('positive:unit_price'),
  ('accepted_values:event_type')) v("check"),
LATERAL (SELECT CASE "check" WHEN 'not_null:event_id' THEN a WHEN 'not_null:user_id' THEN b
  WHEN 'not_null:event_time' THEN c WHEN 'positive:unit_price' THEN d ELSE e END AS bad_rows)
"""

ABANDONED_CARTS_SQL = f"""
WITH s AS ({SILVER_EVENTS_SQL})
SELECT event_id, user_id, product_id, event_time, unit_price FROM s AS c
WHERE event_type = 'add_to_cart' AND NOT EXISTS (
  SELECT 1 FROM s AS p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
    AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOURS)
"""
