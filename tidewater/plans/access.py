"""Reader access to silver orders (email mask, state filter) and table and column tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import governance as gov
from tidewater.operators.apply_changes import ChangeTable, arrivals
from tidewater.plans.orders import latest_orders
from tidewater.session import read_table, run_dir
from tidewater.sources.tables import TableStore

# Two kinds of reader: an engineer, and a regional analyst who is nothing else.
PERSONAS = {"engineer": [gov.ENGINEERS], "east_analyst": [gov.EAST_ANALYSTS]}


def persona_views(silver: DataFrame, mask: bool = True, row_filter: bool = True) -> DataFrame:
    """Silver orders as each persona sees them, persona by persona."""
    views = [gov.governed_view(silver, groups, mask=mask, row_filter=row_filter)
             .select(F.lit(name).alias("persona"), "order_id", "customer_email", "customer_state")
             for name, groups in PERSONAS.items()]
    out = views[0]
    for v in views[1:]:
        out = out.unionByName(v)
    return out


# ---------------------------------------------------------------- queries


def mask_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver order's email as engineers and as everyone else see it."""
    silver = latest_orders(spark, data_dir)
    return silver.select("order_id", F.col("customer_email").alias("email_engineer"),
                         gov.masked_email("customer_email").alias("email_masked"))


def row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader: whether the state filter lets them see all orders, and how many they see."""
    readers = gov.reader_memberships(read_table(spark, data_dir, "reader_groups"))
    silver = latest_orders(spark, data_dir)
    # Both counts come from one scan of silver, used as a scalar subquery.
    counts = silver.agg(F.struct(F.count("*").alias("all"),
                                 F.count_if(F.col("customer_state").isin(*gov.EAST_COAST_STATES)).alias("east"))
                        ).scalar()
    sees_all = F.coalesce(F.col("is_engineer"), F.lit(False)) | ~F.coalesce(F.col("is_east_analyst"), F.lit(False))
    return readers.select("reader", sees_all.alias("sees_all"),
                          F.when(sees_all, counts.getField("all")).otherwise(counts.getField("east"))
                          .alias("visible_orders"))


def governed_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders as an engineer and as an east-coast analyst see them."""
    return persona_views(latest_orders(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the most visible orders for each persona."""
    visible = persona_views(latest_orders(spark, data_dir), mask=False)
    counts = visible.groupBy("persona", "customer_state").agg(F.count("*").alias("orders"))
    # Ranks run over the per-state counts: at most one row per persona and state.
    w = Window.partitionBy("persona").orderBy(F.col("orders").desc(), F.col("customer_state").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 10)
            .select("persona", "rank", "customer_state", "orders"))


def table_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current key/value tags of each table after replaying the tag command log."""
    cmds = read_table(spark, data_dir, "tag_commands").filter(F.col("securable") == "TABLE")
    tags = gov.current_tags(cmds, ["table_name"])
    store = TableStore(spark, run_dir(spark, "table_tags"))
    store.overwrite("table_tags", tags, inputs=["tag_commands"])
    return store.read("table_tags").select("table_name", "tag_key", "tag_value", "set_at").orderBy(
        "table_name", "tag_key")


def pii_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns currently tagged as personal data, with the kind of data."""
    cmds = read_table(spark, data_dir, "tag_commands").filter(F.col("securable") == "COLUMN")
    tags = gov.current_tags(cmds, ["table_name", "column_name"])
    return (tags.filter(F.col("tag_key") == "pii")
            .select("table_name", "column_name", F.col("tag_value").alias("pii_type"))
            .orderBy("table_name", "column_name"))


def tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tag each table or column carried, from when until when, kept up to date as commands arrive."""
    commands = (read_table(spark, data_dir, "tag_commands").filter(F.col("action").isin("SET", "UNSET"))
                .withColumn("table_name", gov.ascii_lower("table_name")))
    history = ChangeTable(TableStore(spark, run_dir(spark, "tag_history")), "tag_history", ["securable", "table_name", "column_name", "tag_key"],
                          "issued_at", "action = 'UNSET'", ["command_id"], left_out=["action", "command_id"], history=True)
    for batch in arrivals(commands, "issued_at"):
        history.apply(batch, inputs=["tag_commands"])
    return history.read().select("securable", "table_name", "column_name", "tag_key", "tag_value", "effective_start", "effective_end", "is_current")


# ------------------------------------------------------------- reference SQL

_TAG_REPLAY = """
WITH c AS (
  SELECT *, lower(table_name) AS t FROM tag_commands WHERE securable = '{securable}'
), last AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY t, {keys} tag_key ORDER BY issued_at DESC, command_id DESC) = 1
)
"""

TABLE_TAGS_SQL = _TAG_REPLAY.format(securable="TABLE", keys="") + """
SELECT t AS table_name, tag_key, tag_value, issued_at AS set_at FROM last WHERE action = 'SET'
ORDER BY table_name, tag_key
"""

PII_COLUMNS_SQL = _TAG_REPLAY.format(securable="COLUMN", keys="column_name,") + """
SELECT t AS table_name, column_name, tag_value AS pii_type FROM last WHERE action = 'SET' AND tag_key = 'pii'
ORDER BY table_name, column_name
"""


def _with_silver(body: str) -> str:
    from tidewater.plans.orders import SILVER_ORDERS_SQL
    return f"WITH silver AS ({SILVER_ORDERS_SQL}) {body}"


_EAST = "('NY', 'NJ', 'CT', 'MA', 'PA', 'MD', 'VA', 'NC', 'SC', 'GA', 'FL')"

MASK_EMAIL_SQL = _with_silver("""
SELECT order_id, customer_email AS email_engineer,
  CASE WHEN customer_email IS NOT NULL THEN
    left(customer_email, 2) || '***@' || split_part(customer_email, '@', 2) END AS email_masked
FROM silver
""")

ROW_FILTER_SQL = _with_silver(f"""
, r AS (
  SELECT lower(user_name) AS reader, bool_or(group_name = 'data_engineers') AS eng,
    bool_or(group_name = 'us_east_analysts') AS east
  FROM reader_groups GROUP BY 1
), c AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE customer_state IN {_EAST}) AS n_east FROM silver)
SELECT reader, eng OR NOT east AS sees_all, CASE WHEN eng OR NOT east THEN n_all ELSE n_east END AS visible_orders
FROM r, c
""")

GOVERNED_ORDERS_VIEW_SQL = _with_silver(f"""
SELECT 'engineer' AS persona, order_id, customer_email, customer_state FROM silver
UNION ALL
SELECT 'east_analyst', order_id,
  CASE WHEN customer_email IS NOT NULL THEN
    left(customer_email, 2) || '***@' || split_part(customer_email, '@', 2) END, customer_state
FROM silver WHERE customer_state IN {_EAST}
""")

TOP_STATES_SQL = _with_silver(f"""
, v AS (
  SELECT 'engineer' AS persona, customer_state FROM silver
  UNION ALL SELECT 'east_analyst', customer_state FROM silver WHERE customer_state IN {_EAST}
), c AS (SELECT persona, customer_state, count(*) AS orders FROM v GROUP BY ALL)
SELECT persona, CAST(rank AS INTEGER) AS rank, customer_state, orders FROM (
  SELECT *, row_number() OVER (PARTITION BY persona ORDER BY orders DESC, customer_state NULLS LAST) AS rank FROM c)
WHERE rank <= 10
""")

TAG_HISTORY_SQL = """
WITH kept AS (
  SELECT securable, lower(table_name) AS table_name, column_name, tag_key, tag_value, action, issued_at FROM tag_commands
  WHERE action IN ('SET', 'UNSET')
  QUALIFY row_number() OVER (PARTITION BY securable, lower(table_name), column_name, tag_key, issued_at ORDER BY command_id DESC) = 1
), chained AS (
  SELECT *, lead(issued_at) OVER (PARTITION BY securable, table_name, column_name, tag_key ORDER BY issued_at) AS effective_end FROM kept
)
SELECT securable, table_name, column_name, tag_key, tag_value, issued_at AS effective_start, effective_end,
  effective_end IS NULL AS is_current
FROM chained WHERE action = 'SET'
"""
