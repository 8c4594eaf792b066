"""Column masks, row filters and tag replay for readers of shared tables.

Masks and filters here shape what a view shows to a reader with given group
memberships; they do not stop someone who can read the files directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.dedup import latest_per_key

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

ENGINEERS = "data_engineers"
EAST_ANALYSTS = "us_east_analysts"
# States the regional analysts may see, exactly as stored.
EAST_COAST_STATES = ["NY", "NJ", "CT", "MA", "PA", "MD", "VA", "NC", "SC", "GA", "FL"]


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(F.col(c) if isinstance(c, str) else c, UPPER, LOWER)


def masked_email(c: Column | str) -> Column:
    """First two characters, a fixed mask, then the text after the first '@' up to any next '@'."""
    email = F.col(c) if isinstance(c, str) else c
    return F.when(email.isNotNull(),
                  F.concat(F.substring(email, 1, 2), F.lit("***@"), F.split_part(email, F.lit("@"), F.lit(2))))


def email_mask(groups: Iterable[str]) -> Column:
    """The email as a reader with these groups sees it: engineers in clear, others masked."""
    return F.col("customer_email") if ENGINEERS in set(groups) else masked_email("customer_email")


def sees_all_rows(groups: Iterable[str]) -> bool:
    groups = set(groups)
    return ENGINEERS in groups or EAST_ANALYSTS not in groups


def state_filter(groups: Iterable[str]) -> Column:
    """Row filter on customer state: regional analysts who are not engineers see the east coast."""
    if sees_all_rows(groups):
        return F.lit(True)
    return F.coalesce(F.col("customer_state").isin(*EAST_COAST_STATES), F.lit(False))


def governed_view(df: DataFrame, groups: Sequence[str], mask: bool = True, row_filter: bool = True) -> DataFrame:
    """The table as a reader with ``groups`` sees it; turning both policies off restores it."""
    out = df.filter(state_filter(groups)) if row_filter else df
    if mask:
        out = out.withColumn("customer_email", email_mask(groups))
    return out


def reader_memberships(groups: DataFrame) -> DataFrame:
    """One row per reader (user names compared ignoring ASCII case) with flags per known group."""
    return (groups.withColumn("reader", ascii_lower("user_name"))
            .groupBy("reader")
            .agg(F.max(F.col("group_name") == ENGINEERS).alias("is_engineer"),
                 F.max(F.col("group_name") == EAST_ANALYSTS).alias("is_east_analyst")))


def current_tags(commands: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replay SET / UNSET commands in issue order (ties by command id); keep the tags still set.

    ``keys`` name the tagged object; table names compare ignoring ASCII case.
    """
    cmds = commands.withColumn("table_name", ascii_lower("table_name"))
    last = latest_per_key(cmds.select(*keys, "tag_key", "issued_at", "command_id", "action", "tag_value"),
                          [*keys, "tag_key"], ["issued_at", "command_id"])
    return last.filter(F.col("action") == "SET").select(
        *keys, "tag_key", "tag_value", F.col("issued_at").alias("set_at"))
