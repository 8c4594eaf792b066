"""Logged conversations rendered as training text, each once and in full.

A chat log often holds a conversation several times, as it stood after each
turn.  Hashes of all turn prefixes show which conversations another one
continues; only the longest remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewater.session import read_table

#: How a turn is written; {role} and {text} stand for its parts.
TEMPLATE = "<|{role}|>\n{text}\n"


def _said() -> Column:
    """A hash of a turn as it is written; a null would leave no trace in it."""
    return F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` of the conversations that are no prefix of a longer one; of equal ones the smallest id stays.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``.  Repeated rows count
    once, turns with equal numbers follow in a fixed order, and rows without a
    ``conv_id`` are one conversation.
    """
    hashed = turns.select("conv_id", "turn", _said().alias("said")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "said")
    placed = hashed.select("conv_id", "turn", "said", F.row_number().over(order).alias("n_turns"), F.lead("said").over(order).isNull().alias("last"))
    # Each turn is hashed with its place, so the exclusive or of the hashes depends on their order.
    prefixes = placed.select("conv_id", "n_turns", "last", F.bit_xor(F.xxhash64("n_turns", "said")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("prefix"))
    whole = prefixes.where("last").groupBy("n_turns", "prefix").agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.where("not last").select("n_turns", "prefix").distinct()
    return whole.join(continued, ["n_turns", "prefix"], "left_anti").select("conv_id", "n_turns")


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``n_turns``, ``text`` of every maximal conversation; a null role or text is empty."""
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    piece = F.concat(F.lit(before), F.coalesce("role", F.lit("")), F.lit(between), F.coalesce("text", F.lit("")), F.lit(after))
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    said = turns.select("conv_id", F.struct("turn", _said().alias("said"), piece.alias("piece")).alias("t"))
    lines = said.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
    return lines.groupBy("conv_id").agg(
        F.first("n_turns").cast("long").alias("n_turns"),
        F.array_join(F.transform(F.array_sort(F.collect_set("t")), lambda t: t["piece"]), "").alias("text"))


def formatted_chats(spark, sf_dir: str) -> DataFrame:
    """All maximal conversations as training text."""
    return format_conversations(read_table(spark, sf_dir, "conversations"))
