"""A filter of fixed size for rows that may have a partner in another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Numbers of 64 bits in the filter: 256 KB at any size of the tables.
CELLS = 1 << 15


def bit_cells(keys: DataFrame, column: str) -> Column:
    """A constant array with one bit set for each 64-bit hash in ``column``."""
    cells = (keys.select(F.expr(f"{column} & {CELLS - 1}").alias("cell"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, 15) & 63 as int))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).collect())  # at most CELLS rows
    bits = [0] * CELLS
    for cell, value in cells:
        bits[cell] = value
    return F.split(F.lit(",".join(map(str, bits))), ",").cast("array<bigint>")


def bit_is_set(bits: Column, key: Column) -> Column:
    """Whether ``key`` may be among the hashes of ``bits``; always true for those that are."""
    cell = key.bitwiseAND(F.lit(CELLS - 1)).cast("int")
    # shiftright takes a constant distance only in the Python API; the SQL function takes a column.
    moved = F.call_function("shiftright", F.get(bits, cell), F.shiftrightunsigned(key, 15).bitwiseAND(F.lit(63)).cast("int"))
    return moved.bitwiseAND(F.lit(1)) == 1


def may_contain(keys: DataFrame, column: str) -> Column:
    """A condition on rows that also have ``column``: true for all that have a partner in ``keys``, false for most others."""
    return bit_is_set(bit_cells(keys, column), F.col(column))


def likely_partners(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is in ``keys``, and a few others.

    The filter is one row, joined to all others; as a constant it would be
    written out in every description of the plan.
    """
    bits = keys.select(F.expr(f"{column} & {CELLS - 1}").alias("cell"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, 15) & 63 as int))").alias("bit"))
    every = bits.union(keys.sparkSession.range(CELLS).select("id", F.lit(0).cast("long")))
    # CELLS numbers.
    whole = every.groupBy("cell").agg(F.bit_or("bit").alias("bits")).agg(F.sort_array(F.collect_list(F.struct("cell", "bits")))["bits"].alias("_filter"))
    return rows.join(F.broadcast(whole)).where(bit_is_set(F.col("_filter"), F.col(column))).drop("_filter")
