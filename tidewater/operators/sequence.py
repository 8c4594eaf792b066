"""Per-key "next row" for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def same_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> Column:
    """A join condition on equal keys, NULL equal to NULL."""
    return reduce(lambda x, y: x & y, (a[k].eqNullSafe(b[k]) for k in keys))


def next_in_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, out: str, time: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key, NULL on its last.

    Rows follow in the order of the columns ``order_by``, NULL first; ``time`` must
    never decrease in it.  The next row is looked for within the key's month; the
    last of a month continues with the first of the key's next month.  So a busy
    key is dealt over its months, and only one row for each key and month is sorted
    by key.
    """
    month = F.date_trunc("month", time)
    rows = df.withColumn("_month", month)
    within = Window.partitionBy(*keys, "_month").orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    rows = rows.withColumns({out: F.lead(value).over(within), "_last": F.lead(F.lit(False), 1, True).over(within)})
    firsts = (df.withColumn("_month", month).groupBy(*keys, "_month")
              .agg(F.min(F.struct(*order_by, F.col(value).alias("_value")))["_value"].alias("_first")))
    following = firsts.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_month").alias("_of"),
                              F.lead("_first").over(Window.partitionBy(*keys).orderBy("_month")).alias("_next"))
    same = reduce(lambda x, y: x & y, (F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)))
    joined = rows.join(following, same & F.col("_month").eqNullSafe(F.col("_of")), "left")
    return joined.withColumn(out, F.when(F.col("_last"), F.col("_next")).otherwise(F.col(out))).select(*df.columns, out)
