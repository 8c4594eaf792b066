"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row whose ``order_by`` tuple is greatest, NULL lowest.

    Written as ``max(struct(order..., row))`` in a hash aggregate instead of a
    ``row_number`` window: the partial aggregate runs map-side, so a key that
    holds a third of all rows ships one record per map task instead of being
    sorted whole in one task.  Ties on the whole tuple are identical rows.
    """
    keys = list(keys)
    # Plain column names in the ordering are carried once, as ordering fields.
    named = [c for c in order_by if isinstance(c, str)]
    ordering = [(F.col(c).alias(c) if isinstance(c, str) else c.alias(f"_o{i}")) for i, c in enumerate(order_by)]
    payload = [c for c in df.columns if c not in keys and c not in named]
    best = F.max(F.struct(*ordering, F.struct(*[F.col(c) for c in payload]).alias("_row")))
    out = {c: F.col(f"_best.`{c}`") for c in named}
    out.update({c: F.col(f"_best._row.`{c}`") for c in payload})
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *[F.col(c) if c in keys else out[c].alias(c) for c in df.columns])
