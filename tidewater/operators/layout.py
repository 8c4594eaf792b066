"""Clustered rewrites: order rows by a Z-order curve so files cover narrow key ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampType

BITS = 6  # each clustering column is dealt into 2**BITS buckets of about equal size


def _number(df: DataFrame, name: str) -> Column:
    """A number that orders like the column; text counts by its first seven bytes."""
    dtype, c = df.schema[name].dataType, F.col(name)
    if isinstance(dtype, DateType):
        return F.datediff(c, F.lit("1970-01-01")).cast("double")
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c).cast("double")
    if isinstance(dtype, NumericType):
        return c.cast("double")
    if isinstance(dtype, StringType):
        first = F.rpad(F.hex(F.substring(F.encode(c, "UTF-8"), 1, 7)), 14, "0")
        return F.conv(first, 16, 10).cast("double")
    return F.xxhash64(c).cast("double")


def _buckets(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column's bucket number between its approximate quantiles; NULL falls into the first."""
    numbers = [_number(df, c) for c in columns]
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    bounds = df.agg(*[F.percentile_approx(n, shares, 10000) for n in numbers]).first()
    return [F.size(F.filter(F.array(*map(F.lit, sorted(set(b or [0.0])))), lambda bound, n=n: bound <= n)).cast("long")
            for n, b in zip(numbers, bounds)]


def z_value(df: DataFrame, columns: Sequence[str]) -> Column:
    """Interleave the bits of each column's bucket number, most significant bit first."""
    ordinals = _buckets(df, columns)
    k = len(columns)
    z = F.lit(0).cast("long")
    for bit in range(BITS):
        for i, o in enumerate(ordinals):
            b = F.shiftright(o, bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(b, bit * k + (k - 1 - i)))
    return z


def cluster_by(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """Range-partition on the Z-order value into ``files`` partitions, sorted inside each."""
    return (df.withColumn("_z", z_value(df, columns))
            .repartitionByRange(max(1, files), "_z")
            .sortWithinPartitions("_z")
            .drop("_z"))
