"""Column types of raw files: inference, values that miss their type, and schemas that widen over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, ByteType, DataType, DoubleType, IntegerType, LongType, NullType, NumericType, ShortType,
                               StringType, StructField, StructType)

from tidewater.functions import parse

# Converters from raw text, by target type name.
CONVERTERS = {
    "int": parse.whole_number,
    "double": parse.plain_decimal,
    "timestamp": parse.local_timestamp,
}
# Inference tries these in order; a column that fits none stays text.
INFERENCE_ORDER = ["int", "double", "timestamp"]


def convert(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert text columns to their target types; values that do not convert become NULL."""
    return df.withColumns({c: CONVERTERS[t](c) for c, t in types.items() if t in CONVERTERS})


def rescued_json(df: DataFrame, types: Mapping[str, str]) -> Column:
    """A JSON object of the raw text of every value that fails its type, in column order.

    A value fails when it is not NULL and does not convert (the empty string
    fails too).  NULL when no value fails.
    """
    failing = [F.when(F.col(c).isNotNull() & CONVERTERS[t](c).isNull(), F.col(c)).alias(c)
               for c, t in ((c, types[c]) for c in df.columns if c in types) if t in CONVERTERS]
    doc = F.to_json(F.struct(*failing), {"ignoreNullFields": "true"})
    return F.when(doc != "{}", doc)


def with_rescued(df: DataFrame, types: Mapping[str, str], out: str = "_rescued_data") -> DataFrame:
    """Typed rows with the raw text of failed values kept aside in ``out``."""
    return convert(df.withColumn(out, rescued_json(df, types)), types)


def infer_text_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, the narrowest type that every non-NULL, non-empty value converts to.

    One aggregate counts, for every column at once, the filled values and how
    many convert to each candidate type.  Returns ``column_name``,
    ``inferred_type`` and ``has_missing`` (a NULL or empty value).
    """
    aggs = []
    for c in columns:
        filled = F.col(c).isNotNull() & (F.col(c) != "")
        aggs.append(F.count_if(filled).alias(f"{c}|filled"))
        aggs.append(F.count_if(~filled).alias(f"{c}|missing"))
        for t in INFERENCE_ORDER:
            fits = CONVERTERS[t](c).isNotNull()
            if t == "timestamp":
                # A T between date and time converts, but such a column is kept as text.
                fits &= ~F.col(c).contains("T")
            aggs.append(F.count_if(filled & fits).alias(f"{c}|{t}"))
    counts = df.agg(*aggs)
    rows = []
    for c in columns:
        filled = F.col(f"`{c}|filled`")
        kind = F.lit("string")
        for t in reversed(INFERENCE_ORDER):
            kind = F.when((filled > 0) & (F.col(f"`{c}|{t}`") == filled), F.lit(t)).otherwise(kind)
        rows.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type"),
                             (F.col(f"`{c}|missing`") > 0).alias("has_missing")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def widened(a: DataType, b: DataType) -> DataType:
    """A type that holds the values of both: structs get the fields of both, at every depth.

    Numbers of different types become the wider one, anything else that differs becomes text.
    """
    if isinstance(a, StructType) and isinstance(b, StructType):
        theirs = {f.name: f for f in b.fields}
        fields = [StructField(f.name, widened(f.dataType, theirs[f.name].dataType) if f.name in theirs else f.dataType) for f in a.fields]
        return StructType(fields + [StructField(f.name, f.dataType) for f in b.fields if f.name not in a.names])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(widened(a.elementType, b.elementType))
    if a.simpleString() == b.simpleString() or isinstance(b, NullType):
        return a
    if isinstance(a, NullType):
        return b
    whole = [ByteType(), ShortType(), IntegerType(), LongType()]
    if a in whole and b in whole:
        return max(a, b, key=whole.index)
    return DoubleType() if isinstance(a, NumericType) and isinstance(b, NumericType) else StringType()


def sorted_fields(kind: DataType) -> DataType:
    """The type with the fields of all its structs in name order, whatever order they were found in."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, sorted_fields(f.dataType)) for f in sorted(kind.fields, key=lambda f: f.name)])
    return ArrayType(sorted_fields(kind.elementType)) if isinstance(kind, ArrayType) else kind


def _fitted(value: Column, have: DataType, want: DataType) -> Column:
    if have.simpleString() == want.simpleString():
        return value
    if isinstance(have, StructType) and isinstance(want, StructType):
        fields = [(_fitted(value[f.name], have[f.name].dataType, f.dataType) if f.name in have.names else F.lit(None).cast(f.dataType)).alias(f.name)
                  for f in want.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(have, ArrayType) and isinstance(want, ArrayType):
        return F.transform(value, lambda x: _fitted(x, have.elementType, want.elementType))
    return F.to_json(value) if isinstance(have, (StructType, ArrayType)) else value.cast(want)


def fit(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with the columns and types of a ``widened`` schema; what it lacks is NULL, also inside structs."""
    return df.select(*[(_fitted(F.col(f"`{f.name}`"), df.schema[f.name].dataType, f.dataType) if f.name in df.columns
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])
