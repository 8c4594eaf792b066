"""Lenient text conversions with exact, documented rules.

Spark's own casts accept more than landing files should: ``'1e5'`` and
``'NaN'`` become doubles, ``'yesterday'`` becomes a timestamp, and a bare date
becomes midnight.  Each function here first checks the text against a strict
pattern and only then converts, so anything else becomes NULL and no row is
lost or fails the job.  All of them stay JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end of the text; $ would also match before a final line break.
# Whole-number text, white space around it ignored.
WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*\z"
# Plain decimal text: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# 'yyyy-MM-dd HH:mm:ss', or the same with 'T' between date and time.
LOCAL_DATETIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})\z"
# ISO-8601 date-time with optional fraction and optional zone (Z or +hh:mm / -hh:mm).
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """Text to int when it is a whole number in int range, else NULL."""
    c = _col(c)
    digits = F.regexp_extract(c, WHOLE_NUMBER, 1)
    return F.when(c.rlike(WHOLE_NUMBER), digits.try_cast("int"))


def plain_decimal(c: Column | str) -> Column:
    """Text to double when it is plain decimal text, else NULL ('NaN', '' and 'n/a' too)."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def local_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (or with 'T') read as UTC; NULL for other text or impossible dates."""
    c = _col(c)
    text = F.concat_ws(" ", F.regexp_extract(c, LOCAL_DATETIME, 1), F.regexp_extract(c, LOCAL_DATETIME, 2))
    return F.when(c.rlike(LOCAL_DATETIME), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 date-time to a UTC timestamp; no zone means UTC; other text is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp"))

