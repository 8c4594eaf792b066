"""Exact money arithmetic.

Amounts arrive as doubles.  Summing and rounding doubles is not exact
(``round(1.005, 2)`` depends on the engine), so sums run on decimals and
rounding is half up on exact values; only the final result becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Working type for money: 28 integer digits and 10 decimals.
MONEY = DecimalType(38, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A double amount as an exact decimal (its shortest decimal spelling)."""
    return _col(c).cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of a double amount."""
    return F.sum(exact(c))


def round_half_up(dec: Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(dec, places).cast("double")


def mean_half_up(dec_sum: Column, n: Column, places: int = 2) -> Column:
    """Exact ``dec_sum / n`` rounded half away from zero, as a double; NULL when n is 0.

    ``floor(|x| * 10^p + 1/2)`` is the integral quotient of
    ``2 * 10^p * |sum| + n`` by ``2n``; ``div`` on decimals is exact.
    """
    scale = 10**places
    numerator = F.abs(dec_sum) * F.lit(2 * scale) + n
    quotient = F.call_function("div", numerator, (n * 2).cast(DecimalType(38, 0)))
    return F.when(n > 0, F.signum(dec_sum) * quotient.cast("double") / F.lit(float(scale)))


def ratio_half_up(num: Column, den: Column, places: int = 4) -> Column:
    """``num / den`` for non-negative integer counts, rounded half up; NULL when den is 0."""
    scale = 10**places
    quotient = F.call_function("div", num * F.lit(2 * scale) + den, den * 2)
    return F.when(den > 0, quotient.cast("double") / F.lit(float(scale)))
