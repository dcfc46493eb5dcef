"""Exact metric arithmetic.

Marts report means, shares and ratios rounded half away from zero. Doing
that on doubles, or on Spark's decimal ``avg`` (which already rounds to six
places), can round twice and land one cent off. Here every metric is kept
as an exact integer ratio ``num / den`` (money in cents, counts as longs)
and rounded once with integer division; conversion to double happens last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(money) -> Column:
    """A decimal(…,2) money value (or sum) as a whole number of cents."""
    return (_col(money) * 100).cast(WIDE)


def sum_cents(money) -> Column:
    """Exact sum of a money column in cents; NULL when every value is NULL."""
    return cents(F.sum(_col(money)))


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative whole decimals, exactly."""
    return ((a - F.pmod(a, b)) / b).cast(WIDE)


def round_ratio(num, den, digits: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places, as double.

    Both arguments must be whole numbers (longs or scale-0 decimals). NULL
    when either is NULL or ``den`` is 0.
    """
    n = _col(num).cast(WIDE) * F.lit(10 ** digits).cast(WIDE)
    d = _col(den).cast(WIDE)
    an, ad = F.abs(n), F.abs(d)
    q = _int_div(an * 2 + ad, ad * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / float(10 ** digits))


def rounded_cents(num, den) -> Column:
    """``num / den`` rounded half away from zero to a whole number (decimal)."""
    n = _col(num).cast(WIDE)
    d = _col(den).cast(WIDE)
    an, ad = F.abs(n), F.abs(d)
    q = _int_div(an * 2 + ad, ad * 2)
    return F.when(d != 0, F.when((n < 0) != (d < 0), -q).otherwise(q))


def from_cents(c) -> Column:
    """Whole cents to a double dollar amount."""
    return _col(c).cast("double") / 100.0
