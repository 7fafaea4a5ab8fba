"""Numeric expressions: exact money, lenient parsing and ratios.

Money is decimal throughout (``MONEY`` per row, ``MONEY_SUM`` for sums) so that
sums do not depend on evaluation order.  Ratios are doubles computed from double
operands and are NULL, never NaN or an error, on a zero or NULL denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costline.functions.text import col_of, strip

MONEY = "decimal(18,4)"
MONEY_SUM = "decimal(28,4)"
RATE = "decimal(18,10)"
PCT = "decimal(7,4)"
MULTIPLIER = "decimal(9,4)"
# Exact fraction of an allocation percentage (percent / 100).
FRACTION = "decimal(9,6)"


def parse_decimal(c, target: str = MONEY) -> Column:
    """Stripped text read as a decimal (exponent form allowed), NULL when not a number."""
    return _try_cast(strip(c), target)


def _try_cast(c: Column, target: str) -> Column:
    return c.try_cast(target)


def parse_year(c) -> Column:
    """A year written as ``2021``, ``2021.0`` or padded; NULL when not a number."""
    return _try_cast(_try_cast(strip(c), "decimal(38,10)"), "int")


def ratio(num, den, scale: float = 1.0) -> Column:
    """``num / den * scale`` as a double; NULL when ``den`` is 0 or NULL."""
    n = col_of(num).cast("double")
    d = col_of(den).cast("double")
    r = F.when(d != 0, n / d)
    return r * F.lit(scale) if scale != 1.0 else r


def money(c) -> Column:
    return col_of(c).cast(MONEY)


def money_sum(c) -> Column:
    return F.sum(col_of(c)).cast(MONEY_SUM)


def round_money(c) -> Column:
    return F.round(col_of(c), 4).cast(MONEY)


def times_rate(amount, rate) -> Column:
    """round(amount x rate, 4) without an earlier rounding of the product.

    The whole part of the rate gives an exact product; only the product with the rest is rounded.
    """
    amount, rate = col_of(amount).cast("decimal(27,4)"), col_of(rate)
    whole = F.floor(rate).cast("decimal(8,0)")
    return (amount * whole + F.round(amount * (rate - whole).cast("decimal(10,10)"), 4)).cast(MONEY_SUM)


def apply_fraction(amount, pct) -> Column:
    """round(amount x pct / 100, 4), with the percentage taken as an exact fraction."""
    frac = (col_of(pct).cast("decimal(12,6)") / F.lit(100)).cast(FRACTION)
    return F.round(col_of(amount).cast(MONEY_SUM) * frac, 4).cast(MONEY_SUM)
