"""Date expressions: the ledger's CYYDDD codec and period keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from costline.functions.text import col_of


def cyyddd_to_date(c) -> Column:
    """Decode CYYDDD: year 1900 + n div 1000, day of year n mod 1000.

    Codes at or below zero have no date and give NULL.
    """
    n = col_of(c)
    decoded = F.date_add(F.make_date(F.lit(1900) + F.floor(n / 1000).cast("int"), F.lit(1), F.lit(1)),
                         (n % 1000).cast("int") - 1)
    return F.when(n > 0, decoded)


def date_to_cyyddd(d: dt.date) -> int:
    """Encode a date as CYYDDD, (year - 1900) x 1000 + day of year."""
    return (d.year - 1900) * 1000 + d.timetuple().tm_yday


def date_to_cyyddd_col(c) -> Column:
    d = col_of(c)
    return (F.year(d) - 1900) * 1000 + F.dayofyear(d)


def valid_cyyddd_to_date(c) -> Column:
    """Decode CYYDDD like ``cyyddd_to_date``; NULL also when the year has no such day."""
    decoded = cyyddd_to_date(c)
    return F.when(date_to_cyyddd_col(decoded) == col_of(c), decoded)


def period_id(c) -> Column:
    """Monthly period key ``yyyy-MM``."""
    return F.date_format(col_of(c), "yyyy-MM")


def period_year(c) -> Column:
    """Calendar year of a period key (its first four characters)."""
    return F.substring(col_of(c), 1, 4).try_cast("int")


def is_configured_period(c, first: str, last: str) -> Column:
    """True when the text is a well-formed ``yyyy-MM`` key inside the configured window."""
    p = col_of(c)
    return F.coalesce(p.rlike(r"^\d{4}-(0[1-9]|1[0-2])$") & (p >= F.lit(first)) & (p <= F.lit(last)), F.lit(False))


def year_end(year) -> Column:
    return F.when(col_of(year).between(1, 9999), F.make_date(col_of(year), F.lit(12), F.lit(31)))


def to_date_value(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
