"""Text expressions: stripping, blanks and defaults.

Sources send codes padded, mixed-case and sometimes blank.  ``trim`` in Spark
only removes ASCII spaces, so stripping uses a Unicode-aware regular
expression that also removes tabs and no-break spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def strip_or_empty(c) -> Column:
    """Stripped text with NULL as the empty string."""
    return F.coalesce(strip(c), F.lit(""))


def blank_to_null(c) -> Column:
    """Stripped text, NULL when blank."""
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def blank_default(c, default: str) -> Column:
    """Stripped text, ``default`` when NULL or blank."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def currency_code(c, default: str) -> Column:
    """Stripped upper-case currency code, ``default`` when NULL or blank."""
    return F.upper(blank_default(c, default))


def non_blank(c) -> Column:
    """True when the text has a visible character."""
    return F.coalesce(strip(c) != "", F.lit(False))


def first_non_blank(*cols) -> Column:
    """First argument that is neither NULL nor blank (after stripping)."""
    return F.coalesce(*[blank_to_null(c) for c in cols])
