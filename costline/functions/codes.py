"""Stable short codes for free-text labels.

A code is the label folded to ASCII (Unicode NFKD, non-ASCII dropped),
upper-cased, with each run of characters other than A-Z and 0-9 replaced by
``-`` and edge dashes removed; an empty result is ``UNMAPPED``.  Codes longer
than 26 characters keep their first 19 characters, a dash and the first six
upper-case hex digits of the SHA-1 of the original label.

Spark has no NFKD normaliser, so only the ASCII folding is a vectorised pandas
UDF; the rest is built-in expressions.  Callers apply it to distinct labels.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from costline.functions.text import col_of

# Ship this module's functions with the task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CODE_LENGTH = 26
KEEP_PREFIX = 19
HASH_DIGITS = 6


def fold_ascii_text(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")


@pandas_udf(StringType())
def fold_ascii(s: pd.Series) -> pd.Series:
    return s.map(fold_ascii_text, na_action="ignore")


def stable_code(c) -> Column:
    label = col_of(c)
    base = F.regexp_replace(F.regexp_replace(F.upper(fold_ascii(label)), "[^A-Z0-9]+", "-"), "^-+|-+$", "")
    base = F.when(base == "", F.lit("UNMAPPED")).otherwise(base)
    hashed = F.concat(F.substring(base, 1, KEEP_PREFIX), F.lit("-"), F.upper(F.substring(F.sha1(label), 1, HASH_DIGITS)))
    return F.when(F.length(base) > MAX_CODE_LENGTH, hashed).otherwise(base)
