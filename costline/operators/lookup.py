"""Size-checked broadcast for lookup sides.

Rule, rate and label tables are small, but a data team may load larger ones.  A
side is broadcast only if the planner's own estimate of its size, made anew from
the files of every run, is within a bound.  Beyond it the join is left to the
planner (sort-merge or shuffled hash, with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.settings import DEFAULT


def estimated_bytes(df: DataFrame) -> int:
    """The planner's estimate; tables without statistics count as very large."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def small_side(df: DataFrame, source: DataFrame | None = None, max_bytes: int = DEFAULT.broadcast_max_bytes) -> DataFrame:
    """``broadcast(df)`` when its estimated size is within the bound, else ``df`` unchanged.

    ``source`` is a table that bounds ``df`` (``df`` is a filter, projection or
    de-duplication of it); the bound is then checked on ``source``.
    """
    return F.broadcast(df) if estimated_bytes(source if source is not None else df) <= max_bytes else df
