"""Top-N with a remainder, flat and nested.

Members are ranked by signed total (descending, ties by label ascending)
within each parent; the first N are kept and, when members remain, one
remainder row carries the sum of the rest, so totals are preserved.  The
remainder is flagged by ``is_other`` rather than recognised by its label, so
a real member with the same label stays distinct.

Ranking windows are partitioned by the parent keys and run on aggregated
members (dimension-sized), never on facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHER_LABEL = "Others"
NOT_SPECIFIED = "Not specified"


def clean_label(c, blank: str = NOT_SPECIFIED):
    from costline.functions.text import blank_to_null
    return F.coalesce(blank_to_null(c), F.lit(blank))


def top_n_with_others(totals: DataFrame, parents: list, label: str, value: str, n: int,
                      other_label: str = OTHER_LABEL) -> DataFrame:
    """Rows of (parents..., rank, label, value, is_other): the top ``n`` per parent plus a remainder row.

    ``totals`` holds one row per (parents..., label).
    """
    order = [F.col(value).desc(), F.col(label).asc()]
    if parents:
        ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy(*parents).orderBy(*order)))
    else:
        # Only the first n members are sorted; a window over all would do so in one task.
        top = totals.orderBy(*order).limit(n).select(
            F.col(label).alias("__label"), F.row_number().over(Window.orderBy(*order)).alias("__rank"))
        ranked = totals.join(F.broadcast(top), F.col(label).eqNullSafe(F.col("__label")), "left").withColumn(
            "rank", F.coalesce("__rank", F.lit(n + 1)))
    kept = ranked.where(F.col("rank") <= n).select(*parents, F.col("rank").cast("int").alias("rank"),
                                                   F.col(label).alias(label), F.col(value).alias(value),
                                                   F.lit(False).alias("is_other"))
    # Counting members keeps a global aggregate over no remaining members from producing a remainder row.
    rest = ranked.where(F.col("rank") > n).groupBy(*parents).agg(F.sum(value).alias(value),
                                                                 F.count(F.lit(1)).alias("__members"))
    rest = rest.where(F.col("__members") > 0).select(*parents, F.lit(n + 1).cast("int").alias("rank"), F.lit(other_label).alias(label),
                       F.col(value).cast(totals.schema[value].dataType).alias(value), F.lit(True).alias("is_other"))
    return kept.unionByName(rest)
