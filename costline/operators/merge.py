"""Keyed merges (upserts) of DataFrames.

Parquet has no MERGE, so an upsert returns the merged frame and the caller
writes it to a new location.  Keys compare null-safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list, order: list) -> DataFrame:
    """One row per key: the first row under ``order`` (a list of sort columns, greatest first).

    Rows that tie on every order column are expected to be copies of each other.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def upsert(existing: DataFrame, updates: DataFrame, keys: list, update_columns: list | None = None) -> DataFrame:
    """Rows of ``existing`` merged with ``updates`` (one row per key on each side).

    A key present in ``updates`` takes the update's values for ``update_columns``
    (all non-key columns by default) and keeps the existing values for the
    rest; other keys pass through.  Applying the same updates twice gives the
    same rows.
    """
    cols = existing.columns
    others = [c for c in cols if c not in keys]
    update_columns = others if update_columns is None else list(update_columns)
    e = existing.select(*[F.col(c).alias(f"__e_{c}") for c in cols], F.lit(True).alias("__in_e"))
    u = updates.select(*[F.col(c).alias(f"__u_{c}") for c in cols], F.lit(True).alias("__in_u"))
    cond: Column | None = None
    for k in keys:
        c = F.col(f"__e_{k}").eqNullSafe(F.col(f"__u_{k}"))
        cond = c if cond is None else cond & c
    j = e.join(u, cond, "full_outer")
    in_u = F.coalesce(F.col("__in_u"), F.lit(False))
    out = []
    for k in keys:
        out.append(F.when(in_u, F.col(f"__u_{k}")).otherwise(F.col(f"__e_{k}")).alias(k))
    for c in others:
        if c in update_columns:
            out.append(F.when(in_u, F.col(f"__u_{c}")).otherwise(F.col(f"__e_{c}")).alias(c))
        else:
            out.append(F.when(F.col("__in_e").isNotNull(), F.col(f"__e_{c}")).otherwise(F.col(f"__u_{c}")).alias(c))
    return j.select(*out).select(*cols)


def replace_partitions(existing: DataFrame, reload: DataFrame, partition_keys: list) -> DataFrame:
    """Replace every partition (distinct ``partition_keys`` values) present in ``reload``; keep the rest."""
    present = reload.select(*partition_keys).distinct()
    kept = existing.join(present, partition_keys, "left_anti")
    return kept.unionByName(reload.select(*existing.columns))
