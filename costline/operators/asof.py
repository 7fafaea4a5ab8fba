"""As-of lookups: the latest observation on or before a date.

Two shapes, chosen by what is bounded:

* ``asof_latest`` answers a set of (key, date) probes.  Probes and
  observations are unioned, ordered by date within each key, and the last
  observation is carried forward with ``last(..., ignorenulls)``.  It is meant
  for distinct probe sets whose size is bounded by keys x calendar days, not by
  the fact volume.
* ``daily_validity`` expands each observation over the days it is the latest
  one, capped at a maximum age.  The result depends only on the observation
  table (keys x history span), so it can be broadcast and equi-joined to facts
  on (key, day) without shuffling the facts and without a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(probes: DataFrame, observations: DataFrame, keys: list, probe_date: str, obs_date: str,
                payload: list) -> DataFrame:
    """Probes with the payload of the latest observation dated on or before the probe date.

    Observations must already be unique per (keys, obs_date).  The payload
    columns are NULL when no observation qualifies.  ``obs_date`` is included
    in the payload under its own name.
    """
    probe_cols = probes.columns
    p = probes.select(*keys, F.col(probe_date).alias("__d"), F.lit(1).alias("__side"),
                      F.struct(*[F.col(c) for c in probe_cols]).alias("__probe"),
                      F.lit(None).alias("__obs"))
    o = observations.select(*keys, F.col(obs_date).alias("__d"), F.lit(0).alias("__side"),
                            F.lit(None).alias("__probe"),
                            F.struct(*[F.col(c) for c in [obs_date] + payload]).alias("__obs"))
    p = p.withColumn("__obs", F.lit(None).cast(o.schema["__obs"].dataType))
    o = o.withColumn("__probe", F.lit(None).cast(p.schema["__probe"].dataType))
    w = Window.partitionBy(*keys).orderBy("__d", "__side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = p.unionByName(o).withColumn("__last", F.last("__obs", ignorenulls=True).over(w))
    out = carried.where(F.col("__side") == 1).select("__probe.*", "__last")
    return out.select(*probe_cols, *[F.col(f"__last.{c}").alias(c) for c in [obs_date] + payload])


def daily_validity(observations: DataFrame, keys: list, obs_date: str, max_age_days: int,
                   day_col: str = "day") -> DataFrame:
    """One row per key and day on which an observation is the latest and at most ``max_age_days`` old.

    Observations must be unique per (keys, obs_date).  Output keeps every
    observation column and adds ``day_col``.
    """
    w = Window.partitionBy(*keys).orderBy(obs_date)
    nxt = F.lead(obs_date).over(w)
    last_day = F.date_add(F.col(obs_date), max_age_days)
    until = F.least(F.coalesce(F.date_sub(nxt, 1), last_day), last_day)
    spans = observations.withColumn("__until", until)
    return spans.withColumn(day_col, F.explode(F.sequence(F.col(obs_date), F.col("__until")))).drop("__until")
