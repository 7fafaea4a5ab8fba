"""Keep stored indicators current: late and corrected lines change only the years they fall in.

The difference that new ledger versions make to the stored facts is summed to signed changes of the monthly
totals.  Indicators are then computed anew for the changed years alone, because year-to-date figures run through a
year, and replace those years in the stored tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.functions.dates import period_year
from costline.functions.numbers import MONEY_SUM
from costline.plans.loads import fact_store, prepare_merge
from costline.plans.model import LedgerModel
from costline.session import cut_lineage
from costline.settings import DEFAULT, Settings
from costline.sources.bucket_store import BucketStore
from costline.sources.tables import Tables

_KEYS = ["outcome", "centre_code", "service_code", "category_code", "period_id"]
TOTALS_SCHEMA = ", ".join(f"{k} string" for k in _KEYS) + ", amount_base decimal(28,4), lines bigint, year int"
# Entity type, key column and reported measures of each indicator table.
REPORTED = {
    "centre_indicators": ("OCC", "centre_code", ["total_direct_cost", "allocated_ssc_cost"]),
    "service_indicators": ("PSL", "service_code", ["direct_allocated_cost", "indirect_allocated_cost", "actual_revenue"]),
}
CHANGE_SCHEMA = ("entity_type string, entity_code string, period_id string, measure string, old_value decimal(28,4), "
                 "new_value decimal(28,4), change decimal(28,4)")
_CHANGE_KEY = ["entity_type", "entity_code", "period_id", "measure"]


def _with_year(rows: DataFrame) -> DataFrame:
    return rows.withColumn("year", period_year("period_id"))


def _signed_totals(steps: DataFrame) -> DataFrame:
    """What new versions add to each monthly total: each counts, and takes back the one it replaces."""
    parts = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("fact").alias("fact")),
                              F.struct(F.lit(-1).alias("sign"), F.col("earlier").alias("fact"))))
    rows = steps.where("glupmj is not null").select(parts.alias("part")).where("part.fact is not null").select(
        "part.sign", "part.fact.*")
    target = lambda outcome: F.when(F.col("outcome") == outcome, F.col("target_code"))
    return _with_year(rows.select("outcome", target("ACTUAL").alias("centre_code"), target("REVENUE").alias("service_code"),
                                  "category_code", "period_id", (F.col("sign") * F.col("amount_base")).alias("amount_base"),
                                  F.col("sign").cast("bigint").alias("lines")))


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_KEYS, "year").agg(F.sum("amount_base").cast(MONEY_SUM).alias("amount_base"),
                                              F.sum("lines").alias("lines"))


def _measures(rows: DataFrame, name: str, value: str) -> DataFrame:
    kind, code, measures = REPORTED[name]
    return rows.select(F.lit(kind).alias("entity_type"), F.col(code).alias("entity_code"), "period_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias(value)) for m in measures])).alias("m")).select(
        "entity_type", "entity_code", "period_id", "m.*")


class IndicatorStore:
    """Facts, monthly totals and both indicator tables under ``root``, brought up to date by ``update``."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULT):
        self.spark, self.root, self.settings = spark, root, settings
        self.facts = fact_store(spark, os.path.join(root, "facts"))
        self.totals = self._by_year("totals", TOTALS_SCHEMA)

    def _by_year(self, name: str, schema) -> BucketStore:
        return BucketStore(self.spark, os.path.join(self.root, name), schema, "year", None)

    def update(self, tables: Tables) -> DataFrame:
        """Take in the lines of ``tables.gl_lines`` that are newer than the last update, and show what moved.

        The first update computes everything; later ones write only years with changes.  Budgets, activity, rules
        and rates are taken as they are in ``tables`` for the years that are computed.  All tables carry the stamp of
        the last load, so an update that was interrupted can be repeated.  Returns one row per entity, period and
        measure with ``old_value``, ``new_value`` and ``change``.
        """
        m = LedgerModel(tables, self.settings)
        merge = prepare_merge(self.facts, tables.gl_lines, m.rules, m.rates, self.settings)
        first = self.facts.mark() is None
        if merge is None:
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        changes = cut_lineage(_summed(_signed_totals(merge.steps)).where("amount_base <> 0 or lines <> 0"))
        years = {r["year"] for r in changes.select("year").distinct().collect()}
        if self.totals.mark() != merge.mark:
            totals = _summed(self.totals.read(years).unionByName(changes)).where("lines > 0")
            self.totals.replace(totals, years, merge.mark)
        m.posted_totals = self.totals.read(years).drop("lines", "year")
        moved = []
        for name in REPORTED:
            rows = _with_year(getattr(m, name))
            rows = rows if first else rows.where(F.col("year").isin(*years))
            store = self._by_year(name, rows.schema)
            old = cut_lineage(_measures(store.read(None if first else years), name, "old_value"))
            moved.append(old.join(_measures(rows, name, "new_value"), _CHANGE_KEY, "full_outer"))
            store.replace(rows, years | {r["year"] for r in rows.select("year").distinct().collect()}, merge.mark)
        merge.finish(self.facts)
        old, new = (F.coalesce(c, F.lit(0)).cast(MONEY_SUM) for c in ("old_value", "new_value"))
        return reduce(DataFrame.unionByName, moved).select(
            *_CHANGE_KEY, old.alias("old_value"), new.alias("new_value"), (new - old).cast(MONEY_SUM).alias("change")).where("change <> 0")

    def read(self, name: str, schema) -> DataFrame:
        """The stored ``centre_indicators`` or ``service_indicators``."""
        return self._by_year(name, schema).read()
