"""Apply ledger loads to the stored facts, and report what each load changed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costline.functions.numbers import MONEY_SUM
from costline.operators.merge import latest_per_key
from costline.plans.ledger import is_ledger_type, post_lines, posting_input
from costline.session import cut_lineage
from costline.settings import DEFAULT, Settings
from costline.sources.bucket_store import BucketStore

FACT_SCHEMA = ("glukid bigint, outcome string, period_id string, category_code string, target_code string, "
               "amount_base decimal(18,4)")
_FACT = [field.split()[0] for field in FACT_SCHEMA.split(", ")][1:]
HISTORY_SCHEMA = ("load_stamp int, lines_added bigint, lines_changed bigint, lines_removed bigint, "
                  "amount_change decimal(28,4), amount_total decimal(28,4)")


def fact_store(spark: SparkSession, root: str, buckets: int = 64) -> BucketStore:
    return BucketStore(spark, root, FACT_SCHEMA, "glukid", buckets)


def posted_versions(gl: DataFrame, rules: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per line id and load (``glupmj``) the last version, with ``fact``: what it posts, NULL when nothing."""
    last = latest_per_key(gl.where(is_ledger_type(settings.ledger_type)), ["glukid", "glupmj"], [F.col("glupmt").desc()])
    lines = posting_input(last, settings.ledger_type, settings, one_version=False, keep=("glupmj",))
    usable = F.coalesce((F.col("gldgj") > 0) & F.col("amount").isNotNull(), F.lit(False))
    posted = post_lines(lines.withColumn("usable", usable).drop("gldgj"), rules, rates, settings)
    target = F.when(F.col("outcome") == "ACTUAL", F.col("centre_code")).otherwise(F.col("service_code"))
    fact = F.struct(*[target.alias(c) if c == "target_code" else F.col(c) for c in _FACT])
    return posted.select("glukid", "glupmj", F.when(F.col("usable") & F.col("reason").isNull(), fact).alias("fact"))


@dataclass
class Merge:
    """New versions of lines against the stored facts: ``steps`` holds each version's ``fact`` and the ``earlier`` one."""

    steps: DataFrame
    touched: set
    mark: int

    def finish(self, store: BucketStore) -> None:
        """Store the facts as they are after the last version."""
        store.replace(self.steps.where("is_last and fact is not null").select("glukid", "fact.*"), self.touched, self.mark)


def prepare_merge(store: BucketStore, gl: DataFrame, rules: DataFrame, rates: DataFrame,
                  settings: Settings = DEFAULT) -> Merge | None:
    """Compare the loads of ``gl`` that the store does not hold yet with its facts; None when there are none.

    Only buckets with new versions are read.
    """
    applied = store.mark()
    fresh = gl if applied is None else gl.where(F.col("glupmj") > applied)
    versions = cut_lineage(store.with_bucket(posted_versions(fresh, rules, rates, settings)))
    found = versions.groupBy("bucket").agg(F.max("glupmj").alias("newest")).collect()
    if not found:
        return None
    touched = {r["bucket"] for r in found}
    before = store.read(touched).select("glukid", F.lit(None).cast("int").alias("glupmj"), F.struct(*_FACT).alias("fact"))
    by_line = Window.partitionBy("glukid").orderBy(F.col("glupmj").asc_nulls_first())
    steps = before.unionByName(versions.drop("bucket")).withColumns({
        "earlier": F.lag("fact").over(by_line), "is_last": F.lead(F.lit(1)).over(by_line).isNull()})
    return Merge(cut_lineage(steps), touched, max(r["newest"] for r in found))


def apply_loads(store: BucketStore, gl: DataFrame, rules: DataFrame, rates: DataFrame,
                settings: Settings = DEFAULT) -> DataFrame:
    """Merge the loads of ``gl`` that the store does not hold yet, in the order of their stamps.

    All loads are merged in one pass: a line's versions are compared with each other and the first with the stored
    fact.  Returns one row per new load.  Loads up to the last one applied are skipped, so a repeated load changes
    nothing.
    """
    merge = prepare_merge(store, gl, rules, rates, settings)
    if merge is None:
        return store.spark.createDataFrame([], HISTORY_SCHEMA)
    total = store.read().agg(F.coalesce(F.sum("amount_base"), F.lit(0))).first()[0]
    history = cut_lineage(_history(merge.steps.where("glupmj is not null"), total))
    merge.finish(store)
    return history


def _history(steps: DataFrame, total) -> DataFrame:
    """What each load added, changed and removed, from the facts before and after it."""
    now, then = F.col("fact").isNotNull(), F.col("earlier").isNotNull()
    amount = lambda c: F.coalesce(F.sum(f"{c}.amount_base"), F.lit(0))
    loads = steps.groupBy(F.col("glupmj").alias("load_stamp")).agg(
        F.count_if(now & ~then).alias("lines_added"),
        F.count_if(now & then & ~F.col("fact").eqNullSafe(F.col("earlier"))).alias("lines_changed"),
        F.count_if(~now & then).alias("lines_removed"),
        (amount("fact") - amount("earlier")).cast(MONEY_SUM).alias("amount_change"))
    # One row per load day, so one task adds them up.
    running = F.sum("amount_change").over(Window.orderBy("load_stamp")) + F.lit(total)
    return loads.withColumn("amount_total", running.cast(MONEY_SUM))


def load_history(store: BucketStore, gl: DataFrame, rules: DataFrame, rates: DataFrame, loads_per_merge: int = 2000,
                 settings: Settings = DEFAULT) -> DataFrame:
    """Apply all loads that the store lacks, ``loads_per_merge`` load days at a time, and report each.

    After an interruption the next call goes on behind the last complete merge.
    """
    stamps = [r[0] for r in gl.where(is_ledger_type(settings.ledger_type)).select("glupmj").distinct().orderBy("glupmj").collect()]
    history = store.spark.createDataFrame([], HISTORY_SCHEMA)
    for last in [*stamps[loads_per_merge - 1:-1:loads_per_merge], *stamps[-1:]]:
        history = history.union(apply_loads(store, gl.where(F.col("glupmj") <= last), rules, rates, settings))
    return history
