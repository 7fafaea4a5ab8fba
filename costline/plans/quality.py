"""Integrity checks over inputs and derived tables.

Each check counts offending rows; a bad table never stops the other checks.
All checks are aggregates or anti-joins against small dimension tables.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions.text import non_blank
from costline.operators.lookup import small_side
from costline.plans.model import LedgerModel

# Severities an alert rule may carry.
KNOWN_SEVERITIES = ("CRITICAL", "PRIORITY_REVIEW", "WARNING", "DATA_QUALITY")
# Classes allowed per cost object kind.
CENTRE_CLASSES = ("SSC", "OCC", "POOL")
CATEGORY_CLASSES = ("DIRECT_COST", "INDIRECT_COST", "REVENUE")


def _check(name: str, violations: DataFrame, weight: str | None = None) -> DataFrame:
    """One check row: the number of offending rows (or the sum of ``weight`` over them)."""
    counted = F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(weight), F.lit(0))
    return violations.agg(counted.cast("bigint").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations", (F.col("violations") == 0).alias("passes"))


def integrity_check(model: LedgerModel) -> DataFrame:
    """One row per check; a table that cannot be read fails its own checks with unknown violations."""
    t = model.t

    def missing_from(df, col, *kinds):
        objects = t.cost_objects.where(F.col("object_kind").isin(*kinds)) if kinds else t.cost_objects
        codes = small_side(objects.select(F.col("code").alias("__code")), source=t.cost_objects)
        return df.join(codes, F.col(col) == F.col("__code"), "left_anti")

    def unknown_rule_ends():
        rules = t.allocation_rules
        known = small_side(t.cost_objects.select("code").distinct(), source=t.cost_objects)
        return (rules.join(known.select(F.col("code").alias("__s")), F.col("source_code") == F.col("__s"), "left")
                .join(known.select(F.col("code").alias("__d")), F.col("destination_code") == F.col("__d"), "left")
                .where("__s is null or __d is null"))

    def bad_classes():
        kind, known = F.col("object_kind"), F.col("class")
        return t.cost_objects.where(((kind == "CENTRE") & ~known.isin(*CENTRE_CLASSES))
                                    | ((kind == "CATEGORY") & ~known.isin(*CATEGORY_CLASSES)))

    def actual():
        return model.posted_counts.where(F.col("outcome") == "ACTUAL")

    checks = {
        "gl_duplicate_ids": lambda: (t.gl_lines.groupBy("glukid").agg(F.count("*").alias("n")).where("n > 1"), "n"),
        "posted_unknown_centre": lambda: (missing_from(actual(), "centre_code", "CENTRE"), "n"),
        "posted_unknown_category": lambda: (missing_from(actual(), "category_code", "CATEGORY"), "n"),
        "rule_unknown_target": lambda: (
            missing_from(t.mapping_rules.select(F.trim("target_code").alias("target")), "target"), None),
        "allocation_unknown_centre": lambda: (unknown_rule_ends(), None),
        "allocation_pct_out_of_range": lambda: (
            t.allocation_rules.where("allocation_pct <= 0 or allocation_pct > 100"), None),
        "fx_rate_not_positive": lambda: (model.rates.where("not rate > 0"), None),
        "budget_missing_id": lambda: (t.budget_lines.where(~non_blank("source_row_id")), None),
        "alert_unknown_severity": lambda: (
            t.alert_rules.where(~F.col("severity").isin(*KNOWN_SEVERITIES)), None),
        "cost_objects_bad_class": lambda: (bad_classes(), None),
    }
    return t.spark.createDataFrame([_checked(name, build) for name, build in checks.items()],
                                   "check_name string, violations bigint, passes boolean")


def _checked(name: str, build: Callable) -> tuple:
    """The check's only row, computed at once: files that cannot be read often show it only then."""
    try:
        return tuple(_check(name, *build()).first())
    except (PySparkException, Py4JJavaError):
        return name, None, False
