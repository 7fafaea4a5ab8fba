"""Decision alerts raised from indicator rows and the alert rule table.

Each indicator row proposes candidate alerts as an array of structs, exploded
and inner-joined to the (small, broadcast) rule table, so a rule without a row
never fires.  Comparisons are strict, rules fire independently, and a
``data_quality`` alert (missing total cost) suppresses every other alert of its
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions.numbers import ratio
from costline.operators.lookup import small_side

ALERT_COLUMNS = ["entity_type", "entity_code", "period_id", "rule_name", "indicator_value", "threshold_value",
                 "severity", "description"]
# Rank of each severity in the follow-up worklist; others rank 5.
SEVERITY_RANK = {"CRITICAL": 1, "PRIORITY_REVIEW": 2, "WARNING": 3, "DATA_QUALITY": 4}


def _candidate(rule: str, value, compare: str, guard=None):
    g = F.lit(True) if guard is None else F.coalesce(guard, F.lit(False))
    return F.struct(F.lit(rule).alias("rule_name"), value.cast("double").alias("value"), F.lit(compare).alias("cmp"),
                    g.alias("guard"))


def _raise(rows: DataFrame, entity_type: str, entity_col: str, total_col: str, candidates: list,
           alert_rules: DataFrame) -> DataFrame:
    dq = F.array(_candidate("data_quality", F.lit(None), "ALWAYS"))
    cands = F.when(F.col(total_col).isNull(), dq).otherwise(F.array(*candidates))
    ex = rows.select(F.col(entity_col).alias("entity_code"), "period_id", F.explode(cands).alias("c"))
    rules = small_side(alert_rules.select(F.col("rule_name").alias("__rule"), "threshold_val", "severity",
                                          "description"), source=alert_rules)
    j = ex.join(rules, F.col("c.rule_name") == F.col("__rule"))
    v = F.col("c.value")
    t = F.col("threshold_val")
    fired = (F.when(F.col("c.cmp") == "ALWAYS", F.lit(True))
             .when(F.col("c.cmp") == "GT", v > t)
             .when(F.col("c.cmp") == "LT", v < t)
             .when(F.col("c.cmp") == "LT_ZERO", v < 0))
    return j.where(F.col("c.guard") & F.coalesce(fired, F.lit(False))).select(
        F.lit(entity_type).alias("entity_type"), "entity_code", "period_id", F.col("c.rule_name").alias("rule_name"),
        v.alias("indicator_value"), t.alias("threshold_value"), "severity", "description")


def centre_alerts(indicators: DataFrame, alert_rules: DataFrame) -> DataFrame:
    budget_set = F.col("budget_direct").isNotNull() & (F.col("budget_direct") != 0)
    candidates = [
        _candidate("cost_overrun", F.col("cost_variance_abs"), "GT", budget_set),
        _candidate("material_variance", F.col("cost_variance_pct"), "GT", budget_set),
        _candidate("budget_ahead", F.col("budget_consumption_ytd"), "GT", budget_set),
        _candidate("high_overhead", F.col("overhead_share_pct"), "GT"),
    ]
    return _raise(indicators, "OCC", "centre_code", "total_occ_cost", candidates, alert_rules)


def service_alerts(indicators: DataFrame, alert_rules: DataFrame) -> DataFrame:
    cost = F.col("total_attributed_cost")
    revenue = F.col("actual_revenue")
    candidates = [
        _candidate("missing_revenue", revenue, "ALWAYS", (revenue.isNull() | (revenue == 0)) & (cost > 0)),
        _candidate("service_deficit", F.col("service_net_position"), "LT_ZERO"),
        _candidate("negative_margin", F.col("analytical_margin_pct"), "LT_ZERO"),
        _candidate("low_cost_recovery", F.col("cost_recovery_ratio"), "LT"),
        _candidate("critical_deficit", F.col("cost_recovery_ratio"), "LT"),
        _candidate("high_indirect_share", ratio("indirect_allocated_cost", cost, 100.0), "GT", cost > 0),
        _candidate("revenue_shortfall", F.col("revenue_variance_pct"), "LT",
                   F.col("budgeted_revenue").isNotNull() & (F.col("budgeted_revenue") != 0)),
    ]
    return _raise(indicators, "PSL", "service_code", "total_attributed_cost", candidates, alert_rules)


def severity_rank(c="severity"):
    expr = F.lit(5)
    for sev, rank in sorted(SEVERITY_RANK.items(), key=lambda kv: -kv[1]):
        expr = F.when(F.col(c) == sev, F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def alert_worklist(alerts: DataFrame, alert_rules: DataFrame) -> DataFrame:
    """Alerts with their recommended action, in follow-up order."""
    actions = small_side(alert_rules.select(F.col("rule_name").alias("__rule"), "recommended_action",
                                            "escalation_path", "priority_class", "response_timeframe"),
                         source=alert_rules)
    j = alerts.distinct().join(actions, F.col("rule_name") == F.col("__rule"), "left")
    return j.select(severity_rank().alias("severity_rank"), "severity", "period_id", "entity_type", "entity_code",
                    "rule_name", "indicator_value", "recommended_action", "escalation_path", "priority_class",
                    "response_timeframe").orderBy("severity_rank", "period_id", "entity_code", "rule_name")


def alert_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("severity").agg(F.count(F.lit(1)).alias("alerts"))

