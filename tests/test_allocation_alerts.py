"""Allocation, indicators and alerts on hand-made month-level rows."""

from decimal import Decimal

from costline.plans import allocation as A
from costline.plans import indicators as K
from costline.plans.alerts import centre_alerts, service_alerts

ALERTS = [("cost_overrun", "cost_variance_abs", 0.0, "WARNING"), ("material_variance", "cost_variance_pct", 10.0,
          "PRIORITY_REVIEW"), ("budget_ahead", "budget_consumption_ytd", 1.15, "WARNING"),
          ("high_overhead", "overhead_share_pct", 45.0, "WARNING"), ("data_quality", "missing_kpi", 0.0,
          "DATA_QUALITY"), ("low_cost_recovery", "cost_recovery_ratio", 0.85, "PRIORITY_REVIEW"),
          ("critical_deficit", "cost_recovery_ratio", 0.70, "CRITICAL"), ("service_deficit", "net", 0.0,
          "PRIORITY_REVIEW"), ("negative_margin", "margin", 0.0, "PRIORITY_REVIEW"),
          ("high_indirect_share", "indirect_share_pct", 60.0, "WARNING"), ("revenue_shortfall",
          "revenue_variance_pct", -5.0, "WARNING"), ("missing_revenue", "actual_revenue", 0.0, "DATA_QUALITY")]


def alert_rules(spark, drop=()):
    rows = [(n, i, t, s, "d", "a", "e", "p", "r") for n, i, t, s in ALERTS if n not in drop]
    return spark.createDataFrame(rows, "rule_name string, indicator string, threshold_val double, severity string, "
                                       "description string, recommended_action string, escalation_path string, "
                                       "priority_class string, response_timeframe string")


def test_rules_validation(spark):
    rules = spark.createDataFrame([(1, "S", "A", "D", Decimal("60")), (1, "S", "B", "D", Decimal("40.0005")),
                                   (1, "S", "B", "D", Decimal("40.0005")), (2, "A", "P", "D", Decimal("99.9"))],
                                  "phase int, source_code string, destination_code string, driver_code string, "
                                  "allocation_pct decimal(7,4)")
    got = {(r.phase, r.source_code): (r.total_pct, r.passes, r.run_allowed)
           for r in A.validate_allocation_rules(rules).collect()}
    assert got[(1, "S")] == (Decimal("100.0005"), True, False)
    assert got[(2, "A")][1] is False


def test_phase_two_is_exact_and_sums(spark):
    rules = spark.createDataFrame([(2, "OCC", "P1", "D", Decimal("33.3333")), (2, "OCC", "P2", "D", Decimal("33.3333")),
                                   (2, "OCC", "P3", "D", Decimal("33.3334"))],
                                  "phase int, source_code string, destination_code string, driver_code string, "
                                  "allocation_pct decimal(7,4)")
    direct = spark.createDataFrame([("OCC", "2024-01", Decimal("1000.0001"))],
                                   "centre_code string, period_id string, total_direct_cost decimal(28,4)")
    budgets = spark.createDataFrame([], "centre_code string, period_id string, budget_direct decimal(28,4)")
    overhead = spark.createDataFrame([("OCC", "2024-01", Decimal("10")), ("OCC", "2024-02", Decimal("5"))],
                                     "centre_code string, period_id string, allocated_ssc_cost decimal(28,4)")
    p2 = A.allocate_to_services(direct, budgets, overhead, rules).collect()
    assert len(p2) == 3  # the February overhead has no centre month and is dropped
    by = {r.destination_psl: r for r in p2}
    assert by["P1"].direct_allocated_cost == Decimal("333.3330")  # 1000.0001 x 0.333333
    assert by["P3"].direct_allocated_cost == Decimal("333.3340")  # 1000.0001 x 0.333334
    for r in p2:
        assert r.direct_allocated_cost + r.indirect_allocated_cost == r.total_allocated_cost


def test_ytd_restarts_every_january(spark):
    rows = spark.createDataFrame([("C", "2023-11", Decimal("120"), Decimal("100")),
                                  ("C", "2023-12", Decimal("80"), Decimal("100")),
                                  ("C", "2024-01", Decimal("150"), Decimal("100"))],
                                 "centre_code string, period_id string, total_direct_cost decimal(28,4), "
                                 "budget_direct decimal(28,4)")
    got = {r.period_id: r.budget_consumption_ytd for r in K.budget_consumption_ytd(rows).collect()}
    assert got == {"2023-11": 1.2, "2023-12": 1.0, "2024-01": 1.5}


def _service_rows(spark, rows):
    schema = ("service_code string, period_id string, direct_allocated_cost decimal(28,4), "
              "indirect_allocated_cost decimal(28,4), total_attributed_cost decimal(28,4), actual_revenue decimal(28,4), "
              "budgeted_revenue decimal(28,4), activity_volume decimal(28,4), service_net_position decimal(28,4), "
              "analytical_margin_pct double, cost_recovery_ratio double, revenue_variance_pct double, "
              "cost_efficiency_index double, revenue_budget_achievement_ytd double, currency_code string")
    return spark.createDataFrame(rows, schema)


def _row(code, cost, rev, indirect=Decimal("0"), budget=None):
    cost = None if cost is None else Decimal(cost)
    rev = None if rev is None else Decimal(rev)
    net = None if cost is None or rev is None else rev - cost
    margin = None if not rev or net is None else float(net) / float(rev) * 100
    rec = None if not cost or rev is None else float(rev) / float(cost)
    var = None if not budget else (float(rev) - float(budget)) / float(budget) * 100
    return (code, "2024-01", None, indirect, cost, rev, budget, None, net, margin, rec, var, None, None, "GBP")


def test_service_alert_boundaries(spark):
    rows = _service_rows(spark, [
        _row("R06", "100", "60"),             # recovery 0.6: both recovery alerts
        _row("R70", "100", "70"),             # exactly 0.70: only the 0.85 rule
        _row("DQ", None, "10"),               # missing cost: data quality only
        _row("MR", "50", "0"),                # cost but no revenue
        _row("IND", "100", "200", Decimal("61")),
        _row("SH", "100", "200", budget=Decimal("211")),
    ])
    alerts = {(a.entity_code, a.rule_name) for a in service_alerts(rows, alert_rules(spark)).collect()}
    assert {("R06", "low_cost_recovery"), ("R06", "critical_deficit")} <= alerts
    assert ("R70", "low_cost_recovery") in alerts and ("R70", "critical_deficit") not in alerts
    assert {r for c, r in alerts if c == "DQ"} == {"data_quality"}
    assert ("MR", "missing_revenue") in alerts
    assert ("IND", "high_indirect_share") in alerts
    assert ("SH", "revenue_shortfall") in alerts
    without = {(a.entity_code, a.rule_name) for a in service_alerts(rows, alert_rules(spark, {"critical_deficit"}))
               .collect()}
    assert ("R06", "critical_deficit") not in without


def test_centre_alerts_need_budget(spark):
    schema = ("centre_code string, period_id string, total_direct_cost decimal(28,4), budget_direct decimal(28,4), "
              "allocated_ssc_cost decimal(28,4), total_occ_cost decimal(28,4), cost_variance_abs decimal(28,4), "
              "cost_variance_pct double, overhead_share_pct double, top_cost_category_share double, "
              "budget_consumption_ytd double, currency_code string")
    rows = spark.createDataFrame([
        ("A", "2024-01", Decimal("120"), Decimal("100"), Decimal("0"), Decimal("120"), Decimal("20"), 20.0, 0.0, 50.0,
         1.2, "GBP"),
        ("B", "2024-01", Decimal("120"), Decimal("0"), Decimal("100"), Decimal("220"), Decimal("120"), None, 45.45,
         50.0, None, "GBP"),
    ], schema)
    got = {(a.entity_code, a.rule_name) for a in centre_alerts(rows, alert_rules(spark)).collect()}
    assert got == {("A", "cost_overrun"), ("A", "material_variance"), ("A", "budget_ahead"), ("B", "high_overhead")}
