"""Report laws: remainders keep totals, parents equal children, ties and ordering."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from costline.operators.topn import top_n_with_others
from costline.plans import reports as R

REV = "reporting_year int, service_code string, service_category string, service_name string, account string, " \
      "amount_base decimal(28,4)"


def test_top_n_keeps_totals_and_real_others(spark):
    rows = [(f"m{i}", Decimal(i)) for i in range(1, 9)] + [("Others", Decimal("0.5"))]
    totals = spark.createDataFrame(rows, "label string, value decimal(28,4)")
    out = top_n_with_others(totals, [], "label", "value", 3).collect()
    assert sum(r.value for r in out) == sum(v for _, v in rows)
    assert [r.label for r in sorted(out, key=lambda r: r.rank)] == ["m8", "m7", "m6", "Others"]
    assert [r.is_other for r in sorted(out, key=lambda r: r.rank)] == [False, False, False, True]
    none_left = top_n_with_others(totals, [], "label", "value", 20).collect()
    assert not any(r.is_other for r in none_left)


def test_hierarchy_parents_sum_children(spark):
    rows = []
    for c in range(7):
        for p in range(7):
            for a in range(3):
                rows.append((2024, f"S{c}{p}", f"C{c}", f"P{p}" if p else "  ", f"A{a}", Decimal(c * 10 + p - a)))
    rev = spark.createDataFrame(rows, REV)
    tree = R.revenue_hierarchy(rev, 2024, 5).collect()
    by_path = {tuple(r.path): r for r in tree}
    for path, node in by_path.items():
        kids = [n for p, n in by_path.items() if len(p) == len(path) + 1 and p[:len(path)] == path]
        if kids:
            assert sum(k.value for k in kids) == node.value, path
        else:
            assert node.is_leaf
    assert by_path[("Revenue",)].value == sum(r[-1] for r in rows)
    assert all(r.label.strip() for r in tree)  # blank labels are shown as "Not specified"
    empty = R.revenue_hierarchy(rev.where(F.lit(False)), 2024, 5).collect()
    assert [(r.label, r.value) for r in empty] == [("Revenue", Decimal("0"))]
    nodes = {r.id: r for r in R.hierarchy_nodes(R.revenue_hierarchy(rev, 2024, 5), "Revenue / C6").collect()}
    assert nodes["Revenue / C6"].is_active and nodes["Revenue"].is_active
    assert nodes["Revenue / C6 / P6"].is_active and not nodes["Revenue / C5"].is_active
    assert all(r.is_active for r in R.hierarchy_nodes(R.revenue_hierarchy(rev, 2024, 5), "nowhere").collect())


def test_trend_summary_ties_go_to_earliest_year(spark):
    view = spark.createDataFrame([(2020, Decimal("5"), Decimal("1")), (2021, Decimal("5"), Decimal("1")),
                                  (2022, Decimal("-1"), Decimal("3"))],
                                 "year int, service_net_position decimal(28,4), total_attributed_cost decimal(28,4)")
    got = {r.measure: r for r in R.trend_summary(view).collect()}
    assert (got["net_result"].best_year, got["net_result"].worst_year) == (2020, 2022)
    assert (got["charges"].best_year, got["charges"].worst_year) == (2020, 2022)
    assert got["net_result"].variation_pct == -120.0


def test_net_result_matrix_order(spark):
    summary = spark.createDataFrame([
        ("s1", "B", "svc b1", Decimal("10"), Decimal("1"), Decimal("1"), Decimal("8"), 80.0),
        ("s2", "A", "svc a1", Decimal("0"), Decimal("1"), Decimal("1"), Decimal("-2"), None),
        ("s3", "A", "svc a2", Decimal("10"), Decimal("1"), Decimal("1"), Decimal("8"), 80.0),
    ], "service_code string, service_category string, service_name string, actual_revenue decimal(28,4), "
       "direct_allocated_cost decimal(28,4), indirect_allocated_cost decimal(28,4), "
       "service_net_position decimal(28,4), analytical_margin_pct double")
    out = sorted(R.net_result_matrix(summary).collect(), key=lambda r: r.position)
    assert [(r.row_kind, r.service_category, r.service_name) for r in out] == [
        ("CATEGORY", "A", None), ("SERVICE", "A", "svc a2"), ("SERVICE", "A", "svc a1"),
        ("CATEGORY", "B", None), ("SERVICE", "B", "svc b1"), ("TOTAL", None, None)]
    assert out[2].margin_pct is None and out[-1].net == Decimal("14")


def test_trend_pivot_fills_grid(spark):
    trend = spark.createDataFrame([(2020, "a", False, Decimal("-1")), (2021, "b", False, Decimal("2"))],
                                  "reporting_year int, member string, is_other boolean, value decimal(28,4)")
    got = {(r.reporting_year, r.member): (r.value, r.stacked_value, r.year_total)
           for r in R.trend_pivot(trend).collect()}
    assert got[(2020, "b")] == (Decimal("0"), Decimal("0"), Decimal("-1"))
    assert got[(2020, "a")] == (Decimal("-1"), Decimal("0"), Decimal("-1"))
    assert len(got) == 4


def test_revenue_totals_of_all_years(spark):
    revenue = spark.createDataFrame([(2023, "S1", "C", "P1", "a", Decimal(5)), (2024, "S1", "C", "P1", "a", Decimal(7)),
                                     (2024, "S2", "C", "P2", "a", Decimal(1))], REV)
    costs = spark.createDataFrame([("S1", "2023-ANNUAL", Decimal(2)), ("S2", "2023-ANNUAL", Decimal(4)), ("S3", "2024-ANNUAL", Decimal(9))],
                                  "service_code string, period_id string, total_attributed_cost decimal(28,4)")
    assert tuple(R.revenue_totals(revenue, costs, R.ALL).first()) == (13, 6, 7, 2)
    assert tuple(R.revenue_totals(revenue, costs, 2023).first()) == (5, 2, 3, 1)


def test_recent_activity_lists_the_newest_first(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    batches = spark.createDataFrame([("ledger", "A", at(1), "SUCCESS", 5, 0), ("budget", "B", at(3), "PARTIAL_SUCCESS", 4, 1),
                                     ("extract", "C", None, "FAILED", 0, 9)],
                                    "source string, reference string, at timestamp, status string, rows_loaded long, rows_rejected long")
    issues = spark.createDataFrame([("ledger", str(i), at(i), "UNMAPPED_ACCOUNT", "ERROR") for i in (2, 9, 4)],
                                   "source string, reference string, at timestamp, issue_type string, severity string")
    got = {tuple(r)[:3] + (r.detail, r.rows_loaded, r.rows_rejected) for r in R.recent_activity(batches, issues, 2, 2).collect()}
    assert got == {("BATCH", "ledger", "A", "SUCCESS", 5, 0), ("BATCH", "budget", "B", "PARTIAL_SUCCESS", 4, 1),
                   ("ISSUE", "ledger", "9", "ERROR:UNMAPPED_ACCOUNT", None, None), ("ISSUE", "ledger", "4", "ERROR:UNMAPPED_ACCOUNT", None, None)}
