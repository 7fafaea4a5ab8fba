"""Moving totals, alert streaks, drill-downs and rate gaps on small rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from costline.plans import reports as R
from costline.plans import trends as T


def test_moving_totals_span_months_without_cost(spark):
    direct = spark.createDataFrame([("A", "2022-12", D(5)), ("A", "2023-12", D(7))],
                                   "centre_code string, period_id string, total_direct_cost decimal(28,4)")
    overhead = spark.createDataFrame([("A", "2023-02", D(2)), ("B", "2023-01", D(1))],
                                     "centre_code string, period_id string, allocated_ssc_cost decimal(28,4)")
    got = {(r.centre_code, r.period_id): r for r in T.centre_cost_trend(direct, overhead).collect()}
    assert len(got) == 14
    assert got["A", "2023-01"].total_cost == 0 and got["A", "2023-01"].months_covered == 2
    assert got["A", "2023-11"].total_12m == 7 and got["A", "2023-11"].months_covered == 12
    assert got["A", "2023-12"].direct_12m == 7 and got["A", "2023-12"].received_12m == 2
    assert got["B", "2023-01"].received_12m == 1


def test_streaks_cross_the_year_and_end_at_gaps(spark):
    rows = [("OCC", "A", "r", p, "WARNING", "act") for p in ("2022-12", "2023-01", "2023-03")]
    rows.append(("OCC", "B", "r", "2023-01", "WARNING", "act"))
    worklist = spark.createDataFrame(rows, "entity_type string, entity_code string, rule_name string, "
                                           "period_id string, severity string, recommended_action string")
    got = {(r.entity_code, r.first_period, r.last_period, r.months, r.is_current)
           for r in T.alert_streaks(worklist).collect()}
    assert got == {("A", "2022-12", "2023-01", 2, False), ("A", "2023-03", "2023-03", 1, True),
                   ("B", "2023-01", "2023-01", 1, False)}


def test_each_category_and_measure_has_its_own_top_members(spark):
    view = spark.createDataFrame(
        [(2023, "X", "a", D(5), D(1)), (2024, "X", "a", D(5), D(1)), (2024, "X", "b", D(3), D(9)),
         (2024, "Y", "b", D(1), D(1)), (2025, "Y", "c", D(1), D(1))],
        "year int, service_category string, service_name string, service_net_position decimal(28,4), "
        "total_attributed_cost decimal(28,4)")
    got = {(r.measure, r.service_category, r.reporting_year, r.member, r.is_other, int(r.value))
           for r in T.trend_drilldown(view, n=1).collect()}
    assert got == {("net_result", "X", 2023, "a", False, 5), ("net_result", "X", 2024, "a", False, 5),
                   ("net_result", "X", 2024, "Others", True, 3), ("net_result", "Y", 2024, "b", False, 1),
                   ("charges", "X", 2023, "Others", True, 1), ("charges", "X", 2024, "Others", True, 1),
                   ("charges", "X", 2024, "b", False, 9), ("charges", "Y", 2024, "b", False, 1)}


def test_rate_gaps_and_the_lines_in_them(spark):
    day = dt.date
    rates = spark.createDataFrame([("EUR", "GBP", day(2017, 12, 31)), ("EUR", "GBP", day(2019, 2, 10)),
                                   ("USD", "EUR", day(2018, 1, 1))],
                                  "from_currency string, to_currency string, rate_date date")
    staged = spark.createDataFrame([("EUR", day(2019, 2, 5)), ("EUR", day(2019, 2, 4)), ("GBP", day(2019, 2, 5))],
                                   "source_currency string, transaction_date date")
    budgets = spark.createDataFrame([(" xof",), (None,)], "source_currency string")
    got = {tuple(r) for r in T.fx_rate_history_gaps(staged, budgets, rates, last_day="2019-12-31").collect()}
    assert got == {("EUR", day(2019, 2, 5), day(2019, 2, 9), 5, day(2017, 12, 31), 1),
                   ("XOF", day(2018, 1, 1), day(2019, 12, 31), 730, None, 0)}


def test_trend_grid_takes_any_label(spark):
    trend = spark.createDataFrame(
        [(2020, "Serv. portuaires", D(1)), (2021, "Terminaux", D(2)), (2021, "TERMINAUX", D(-3))],
        "reporting_year int, member string, value decimal(28,4)")
    got = {(r.reporting_year, r.member): (int(r.value), int(r.year_total)) for r in R.trend_pivot(trend).collect()}
    assert len(got) == 6
    assert got[2021, "TERMINAUX"] == (-3, -1) and got[2020, "Terminaux"] == (0, 1)
