"""Reviews of the loaded ledger against plain searches over the same rows."""

import datetime as dt
from decimal import Decimal

import numpy as np

from builders import GL_SCHEMA, RULE_SCHEMA, D, gl_row
from costline.plans.ledger import staged_ledger
from costline.plans.ledger_checks import double_postings, ledger_source_diff
from costline.plans.profiles import load_profile, store_summaries
from costline.plans.rule_usage import mapping_rule_usage


def test_double_postings(spark):
    rng = np.random.default_rng(5)
    rows = [gl_row(i, str(rng.integers(1, 3)), "611000", 118001 + int(rng.integers(0, 360)), str(rng.integers(-1, 2)), upmt=i)
            for i in range(8, 120)]
    rows += [rows[0], gl_row(500, "1", "611000", 0, "1")]
    staged = staged_ledger(spark.createDataFrame(rows, GL_SCHEMA))
    lines = sorted((r.transaction_date, int(r.source_row_id), r.business_unit, r.amount_source) for r in staged.collect()
                   if r.transaction_date and r.amount_source)
    want = {}
    for k, (day, i, *key) in enumerate(lines):
        same = [(d, j) for d, j, *other in lines[:k] if other == key]
        if same and (day - same[-1][0]).days <= 30:
            want[str(i)] = (str(same[-1][1]), (day - same[-1][0]).days)
    got = {r.source_row_id: (r.earlier_row_id, r.days_apart) for r in double_postings(staged).collect()}
    assert got == want and 20 < len(want) < 112


def test_source_diff(spark):
    loaded = [gl_row(1, "1", "6", 118001, "5.00", upmj=120001, upmt=1), gl_row(1, "1", "6", 118001, "6.00", upmj=120001, upmt=2),
              gl_row(2, "1", "6", 118001, "5.00"), gl_row(3, "1", "6", 118001, None), gl_row(4, "1", "6", 118001, "4.00"),
              gl_row(5, "1", "6", 118001, "4.00"), gl_row(6, "1", "6", 118001, None), gl_row(6, "1", "6", 118001, None)]
    at = (125001, 100000)
    source = [(1, Decimal("6.00"), 120001, 2), (2, Decimal("5.00"), 125001, 100001), (3, Decimal("0.00"), *at),
              (5, Decimal("4.00"), 125001, 99999), (6, None, *at), (7, Decimal("7.00"), *at)]
    diff = ledger_source_diff(spark.createDataFrame(loaded, GL_SCHEMA),
                              spark.createDataFrame(source, "glukid bigint, glaa decimal(15,2), glupmj int, glupmt int"))
    assert {r.glukid: (r.status, r.difference) for r in diff.collect()} == {
        2: ("OUTDATED", 0), 3: ("CHANGED", 0), 4: ("DELETED", -4), 5: ("AHEAD", 0), 7: ("MISSING", 7)}


def test_rule_usage(spark):
    rule = lambda kind, line, unit=None, account=None, nature=None, company="*", since=D(2018, 1, 1), until=None: (
        kind, line, "ERP_GL", company, unit, account, None, f"T{line}", nature, None, since, until)
    table = spark.createDataFrame([
        rule("ACCOUNT", 1, account="611000", nature="COST"), rule("ACCOUNT", 2, account="611000", nature="cost"),
        rule("ACCOUNT", 3, account="701000", nature="REVENUE"), rule("CENTRE", 4, unit="200"),
        rule("CENTRE", 5, unit="200", company="00001"), rule("CENTRE", 6, unit="200", since=D(2018, 1, 2), until=D(2018, 1, 3)),
        rule("SERVICE", 7, account="701000"), rule("SERVICE", 8, account="611000")], RULE_SCHEMA)
    lines = [gl_row(1, "200", "611000", 118002, "1"), gl_row(2, "200", "611000", 118003, None), gl_row(3, "200", "611000", 118003, "1"),
             gl_row(4, "200", "701000", 118009, "1"), gl_row(5, "200", "999999", 118009, "1")]
    got = mapping_rule_usage(staged_ledger(spark.createDataFrame(lines, GL_SCHEMA)), table)
    assert {r.line_no: tuple(r)[2:] for r in got.collect()} == {
        1: ("REPLACED", 0, 0, None, [2]), 2: ("USED", 3, 3, D(2018, 1, 3), []), 3: ("USED", 1, 1, D(2018, 1, 9), []),
        4: ("OUTRANKED", 3, 0, None, [5]), 5: ("USED", 3, 3, D(2018, 1, 3), []), 6: ("OUTRANKED", 3, 0, None, [5]),
        7: ("USED", 1, 1, D(2018, 1, 9), []), 8: ("UNUSED", 0, 0, None, [])}


def test_load_profiles(spark, tmp_path):
    rng = np.random.default_rng(6)
    loads = {"2018-01": (118010, 1000, 1.0), "2018-02": (118040, 3000, 1.0), "2018-03": (118070, 2000, 3.0)}
    rows, seen, want = [], [], {}
    for month, (stamp, n, scale) in loads.items():
        amounts = np.round(rng.exponential(100, n) * scale, 2)
        ids = rng.integers(0, 4000, n)
        rows += [gl_row(int(i), "1", "6", 118001, str(a), upmj=stamp) for i, a in zip(ids, amounts)]
        before = np.sort(np.concatenate([a for a, _ in seen])) if seen else None
        points = np.concatenate([amounts, before]) if seen else amounts
        share = lambda values: np.searchsorted(np.sort(values), points, side="right") / len(values)
        seen.append((amounts, ids))
        want[month] = (n, len(set(ids)), len(set(np.concatenate([i for _, i in seen]))), np.median(amounts),
                       np.abs(share(amounts) - share(before)).max() if before is not None else None)
    rows += [gl_row(1, "1", "6", 118001, None, upmj=118099), gl_row(1, "1", "6", 118001, "1", upmj=118366)]
    gl = spark.createDataFrame(rows, GL_SCHEMA)
    folder = f"{tmp_path}/summaries"
    store_summaries(spark, gl.where("glupmj < 118060"), folder)
    summaries = store_summaries(spark, gl, folder)  # adds the later months only
    assert summaries.count() == 4
    got = {r.load_month: r for r in load_profile(summaries).collect()}
    assert tuple(got.pop("2018-04"))[1:4] == (1, 1, 1)
    for month, (n, distinct, so_far, median, drift) in want.items():
        r = got[month]
        assert r.row_count == n and abs(r.distinct_lines / distinct - 1) < 0.05 and abs(r.lines_so_far / so_far - 1) < 0.05
        assert abs(r.median_amount / median - 1) < 0.05
        assert r.drift is None if drift is None else abs(r.drift - drift) < 0.02
    assert want["2018-03"][4] > 0.3
