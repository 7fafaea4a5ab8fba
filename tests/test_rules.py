"""Dated wildcard rule resolution against a brute-force Python resolver."""

import datetime as dt
import random

from costline.operators import rules as R


def brute_centre(probe, rules):
    company, bu, day = probe
    live = [r for r in rules
            if r["business_unit"] == bu and r["company_code"] in (company, "*")
            and (r["valid_from"] is None or r["valid_from"] <= day) and (r["valid_to"] is None or r["valid_to"] >= day)]
    if not live:
        return None
    key = lambda r: (r["company_code"] != "*", r["valid_from"] or dt.date.min, r["line_no"])
    return max(live, key=key)["line_no"]


def test_centre_resolution_matches_brute_force(spark):
    rnd = random.Random(3)
    days = [dt.date(2018, 1, 1) + dt.timedelta(days=rnd.randrange(0, 2500)) for _ in range(6)]
    rules = []
    for line in range(1, 41):
        vf = rnd.choice([None] + days)
        vt = rnd.choice([None, None] + days)
        rules.append(dict(rule_kind="CENTRE", source_system="ERP_GL", company_code=rnd.choice(["*", "00001", "00002"]),
                          business_unit=rnd.choice(["A", "B", "C"]), object_account=None, subsidiary="*",
                          valid_from=vf, valid_to=vt, target_code=f"T{line}", target_nature=None,
                          sign_multiplier=None, line_no=line))
    schema = ("rule_kind string, source_system string, company_code string, business_unit string, "
              "object_account string, subsidiary string, valid_from date, valid_to date, target_code string, "
              "target_nature string, sign_multiplier decimal(9,4), line_no int")
    rdf = spark.createDataFrame([tuple(r.values()) for r in rules], schema)
    probes = [(c, b, d) for c in ("00001", "00002", "00003") for b in ("A", "B", "C", "Z")
              for d in days + [dt.date(2017, 5, 5)]]
    pdf = spark.createDataFrame(probes, "company_code string, business_unit string, transaction_date date")
    out = R.resolve(pdf, rdf, R.CENTRE, "transaction_date", "centre", {"target_code": "centre_code"}, "ERP_GL")
    got = {(r.company_code, r.business_unit, r.transaction_date): r.centre_line_no for r in out.collect()}
    assert len(got) == len(probes)
    for p in probes:
        assert got[p] == brute_centre(p, rules), p


def test_expired_exact_rule_yields_to_live_wildcard(spark):
    schema = ("rule_kind string, source_system string, company_code string, business_unit string, "
              "object_account string, subsidiary string, valid_from date, valid_to date, target_code string, "
              "target_nature string, sign_multiplier decimal(9,4), line_no int")
    rdf = spark.createDataFrame([
        ("CENTRE", "ERP_GL", "00002", "B1", None, "*", dt.date(2018, 1, 1), dt.date(2021, 6, 30), "EXACT", None, None, 1),
        ("CENTRE", "ERP_GL", "*", "B1", None, "*", dt.date(2018, 1, 1), None, "WILD", None, None, 2),
    ], schema)
    pdf = spark.createDataFrame([("00002", "B1", dt.date(2021, 6, 30)), ("00002", "B1", dt.date(2021, 7, 1))],
                                "company_code string, business_unit string, transaction_date date")
    out = R.resolve(pdf, rdf, R.CENTRE, "transaction_date", "c", {"target_code": "centre"}, "ERP_GL")
    got = {r.transaction_date: r.centre for r in out.collect()}
    assert got == {dt.date(2021, 6, 30): "EXACT", dt.date(2021, 7, 1): "WILD"}


def test_extreme_dates_and_line_numbers_keep_their_rules(spark):
    """Rules "since always" and "for ever" and from very long files still win where they should."""
    schema = ("rule_kind string, source_system string, company_code string, business_unit string, "
              "object_account string, subsidiary string, valid_from date, valid_to date, target_code string, line_no int")
    always, ever = dt.date(1, 1, 1), dt.date(9999, 12, 31)
    probe = spark.createDataFrame([("1", "U", "A", "S", dt.date(2024, 5, 1))],
                                  "company_code string, business_unit string, object_account string, subsidiary string, day date")
    for spec in (R.CENTRE, R.ACCOUNT, R.SERVICE):
        rules = [(spec.kind, "ERP_GL", "*", "U", "A", "*", None, None, "T1", 2_000_000_000),
                 (spec.kind, "ERP_GL", "*", "U", "A", "*", always, ever, "T2", 40_000_000),
                 (spec.kind, "ERP_GL", "*", "U", "A", "*", always, ever, "T3", 3)]
        for n, want in ((1, 2_000_000_000), (3, 40_000_000)):
            out = R.resolve(probe, spark.createDataFrame(rules[:n], schema), spec, "day", "x", {"target_code": "found"}, "ERP_GL")
            assert out.first().x_line_no == want
