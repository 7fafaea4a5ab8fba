"""As-of lookups against brute force."""

import datetime as dt
import random

from costline.operators.asof import asof_latest, daily_validity


def _obs(spark, rnd):
    rows = []
    for cur in ("EUR", "USD"):
        for d in sorted(rnd.sample(range(0, 900), 12)):
            rows.append((cur, dt.date(2020, 1, 1) + dt.timedelta(days=d), rnd.random()))
    return rows, spark.createDataFrame(rows, "currency string, rate_date date, rate double")


def test_asof_latest_matches_brute_force(spark):
    rnd = random.Random(11)
    rows, obs = _obs(spark, rnd)
    probes = [(c, dt.date(2019, 12, 1) + dt.timedelta(days=rnd.randrange(0, 1000))) for c in ("EUR", "USD", "XOF")
              for _ in range(30)]
    probes = sorted(set(probes))
    pdf = spark.createDataFrame(probes, "currency string, probe_date date")
    got = {(r.currency, r.probe_date): (r.rate_date, r.rate)
           for r in asof_latest(pdf, obs, ["currency"], "probe_date", "rate_date", ["rate"]).collect()}
    for c, d in probes:
        cands = [(rd, rate) for cc, rd, rate in rows if cc == c and rd <= d]
        want = max(cands) if cands else (None, None)
        assert got[(c, d)] == want


def test_daily_validity_caps_age(spark):
    rnd = random.Random(5)
    rows, obs = _obs(spark, rnd)
    daily = {(r.currency, r.day): r.rate_date for r in daily_validity(obs, ["currency"], "rate_date", 30).collect()}
    for c in ("EUR", "USD"):
        for k in range(0, 1000):
            d = dt.date(2020, 1, 1) + dt.timedelta(days=k)
            cands = [rd for cc, rd, _ in rows if cc == c and rd <= d]
            want = max(cands) if cands and (d - max(cands)).days <= 30 else None
            assert daily.get((c, d)) == want
