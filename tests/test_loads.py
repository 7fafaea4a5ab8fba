"""Loads applied one after another give the facts and changes of posting everything anew each time."""

import tempfile
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from builders import GL_SCHEMA, gl_row, quotes, rules
from costline.plans import loads
from costline.plans.fx import fx_rate_load
from costline.plans.ledger import ledger_posting
from costline.plans.mapping import mapping_rule_load
from costline.sources.bucket_store import BucketStore


def facts_of(gl, rules_df, rates):
    rows = ledger_posting(gl, rules_df, rates).where("reason is null").collect()
    return {int(r.source_row_id): (r.outcome, r.period_id, r.category_code, r.centre_code if r.outcome == "ACTUAL" else r.service_code,
                                   r.amount_base) for r in rows}


def test_history_matches_posting_anew(spark):
    rng = np.random.default_rng(3)
    pick = lambda *options: options[rng.integers(len(options))]
    rows = [gl_row(int(rng.integers(1, 9)), pick("200", "300", "900"), pick("611000", "701000"), pick(118100, 118200, 0),
                   pick("10.00", "-5.00", None), pick("GBP", "GBP", "EUR"), lt=pick("AA", "AA", "AA", "BA"),
                   upmj=125000 + int(rng.integers(1, 6)), upmt=i) for i in range(40)]
    gl = spark.createDataFrame(rows + rows[:5], GL_SCHEMA)
    rules_df, rates = mapping_rule_load(rules(spark)), fx_rate_load(quotes(spark))

    before, want = {}, []
    for stamp in sorted({r[12] for r in rows if r[10] == "AA"}):
        now = facts_of(gl.where(F.col("glupmj") <= stamp), rules_df, rates)
        total = sum((f[4] for f in now.values()), Decimal(0))
        want.append((stamp, len(now.keys() - before.keys()), sum(before[k] != now[k] for k in before.keys() & now.keys()),
                     len(before.keys() - now.keys()), total - sum((f[4] for f in before.values()), Decimal(0)), total))
        before = now

    store = loads.fact_store(spark, tempfile.mkdtemp(prefix="costline-loads-test-"), buckets=3)
    got = loads.load_history(store, gl, rules_df, rates, loads_per_merge=2)
    assert [tuple(r) for r in got.orderBy("load_stamp").collect()] == want
    assert {r.glukid: tuple(r)[1:] for r in store.read().collect()} == before
    assert loads.load_history(store, gl, rules_df, rates).isEmpty()  # repeated loads change nothing
    assert store.read().count() == len(before)


def test_interrupted_merge_keeps_earlier_rows(spark, monkeypatch):
    store = BucketStore(spark, tempfile.mkdtemp(prefix="costline-store-test-"), "k int, v string", "k", buckets=4)
    assert store.read().isEmpty() and store.mark() is None
    rows = store.with_bucket(spark.createDataFrame([(i, "a") for i in range(20)], store.schema)).collect()
    store.replace(spark.createDataFrame([r[:2] for r in rows], store.schema), set(range(4)), 1)
    bucket = rows[0].bucket
    newer = spark.createDataFrame([(rows[0].k, "b")], store.schema)

    def fail(*args):
        raise OSError("made up for the test: the machine is lost before the commit record")

    with monkeypatch.context() as lost:
        lost.setattr(store, "_commits", fail)
        try:
            store.replace(newer, {bucket}, 2)
        except OSError:
            pass
    assert store.mark() == 1 and sorted(store.read().collect()) == sorted(r[:2] for r in rows)
    store.replace(newer, {bucket}, 2)
    left = [(r.k, "a") for r in rows if r.bucket != bucket] + [(rows[0].k, "b")]
    assert store.mark() == 2 and sorted(tuple(r) for r in store.read().collect()) == sorted(left)
    store.replace(newer.limit(0), {bucket}, 3)
    assert store.read({bucket}).isEmpty() and store.read().count() == len(left) - 1
