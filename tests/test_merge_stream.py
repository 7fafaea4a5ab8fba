"""Upserts and continuous posting."""

import os
import tempfile

from builders import GL_SCHEMA, gl_row, quotes, rules
from costline.operators.merge import replace_partitions, upsert
from costline.plans.fx import fx_rate_load
from costline.plans.ledger import ledger_ingestion
from costline.plans.mapping import mapping_rule_load
from costline.streaming.ledger_stream import read_current_facts, start_ledger_stream


def test_upsert_null_safe_and_idempotent(spark):
    old = spark.createDataFrame([(None, 1, "a"), ("k", 2, "b")], "k string, v int, w string")
    new = spark.createDataFrame([(None, 9, "z"), ("n", 3, "c")], "k string, v int, w string")
    once = upsert(old, new, ["k"], ["v"])
    got = {r.k: (r.v, r.w) for r in once.collect()}
    assert got == {None: (9, "a"), "k": (2, "b"), "n": (3, "c")}
    assert sorted(upsert(once, new, ["k"], ["v"]).collect(), key=str) == sorted(once.collect(), key=str)


def test_replace_partitions(spark):
    old = spark.createDataFrame([("M", 2023, 1), ("M", 2024, 2), ("N", 2024, 3)], "m string, y int, v int")
    new = spark.createDataFrame([("M", 2024, 9)], "m string, y int, v int")
    assert sorted(replace_partitions(old, new, ["m", "y"]).collect()) == sorted(
        [("M", 2023, 1), ("M", 2024, 9), ("N", 2024, 3)])


def test_stream_matches_batch_with_late_old_versions(spark):
    rules_df = mapping_rule_load(rules(spark))
    rates = fx_rate_load(quotes(spark))
    newer = [gl_row(1, "200", "611000", 118100, "10.00", upmj=118200), gl_row(2, "300", "701000", 118100, "-5.00"),
             gl_row(3, "200", "611000", 0, "1.00")]
    older = [gl_row(1, "300", "701000", 118100, "-99.00", upmj=118150), gl_row(2, "300", "701000", 118100, "-5.00")]
    root = tempfile.mkdtemp(prefix="costline-stream-test-")
    landing, log, ckpt = (os.path.join(root, p) for p in ("landing", "log", "ckpt"))
    for i, batch in enumerate([newer, older]):
        spark.createDataFrame(batch, GL_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
        q = start_ledger_stream(spark, os.path.join(landing, "*", "*.parquet"), log, rules_df, rates,
                                spark.createDataFrame([], GL_SCHEMA).schema, ckpt, available_now=True)
        q.awaitTermination()
    streamed = sorted(read_current_facts(spark, log).collect())
    batch = ledger_ingestion(spark.createDataFrame(newer + older, GL_SCHEMA), rules_df, rates)
    assert streamed == sorted(batch.collect())
    assert {r.source_row_id: r.outcome for r in streamed}["1"] == "ACTUAL"
