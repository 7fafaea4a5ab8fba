"""Ledger posting on hand-made lines: reasons in order, versions, signs and laws."""

from decimal import Decimal

from pyspark.sql import functions as F

from builders import GL_SCHEMA, gl_row, quotes, rules
from costline.plans import ledger as L
from costline.plans.fx import fx_rate_load
from costline.plans.mapping import mapping_rule_load


def _post(spark, rows):
    gl = spark.createDataFrame(rows, GL_SCHEMA)
    return gl, {r.source_row_id: r for r in L.ledger_posting(gl, mapping_rule_load(rules(spark)),
                                                              fx_rate_load(quotes(spark))).collect()}


def test_reasons_and_routing(spark):
    rows = [
        gl_row(1, "200", "611000", 120100, "100.00"),              # cost, GBP
        gl_row(2, "200", "611000", 120100, "-40.00"),              # reversal: made positive
        gl_row(3, "300", "701000", 118100, "-250.00", "usd"),       # revenue in USD, latest load rate 0.6
        gl_row(4, "999", "611000", 120100, "10.00"),               # no centre rule
        gl_row(5, "200", "999999", 120100, "10.00"),               # no account rule
        gl_row(6, "200", "611000", 120100, "10.00", "XOF"),        # no rate
        gl_row(7, "500", "612000", 117100, "10.00"),               # 2017: outside the configured months
        gl_row(8, "400", "701000", 120100, "-5.00"),               # revenue without a service rule
        gl_row(9, "200", "611000", 0, "10.00"),                    # undated: not posted
        gl_row(10, "200", "611000", 120100, None),                 # no amount: not posted
        gl_row(11, "200", "611000", 120100, "10.00", lt="BA"),     # other ledger type
    ]
    _, got = _post(spark, rows)
    assert set(got) == {str(i) for i in range(1, 9)}
    assert (got["1"].outcome, got["1"].centre_code, got["1"].amount_base) == ("ACTUAL", "OCC-X", Decimal("100.0000"))
    assert got["2"].amount_base == Decimal("40.0000")
    assert (got["3"].outcome, got["3"].service_code, got["3"].fx_rate, got["3"].amount_base) == (
        "REVENUE", "PSL-1", Decimal("0.6000000000"), Decimal("150.0000"))
    assert got["4"].reason == "UNMAPPED_COST_CENTRE"
    assert got["5"].reason == "UNMAPPED_ACCOUNT" and got["5"].category_code is None
    assert got["6"].reason == "FX_RATE_MISSING"
    assert got["7"].reason == "PERIOD_NOT_CONFIGURED"
    assert got["8"].reason == "UNMAPPED_SERVICE"


def test_latest_version_wins(spark):
    rows = [
        gl_row(1, "200", "611000", 120100, "100.00", upmj=120101),
        gl_row(1, "300", "701000", 120100, "-70.00", upmj=120200),
        gl_row(1, "300", "701000", 120100, "-70.00", upmj=120200),
    ]
    _, got = _post(spark, rows)
    assert (got["1"].outcome, got["1"].amount_base) == ("REVENUE", Decimal("70.0000"))


def test_ingestion_law_and_invalid_lines(spark):
    rows = [gl_row(1, "200", "611000", 120100, "1.00"), gl_row(2, "200", "611000", 0, "1.00"),
            gl_row(3, "200", "611000", 120100, None), gl_row(4, "999", "611000", 120100, "1.00")]
    gl = spark.createDataFrame(rows, GL_SCHEMA)
    out = {r.source_row_id: r for r in L.ledger_ingestion(gl, mapping_rule_load(rules(spark)),
                                                          fx_rate_load(quotes(spark))).collect()}
    assert out["2"].reason == "INVALID_DATE" and out["3"].reason == "INVALID_AMOUNT"
    staged = L.posting_input(gl).count()
    assert len(out) == staged


def test_validation_counts(spark):
    rows = [gl_row(1, "200", "611000", 0, None), gl_row(2, "200", "611000", 120100, "1.00")]
    gl = spark.createDataFrame(rows, GL_SCHEMA)
    got = {r.rule: (r.violations, r.passes, r.batch_passes) for r in L.ledger_validation(gl).collect()}
    assert got["INVALID_DATE"] == (1, False, False)
    assert got["NON_NUMERIC_AMOUNT"] == (1, False, False)
    assert got["MISSING_COLUMNS"] == (0, True, False)
    empty = {r.rule: r.batch_passes for r in L.ledger_validation(gl.where(F.lit(False))).collect()}
    assert all(empty.values())


def test_fact_upsert_is_idempotent(spark):
    rows = [gl_row(1, "200", "611000", 120100, "1.00"), gl_row(2, "300", "701000", 120100, "-2.00")]
    gl = spark.createDataFrame(rows, GL_SCHEMA)
    facts = L.posted_facts(L.posting_detail(gl, mapping_rule_load(rules(spark)), fx_rate_load(quotes(spark))))
    once = L.ledger_fact_upsert(facts.where(F.col("source_row_id") == "1"), facts)
    twice = L.ledger_fact_upsert(once, facts)
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(facts.collect())
