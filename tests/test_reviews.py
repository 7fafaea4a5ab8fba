"""Reviews of posted lines: values worked out by hand, and month closes against posting anew."""

import datetime as dt
from decimal import Decimal as Dec

from pyspark.sql import functions as F

from builders import FX_SCHEMA, GL_SCHEMA, gl_row, quotes, rules
from costline.plans import allocation as A
from costline.plans import ledger as L
from costline.plans import reviews as R
from costline.plans import runs
from costline.plans.fx import fx_rate_load
from costline.plans.mapping import mapping_rule_load
from costline.sources.published import current_table
from costline.sources.tables import Tables


def _posting(spark, rows):
    gl = spark.createDataFrame(rows, GL_SCHEMA)
    return L.posting_detail(gl, mapping_rule_load(rules(spark)), fx_rate_load(quotes(spark)))


def test_gaps_and_reversals(spark):
    posting = _posting(spark, [
        gl_row(1, "200", "611000", 120100, "100.00"), gl_row(2, "200", "611000", 120100, "-40.00"),
        gl_row(3, "300", "701000", 120100, "-50.00"), gl_row(4, "300", "701000", 120100, "7.00"),
        gl_row(5, "200", "999999", 118100, "-10.00", "EUR"), gl_row(6, "300", "999999", 120110, "5.00", "XOF"),
        gl_row(7, "999", "611000", 120100, "30.00"), gl_row(8, "400", "701000", 120100, "-8.00")])
    gaps = [(r.issue_type, r.business_unit, r.object_account, r.subsidiary, r.lines, r.held_amount, r.lines_without_rate)
            for r in R.mapping_gap_worklist(posting).orderBy("priority").collect()]
    assert gaps == [("UNMAPPED_COST_CENTRE", "999", "*", "*", 1, Dec(30), 0),
                    ("UNMAPPED_ACCOUNT", "*", "999999", "", 2, Dec(8), 1),
                    ("UNMAPPED_SERVICE", "400", "701000", "", 1, Dec(8), 0)]
    got = {r.target_code: (r.posted_amount, r.reversal_lines, r.reversed_amount, r.net_amount)
           for r in R.reversal_effect(posting).collect()}
    assert got == {"OCC-X": (140, 1, 40, 60), "PSL-1": (57, 1, 7, 43)}


def test_currency_effect_needs_both_averages(spark):
    day = lambda year: dt.date(year, 6, 30)
    stamp = dt.datetime(2024, 1, 1)
    rates = fx_rate_load(spark.createDataFrame(
        [(day(2020), "EUR", "GBP", Dec("0.8"), "D", "0", stamp), (day(2021), "EUR", "GBP", Dec("0.9"), "D", "0", stamp),
         (day(2021), "USD", "GBP", Dec("0.7"), "D", "0", stamp)], FX_SCHEMA))
    costs = spark.createDataFrame(
        [("X", 2020, "EUR", Dec(100), Dec(80)), ("X", 2021, "EUR", Dec(200), Dec(181)), ("X", 2021, "GBP", Dec(5), Dec(5)),
         ("Y", 2020, "GBP", Dec(1), Dec(1)), ("Y", 2021, "USD", Dec(10), Dec(7)),
         ("Z", 2019, "GBP", Dec(1), Dec(1)), ("Z", 2021, "GBP", Dec(1), Dec(1))],
        "centre_code string, year int, source_currency string, amount_source decimal(28,4), amount_base decimal(28,4)")
    got = {tuple(r) for r in R.cost_currency_effect(costs, rates).collect()}
    assert got == {("X", 2021, Dec(186), Dec(80), Dec(20), Dec(86)), ("Y", 2021, Dec(7), Dec(1), None, None)}


def test_month_close_equals_posting_what_had_arrived(spark, sf_small, tmp_path):
    tables, root = Tables(spark, sf_small), str(tmp_path)
    mapping, rates = mapping_rule_load(tables.mapping_rules), fx_rate_load(tables.fx_quotes)
    changes = runs.close_periods(spark, tables, root).cache()
    total = L.ledger_posting(tables.gl_lines, mapping, rates).where(R.POSTED).agg(F.sum("amount_base")).first()[0]
    assert changes.agg(F.sum("current_amount")).first()[0] == total
    frozen = current_table(spark, "period_close", "frozen_facts", root)
    for month, closing_code in (("2019-12", 120010), ("2023-06", 123191)):
        then = L.ledger_posting(tables.gl_lines.where(F.col("glupmj") <= closing_code), mapping, rates)
        want = then.where(R.POSTED).where(F.col("period_id") == month).select("source_row_id", "outcome", "amount_base")
        found = frozen.where(F.col("period_id") == month).select("source_row_id", "outcome", "amount_base")
        assert sorted(found.collect()) == sorted(want.collect()) != []
    # Later corrections leave frozen facts as they are and show up as late lines.
    doubled = tables.replace(gl_lines=tables.gl_lines.withColumn("glaa", (F.col("glaa") * 2).cast("decimal(15,2)")))
    again = runs.close_periods(spark, doubled, root)
    assert again.agg(F.sum("frozen_amount")).first() == changes.agg(F.sum("frozen_amount")).first()
    assert again.agg(F.sum("current_amount")).first()[0] > total
    assert current_table(spark, "period_close", "frozen_facts", root).isEmpty()


def test_feeds_replace_their_own_rates_only(spark, sf_small, tmp_path):
    tables, root = Tables(spark, sf_small), str(tmp_path)
    key = ["rate_date", "from_currency", "to_currency", "provider"]
    merged = runs.fx_rate_refresh(spark, tables, root)
    manual = fx_rate_load(tables.fx_quotes)
    assert merged.select(key).distinct().count() == merged.count() > manual.count()
    others = F.col("provider") != "ECB"
    assert merged.where(others).exceptAll(manual.where(others)).isEmpty()
    assert sorted(runs.fx_rate_refresh(spark, tables, root).collect()) == sorted(merged.collect())
    assert current_table(spark, "fx_rates", "feed_dates_without_base", root).count() > 0


def test_cost_origins_add_up_to_service_costs(spark):
    p1 = spark.createDataFrame([("S", "A", "2020-01", Dec(100))],
                               "source_ssc string, destination_occ string, period_id string, allocated_indirect_cost decimal(28,4)")
    p2 = spark.createDataFrame(
        [("A", "P", "2020-01", Dec(25), Dec(50)), ("A", "Q", "2020-01", Dec(75), Dec(0))],
        "source_occ string, destination_psl string, period_id string, allocation_pct decimal(7,4), direct_allocated_cost decimal(28,4)")
    costs = spark.createDataFrame([("P", "2020-01", Dec(75)), ("Q", "2020-01", Dec(0))],
                                  "service_code string, period_id string, total_attributed_cost decimal(28,4)")
    got = {(r.origin_centre, r.via_centre, r.service_code, r.amount, r.service_share_pct)
           for r in A.service_cost_origins(p1, p2, costs).collect()}
    assert got == {("A", "A", "P", Dec(50), 50 / 75 * 100), ("S", "A", "P", Dec(25), 25 / 75 * 100),
                   ("S", "A", "Q", Dec(75), None)}
