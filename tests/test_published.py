"""Readers see the tables of the latest complete run, never those of a failed one."""

import pytest

from costline.plans import runs
from costline.plans.ledger import ledger_ingestion
from costline.plans.model import LedgerModel
from costline.plans.quality import integrity_check
from costline.sources.published import current_table, publishing, run_log
from costline.sources.tables import Tables


def test_a_failed_run_leaves_the_earlier_tables_current(spark, tmp_path):
    root = str(tmp_path)
    assert run_log(spark, root).count() == 0
    with pytest.raises(LookupError):
        current_table(spark, "load", "facts", root)
    for n in (3, 4):
        with publishing(spark, "load", root) as folder:
            spark.range(n).write.parquet(f"{folder}/facts")
    with pytest.raises(ValueError), publishing(spark, "load", root) as folder:
        spark.range(5).write.parquet(f"{folder}/facts")
        raise ValueError("stopped half-way")
    assert current_table(spark, "load", "facts", root).count() == 4
    assert sorted(r.status for r in run_log(spark, root).collect()) == ["FAILED", "SUCCESS", "SUCCESS"]


def test_refresh_publishes_what_it_counts(spark, sf_small, tmp_path):
    root = str(tmp_path)
    totals = {r.output_name: r for r in runs.full_refresh(spark, Tables(spark, sf_small), root).collect()}
    assert len(totals) == 11
    for name in ("cost_facts", "centre_indicators", "quality_issues"):
        assert current_table(spark, "full_refresh", name, root).count() == totals[name].rows > 0
    outcomes = sum(totals[n].rows for n in ("cost_facts", "revenue_facts", "cost_budgets", "service_budgets",
                                            "activity_volumes", "quality_issues"))
    tables = Tables(spark, sf_small)
    assert outcomes <= tables.gl_lines.count() + tables.budget_lines.count() + tables.activity_lines.count()


def test_refresh_needs_complete_allocation_rules(spark, sf_small, tmp_path):
    tables = Tables(spark, sf_small)
    short = tables.replace(allocation_rules=tables.allocation_rules.limit(1))
    assert runs.full_refresh(spark, short, str(tmp_path)).count() == 0
    assert run_log(spark, str(tmp_path)).count() == 0


def test_strict_ledger_load_stops_at_invalid_lines(spark, sf_small, tmp_path):
    root, tables = str(tmp_path), Tables(spark, sf_small)
    batch, _ = runs.ledger_ingestion_run(spark, tables, out_root=root)
    with pytest.raises(ValueError):
        runs.ledger_ingestion_run(spark, tables, out_root=root, strict=True)
    facts = current_table(spark, "ledger", "actual_transactions", root).count()
    facts += current_table(spark, "ledger", "revenue_transactions", root).count()
    assert facts == batch.first().rows_loaded > 0
    assert sorted(r.status for r in run_log(spark, root).collect()) == ["FAILED", "SUCCESS"]


def test_a_table_that_cannot_be_read_fails_only_its_own_checks(spark, sf_small):
    tables = Tables(spark, sf_small).replace(budget_lines=spark.range(1), alert_rules=spark.range(1))
    got = {r.check_name: r for r in integrity_check(LedgerModel(tables)).collect()}
    assert len(got) == 10
    assert not got["budget_missing_id"].passes and got["budget_missing_id"].violations is None
    assert got["gl_duplicate_ids"].violations > 0 and got["fx_rate_not_positive"].passes


def test_a_broken_file_fails_only_its_own_checks(spark, sf_small, tmp_path):
    # A file that is no Parquet file, made up for the test, beside a good one.
    folder = tmp_path / "budget_lines.parquet"
    Tables(spark, sf_small).budget_lines.write.parquet(str(folder))
    (folder / "part-99999.parquet").write_bytes(b"PAR1 garbage PAR1" * 10)
    broken = spark.read.schema(Tables(spark, sf_small).budget_lines.schema).parquet(str(folder))
    got = {r.check_name: r for r in integrity_check(LedgerModel(Tables(spark, sf_small).replace(budget_lines=broken))).collect()}
    assert len(got) == 10 and got["budget_missing_id"].violations is None
    assert [name for name, r in got.items() if r.violations is None] == ["budget_missing_id"]


def test_a_ledger_load_can_be_read_back(spark, sf_small, tmp_path):
    tables = Tables(spark, sf_small)
    batch, folder = runs.ledger_ingestion_run(spark, tables, out_root=str(tmp_path))
    m = LedgerModel(tables)
    stored, expected = runs.loaded_lines(spark, folder), ledger_ingestion(tables.gl_lines, m.rules, m.rates)
    assert stored.count() == expected.count() == batch.first().rows_extracted
    assert stored.exceptAll(expected).isEmpty()


def test_an_extract_load_without_rates_leaves_a_failed_audit(spark, sf_small, tmp_path):
    root, tables = str(tmp_path), Tables(spark, sf_small)
    runs.view_ingestion_run(spark, tables, out_root=root)
    facts = current_table(spark, "extract", "view_facts", root).count()
    audit, folder = runs.view_ingestion_run(spark, tables.replace(fx_quotes=tables.fx_quotes.limit(0)), out_root=root)
    assert {r.status for r in audit.collect()} == {"FAILED"} and audit.count() == 4
    assert spark.read.parquet(f"{folder}/load_audit").count() == 4
    assert current_table(spark, "extract", "view_facts", root).count() == facts > 0
    assert sorted(r.status for r in run_log(spark, root).collect()) == ["FAILED", "SUCCESS"]
