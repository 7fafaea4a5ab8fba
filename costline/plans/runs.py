"""End-to-end runs that validate, write outputs and report counts.

Every run writes to a fresh folder (never over the inputs it reads), makes it
current when all its tables are complete, and returns a small DataFrame of row counts or audit rows.  Writes are Parquet;
facts are partitioned by period so later reads prune by year and month.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.functions.numbers import MONEY_SUM
from costline.plans import ledger as L
from costline.operators.merge import upsert
from costline.plans.alerts import ALERT_COLUMNS, centre_alerts, service_alerts
from costline.plans.allocation import validate_allocation_rules
from costline.plans.mapping import mapping_rule_load
from costline.plans.fx import RATE_COLUMNS, RATE_KEY, ecb_rate_load, ecb_rate_rows, ecb_rebase, fx_rate_load
from costline.plans.model import LedgerModel
from costline.plans.reviews import CLOSE_COLUMNS, changes_after_close, facts_at_close
from costline.plans.views import AUDIT_COLUMNS, FACT_COLUMNS, ViewModel, indicators_by_entity, load_audit
from costline.plans.views import preallocated_centre_indicators, preallocated_service_indicators
from costline.session import cut_lineage, new_run_dir
from costline.settings import DEFAULT, Settings
from costline.sources.published import publishing, record_run, run_log
from costline.sources.tables import Tables

TOTALS_SCHEMA = "output_name string, rows bigint, control_total decimal(28,4)"


def _write(df: DataFrame, folder: str, name: str, partition_by: list | None = None) -> str:
    path = os.path.join(folder, name)
    if partition_by:
        # The rows of a partition come together first, or every task would write a small file to each.
        df.hint("rebalance", *[F.col(c) for c in partition_by]).write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return path


def _counts(spark: SparkSession, folder: str, names: list) -> DataFrame:
    parts = [spark.read.parquet(os.path.join(folder, n)).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("output_name"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def allocation_run(spark: SparkSession, tables: Tables, out_root: str | None = None,
                   settings: Settings = DEFAULT) -> tuple[DataFrame, str | None]:
    """Check rules, allocate, write detail, indicators and alerts to a new run folder; return row counts.

    When any allocation source misses 100 percent, nothing is written and the result is empty.
    """
    if not _rules_allow(tables):
        return spark.createDataFrame([], "output_name string, rows bigint"), None
    m = LedgerModel(tables, settings)
    with publishing(spark, "allocation", out_root) as folder:
        _write(m.phase1, folder, "allocation_phase1", ["period_id"])
        _write(m.phase2, folder, "allocation_phase2", ["period_id"])
        _write(m.centre_indicators, folder, "centre_indicators")
        _write(m.service_indicators, folder, "service_indicators")
        _write(m.alerts.select(*ALERT_COLUMNS), folder, "alerts")
    names = ["allocation_phase1", "allocation_phase2", "centre_indicators", "service_indicators", "alerts"]
    return _counts(spark, folder, names), folder


def _rules_allow(tables: Tables) -> bool:
    """Whether every allocation source spreads 100 percent."""
    return validate_allocation_rules(tables.allocation_rules).where(~F.col("run_allowed")).isEmpty()


def full_refresh(spark: SparkSession, tables: Tables, out_root: str | None = None,
                 settings: Settings = DEFAULT) -> DataFrame:
    """Load ledger, budgets and activity, allocate, and publish all result tables together.

    Returns row count and control total of every published table; nothing when the allocation rules do
    not spread 100 percent.  Budget and activity files hold all loads so far; the latest load of each row
    id counts, so a rerun never doubles one.
    """
    if not _rules_allow(tables):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    rules, rates = mapping_rule_load(tables.mapping_rules), fx_rate_load(tables.fx_quotes, settings=settings)
    with publishing(spark, "full_refresh", out_root) as folder:
        ledger = cut_lineage(L.ledger_ingestion(tables.gl_lines, rules, rates, settings=settings))
        m = LedgerModel(tables, settings, posting=ledger)
        m.budgets, m.activity = cut_lineage(m.budgets), cut_lineage(m.activity)
        issues = [rows.where(F.col("outcome") == "REJECTED").select(
            F.lit(source).alias("source"), "source_row_id", F.col("reason").alias("issue_type"))
            for source, rows in (("ledger", ledger), ("budget", m.budgets), ("activity", m.activity))]
        outputs = [
            ("cost_facts", ledger.where(F.col("outcome") == "ACTUAL"), "amount_base"),
            ("revenue_facts", ledger.where(F.col("outcome") == "REVENUE"), "amount_base"),
            ("cost_budgets", m.budgets.where(F.col("outcome") == "COST_BUDGET"), "amount_base"),
            ("service_budgets", m.budgets.where(F.col("outcome") == "SERVICE_BUDGET"), "amount_base"),
            ("activity_volumes", m.activity.where(F.col("outcome") == "LOADED"), "volume_units"),
            ("allocation_phase1", m.phase1, "allocated_indirect_cost"),
            ("allocation_phase2", m.phase2, "total_allocated_cost"),
            ("centre_indicators", m.centre_indicators, "total_occ_cost"),
            ("service_indicators", m.service_indicators, "service_net_position"),
            ("alerts", m.alerts.select(*ALERT_COLUMNS), None),
            ("quality_issues", issues[0].union(issues[1]).union(issues[2]), None),
        ]
        for name, rows, _ in outputs:
            _write(rows, folder, name)
        totals = [spark.read.schema(rows.schema).parquet(os.path.join(folder, name)).agg(
            F.count("*").alias("rows"), F.coalesce(F.sum(amount) if amount else F.lit(None), F.lit(0))
            .cast(MONEY_SUM).alias("control_total")).select(F.lit(name).alias("output_name"), "rows", "control_total")
            for name, rows, amount in outputs]
        _write(reduce(DataFrame.union, totals).coalesce(1), folder, "run_totals")
    return spark.read.schema(TOTALS_SCHEMA).parquet(os.path.join(folder, "run_totals"))


def fx_rate_refresh(spark: SparkSession, tables: Tables, out_root: str | None = None,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Merge manual quotes and fetched reference rates, publish the rate table and return it.

    Feed dates without the base currency change no rate; they are published as ``feed_dates_without_base``.
    """
    rebased = ecb_rebase(ecb_rate_load(tables.ecb_feeds), settings)
    fetched = tables.ecb_feeds.agg(F.max("fetched_at")).first()[0]
    rates = fx_rate_load(tables.fx_quotes, settings=settings)
    with publishing(spark, "fx_rates", out_root) as folder:
        _write(upsert(rates, ecb_rate_rows(rebased, fetched).select(*RATE_COLUMNS), RATE_KEY), folder, "fx_rates")
        _write(rebased.where(F.col("status") != "OK").select("rate_date"), folder, "feed_dates_without_base")
    return spark.read.schema(rates.schema).parquet(os.path.join(folder, "fx_rates"))


def reload_indicators(spark: SparkSession, facts: DataFrame, alert_rules: DataFrame, years,
                      out_root: str | None = None) -> DataFrame:
    """Publish indicators and alerts that follow from a fact store in which ``years`` were reloaded."""
    centres, services = preallocated_centre_indicators(facts), preallocated_service_indicators(facts)
    with publishing(spark, "reloaded_indicators", out_root) as folder:
        centres, services = (spark.read.schema(rows.schema).parquet(_write(rows, folder, name)) for name, rows in (
            ("centre_indicators", centres), ("service_indicators", services)))
        alerts = centre_alerts(centres, alert_rules).unionByName(service_alerts(services, alert_rules))
        _write(alerts.select(*ALERT_COLUMNS), folder, "alerts")
    return indicators_by_entity(centres, services, years)


def close_periods(spark: SparkSession, tables: Tables, out_root: str, close_days: int = 10,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Freeze the facts of months that have closed and report what changed afterwards.

    Facts that an earlier run under ``out_root`` froze are read back, never written again.  Late lines are
    published apart from them.  Months that are still open are left out.
    """
    facts = cut_lineage(facts_at_close(tables.gl_lines, mapping_rule_load(tables.mapping_rules), fx_rate_load(
        tables.fx_quotes, settings=settings), close_days, settings))
    month = F.explode(F.sequence(*[F.lit(f"{p}-01").cast("date") for p in (settings.first_period, settings.last_period)],
                                 F.expr("interval 1 month")))
    closed = spark.range(1).select(month.alias("month")).where(
        F.date_add(F.last_day("month"), close_days) < F.current_date()).select(
        F.date_format("month", "yyyy-MM").alias("period_id"))
    earlier = [row["folder"] for row in run_log(spark, out_root).where(
        "run_name = 'period_close' and status = 'SUCCESS'").select("folder").collect()]
    newly = closed
    if earlier:
        newly = closed.join(spark.read.parquet(*[os.path.join(f, "closed_months") for f in earlier]), "period_id", "left_anti")
    with publishing(spark, "period_close", out_root) as folder:
        _write(newly, folder, "closed_months")
        frozen = facts.where("at_close").select(*CLOSE_COLUMNS)
        _write(frozen.join(newly, "period_id", "left_semi"), folder, "frozen_facts")
        frozen = spark.read.schema(frozen.schema).parquet(*[os.path.join(f, "frozen_facts") for f in [*earlier, folder]])
        current = facts.where("current").join(closed, "period_id", "left_semi")
        changes = changes_after_close(frozen, current)
        _write(changes.where("status <> 'FROZEN'"), folder, "late_lines")
    return changes


def ledger_ingestion_run(spark: SparkSession, tables: Tables, date_from="2018-01-01", date_to="2025-12-31",
                         out_root: str | None = None, strict: bool = False, batch_id: int | None = None,
                         settings: Settings = DEFAULT) -> tuple[DataFrame, str]:
    """Ledger load: stage, post, write cost and revenue facts, quality issues and a batch record.

    With ``strict`` any invalid line is an error before anything is written, and the run log says FAILED.
    Returns the batch record and the folder of the tables.
    """
    batch_id = batch_id or L.default_batch_id()
    rules = mapping_rule_load(tables.mapping_rules)
    rates = fx_rate_load(tables.fx_quotes, settings=settings)
    with publishing(spark, "ledger", out_root) as folder:
        outcome = cut_lineage(L.ledger_ingestion(tables.gl_lines, rules, rates, date_from, date_to, settings))
        if strict and not outcome.where(F.col("reason").isin("INVALID_DATE", "INVALID_AMOUNT")).isEmpty():
            raise ValueError("the ledger has lines without a valid date or amount")
        facts = outcome.where(F.col("outcome").isin("ACTUAL", "REVENUE")).withColumn("batch_id", F.lit(batch_id))
        _write(facts.where(F.col("outcome") == "ACTUAL"), folder, "actual_transactions", ["period_id"])
        _write(facts.where(F.col("outcome") == "REVENUE"), folder, "revenue_transactions", ["period_id"])
        issues = outcome.where(F.col("outcome") == "REJECTED").select(
            F.lit(batch_id).alias("batch_id"), F.lit(settings.ledger_source_system).alias("source_system"),
            "source_row_id", F.col("reason").alias("issue_type"), F.lit("ERROR").alias("severity"), *L.INGESTION_COLUMNS[3:])
        _write(issues, folder, "data_quality_issues")
        written = spark.read.parquet(os.path.join(folder, "actual_transactions")).count() + spark.read.parquet(
            os.path.join(folder, "revenue_transactions")).count()
        rejected = spark.read.parquet(os.path.join(folder, "data_quality_issues")).count()
        status = "SUCCESS" if rejected == 0 else "PARTIAL_SUCCESS"
        rec = spark.createDataFrame([(batch_id, settings.ledger_source_system, str(date_from), str(date_to),
                                      written + rejected, written, rejected, status)],
                                    "batch_id bigint, source_system string, date_from string, date_to string, "
                                    "rows_extracted bigint, rows_loaded bigint, rows_rejected bigint, status string")
        _write(rec, folder, "ingestion_batches")
    return rec, folder


def loaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of every line of a ledger load, read back from the tables in its ``folder``."""
    facts = [spark.read.parquet(os.path.join(folder, name)) for name in ("actual_transactions", "revenue_transactions")]
    issues = spark.read.parquet(os.path.join(folder, "data_quality_issues")).select(
        "source_row_id", F.lit("REJECTED").alias("outcome"), F.col("issue_type").alias("reason"), *L.INGESTION_COLUMNS[3:])
    return reduce(DataFrame.union, [f.select(*L.INGESTION_COLUMNS) for f in facts], issues)


def view_ingestion_run(spark: SparkSession, tables: Tables, year_from: int = 2018, year_to: int = 2025,
                       centre_source: str = "COUT_PAR_FCC", out_root: str | None = None,
                       settings: Settings = DEFAULT) -> tuple[DataFrame, str]:
    """Extract load: check FX coverage first, then write facts, dimensions, indicators, alerts and audit.

    When a year lacks a rate, only the audit is written, with status FAILED, and the earlier tables stay current.
    Returns the audit as written and the folder of the run.
    """
    vm = ViewModel(tables, settings, centre_source, year_from, year_to)
    if vm.has_coverage_gaps():
        folder = new_run_dir(spark, out_root, "extract")
        audit = _write(load_audit(vm, failed=True).select(*AUDIT_COLUMNS), folder, "load_audit")
        record_run(spark, out_root, "extract", folder, "FAILED")
        return spark.read.parquet(audit), folder
    with publishing(spark, "extract", out_root) as folder:
        _write(vm.facts.select(*FACT_COLUMNS), folder, "view_facts", ["reporting_year"])
        _write(vm.centres, folder, "cost_centres")
        _write(vm.services, folder, "service_lines")
        _write(vm.issues, folder, "data_quality_issues")
        _write(vm.centre_indicators, folder, "centre_indicators")
        _write(vm.allocations, folder, "allocations")
        _write(vm.service_indicators, folder, "service_indicators")
        _write(vm.alerts.select(*ALERT_COLUMNS), folder, "alerts")
        audit = load_audit(vm, failed=False).select(*AUDIT_COLUMNS)
        _write(audit, folder, "load_audit")
    return spark.read.parquet(os.path.join(folder, "load_audit")), folder
