"""Ready-to-run jobs: each takes a Spark session and a data folder and returns a DataFrame.

The folder holds one Parquet dataset per input table (see
``costline.sources.tables``).  Parameters default to the values a monthly run
uses; call the functions in ``costline.plans`` directly to change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.plans import allocation as A
from costline.plans import fx as X
from costline.plans import indicators as K
from costline.plans import ledger as L
from costline.plans import ledger_checks as C
from costline.plans import loads, profiles, rule_usage
from costline.plans import mapping as M
from costline.plans import organisation as O
from costline.plans import quality as Q
from costline.plans import reports as R
from costline.plans import reviews as W
from costline.plans import runs
from costline.plans import trends as T
from costline.plans import views as V
from costline.plans.alerts import alert_counts as _alert_counts
from costline.plans.alerts import alert_worklist as _alert_worklist
from costline.plans.alerts import centre_alerts as _centre_alerts
from costline.plans.alerts import service_alerts as _service_alerts
from costline.plans.model import LedgerModel
from costline.plans.supplemental import ACTIVITY_COLUMNS, BUDGET_COLUMNS
from costline.session import cut_lineage, new_run_dir
from costline.settings import DEFAULT
from costline.sources.extract_files import load_extract_files
from costline.sources.tables import Tables


def model(spark: SparkSession, path: str) -> LedgerModel:
    return LedgerModel(Tables(spark, path), DEFAULT)


# ---- ledger path -------------------------------------------------------------------------------

def ledger_extract(spark: SparkSession, path: str) -> DataFrame:
    return L.ledger_extract(Tables(spark, path).gl_lines, "2020-01-01", "2020-12-31", DEFAULT.ledger_type)


def canonical_ledger(spark: SparkSession, path: str) -> DataFrame:
    return L.canonical_ledger(Tables(spark, path).gl_lines)


def ledger_validation(spark: SparkSession, path: str) -> DataFrame:
    return L.ledger_validation(Tables(spark, path).gl_lines, DEFAULT.ledger_type)


def staged_ledger(spark: SparkSession, path: str) -> DataFrame:
    return L.staged_ledger(Tables(spark, path).gl_lines, batch_id=1)


def mapping_rule_load(spark: SparkSession, path: str) -> DataFrame:
    return M.mapping_rule_load(Tables(spark, path).mapping_rules)


def _staged(spark, path):
    return L.staged_ledger(Tables(spark, path).gl_lines, batch_id=1)


def resolve_cost_centre(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return M.resolve_cost_centre(_staged(spark, path), m.rules)


def resolve_account(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return M.resolve_account(_staged(spark, path), m.rules)


def resolve_service(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return M.resolve_service(_staged(spark, path), m.rules)


def fx_rate_load(spark: SparkSession, path: str) -> DataFrame:
    return X.fx_rate_load(Tables(spark, path).fx_quotes)


def fx_asof(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return X.fx_asof(X.ledger_currency_probes(m.t.gl_lines), m.rates)


def convert_currency(spark: SparkSession, path: str, target: str = "USD") -> DataFrame:
    m = model(spark, path)
    lines = _staged(spark, path).where(F.col("amount_source").isNotNull())
    conv = X.convert_frame(lines, m.rates, "amount_source", "source_currency", "transaction_date", target)
    return conv.select("source_row_id", "source_currency", F.lit(target).alias("target_currency"), "amount_source",
                       "rate", "rate_date", "provider", "amount_target", "status")


def ledger_posting(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).posting.select(*L.POSTING_COLUMNS)


def ledger_load_history(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return loads.load_history(loads.fact_store(spark, new_run_dir(spark, name="facts")), m.t.gl_lines, m.rules, m.rates)


def ledger_load_profile(spark: SparkSession, path: str) -> DataFrame:
    return profiles.ledger_load_profile(spark, Tables(spark, path).gl_lines, new_run_dir(spark, name="load-profiles"))


def double_postings(spark: SparkSession, path: str) -> DataFrame:
    return C.double_postings(_staged(spark, path))


def ledger_source_diff(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return C.ledger_source_diff(t.gl_lines, t.gl_inventory)


def mapping_rule_usage(spark: SparkSession, path: str) -> DataFrame:
    return rule_usage.mapping_rule_usage(_staged(spark, path), Tables(spark, path).mapping_rules)


def ledger_rejects(spark: SparkSession, path: str) -> DataFrame:
    return L.ledger_rejects(model(spark, path).posting)


def ledger_ingestion(spark: SparkSession, path: str) -> DataFrame:
    """Runs the whole ledger load into a new run folder and returns its lines as they were stored."""
    _, folder = runs.ledger_ingestion_run(spark, Tables(spark, path), "2018-01-01", "2025-12-31")
    return runs.loaded_lines(spark, folder)


def budget_ingestion(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).budgets.select(*BUDGET_COLUMNS)


def activity_ingestion(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).activity.select(*ACTIVITY_COLUMNS)


# ---- aggregation, allocation, indicators, alerts ----------------------------------------------

def centre_direct_costs(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).direct


def shared_service_costs(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).ssc


def centre_budgets(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).centre_budgets


def top_category_share(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).top_share


def service_totals(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return K.service_totals(m.revenue, m.service_budgets, m.volumes)


def validate_allocation_rules(spark: SparkSession, path: str) -> DataFrame:
    return A.validate_allocation_rules(Tables(spark, path).allocation_rules)


def allocate_shared_costs(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).phase1


def centre_overhead(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).overhead


def allocate_to_services(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).phase2


def service_costs(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).service_costs


def allocation_leakage(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return A.allocation_leakage(m.costs, m.direct, m.centre_budgets, m.overhead, m.service_costs,
                                m.t.allocation_rules)


def org_cost_rollup(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return O.org_cost_rollup(m.posted_totals, m.t.centre_tree)


def reciprocal_allocation(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return O.reciprocal_allocation(m.ssc, m.t.allocation_rules, m.t.mutual_rules)


def centre_indicators(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).centre_indicators


def budget_consumption_ytd(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return K.budget_consumption_ytd(A.centre_periods(m.direct, m.centre_budgets))


def service_indicators(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).service_indicators


def revenue_achievement_ytd(spark: SparkSession, path: str) -> DataFrame:
    return K.revenue_achievement_ytd(model(spark, path).service_indicators)


def centre_alerts(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return _centre_alerts(m.centre_indicators, m.t.alert_rules)


def service_alerts(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return _service_alerts(m.service_indicators, m.t.alert_rules)


def alert_worklist(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return _alert_worklist(m.alerts, m.t.alert_rules)


def alert_counts(spark: SparkSession, path: str) -> DataFrame:
    return _alert_counts(model(spark, path).alerts)


def loss_making_services(spark: SparkSession, path: str) -> DataFrame:
    """Services whose attributed cost exceeds their revenue over all months, worst first."""
    si = model(spark, path).service_indicators
    totals = si.groupBy("service_code").agg(
        F.sum("actual_revenue").alias("actual_revenue"),
        F.sum("total_attributed_cost").alias("total_attributed_cost"),
        F.sum("service_net_position").alias("service_net_position"))
    return totals.where(F.col("service_net_position") < 0).orderBy("service_net_position", "service_code")


# ---- extract path -------------------------------------------------------------------------------

def view_model(spark: SparkSession, path: str, **kwargs) -> "V.ViewModel":
    return V.ViewModel(Tables(spark, path), DEFAULT, **kwargs)


def parse_view_rows(spark: SparkSession, path: str) -> DataFrame:
    return V.parse_view_rows(Tables(spark, path).view_rows, "COUT_PAR_FCC").select(*V.PARSED_COLUMNS)


def extract_file_load(spark: SparkSession, path: str) -> DataFrame:
    return load_extract_files(spark, Tables(spark, path).extract_files)


def extract_view(spark: SparkSession, path: str) -> DataFrame:
    return V.extract_view(Tables(spark, path).view_rows, "RECETTE_PF", 2020, 2022, {"categorie": "Terminaux"}, 1)


def required_field_issues(spark: SparkSession, path: str) -> DataFrame:
    return view_model(spark, path).issues


def normalise_measure(spark: SparkSession, path: str) -> DataFrame:
    return view_model(spark, path).normalised


def fingerprint_facts(spark: SparkSession, path: str) -> DataFrame:
    return view_model(spark, path).fingerprinted


def stable_codes(spark: SparkSession, path: str) -> DataFrame:
    return V.stable_codes(Tables(spark, path).view_rows)


def conform_centres(spark: SparkSession, path: str) -> DataFrame:
    return view_model(spark, path).centres


def conform_services(spark: SparkSession, path: str) -> DataFrame:
    return view_model(spark, path).services


def translate_labels(spark: SparkSession, path: str) -> DataFrame:
    return view_model(spark, path).labels


def derive_periods(spark: SparkSession, path: str) -> DataFrame:
    return V.derive_periods(spark, view_model(spark, path).parsed_all)


def fx_annual_average(spark: SparkSession, path: str) -> DataFrame:
    return X.fx_annual_average(X.fx_rate_load(Tables(spark, path).fx_quotes))


def convert_annual(spark: SparkSession, path: str, policy: str = "ANNUAL_AVERAGE") -> DataFrame:
    return view_model(spark, path, policy=policy).annual


def fx_coverage_gaps(spark: SparkSession, path: str) -> DataFrame:
    return view_model(spark, path).coverage_gaps


def available_currencies(spark: SparkSession, path: str, target: str = "GBP") -> DataFrame:
    return X.available_currencies(X.fx_rate_load(Tables(spark, path).fx_quotes), target)


def ecb_rate_load(spark: SparkSession, path: str) -> DataFrame:
    return X.ecb_rate_load(Tables(spark, path).ecb_feeds)


def ecb_rebase(spark: SparkSession, path: str) -> DataFrame:
    return X.ecb_rebase(X.ecb_rate_load(Tables(spark, path).ecb_feeds))


def build_view_facts(spark: SparkSession, path: str) -> DataFrame:
    return V.view_facts(view_model(spark, path))


def preallocated_centre_indicators(spark: SparkSession, path: str) -> DataFrame:
    return view_model(spark, path).centre_indicators


def preallocated_allocations(spark: SparkSession, path: str) -> DataFrame:
    return view_model(spark, path).allocations


def preallocated_service_indicators(spark: SparkSession, path: str) -> DataFrame:
    return view_model(spark, path).service_indicators


def preallocated_alerts(spark: SparkSession, path: str) -> DataFrame:
    return view_model(spark, path).alerts


def load_audit(spark: SparkSession, path: str) -> DataFrame:
    return V.load_audit(view_model(spark, path), failed=False)


def view_ingestion(spark: SparkSession, path: str) -> DataFrame:
    """Runs the whole extract load into a new run folder and returns its per-measure audit."""
    audit, _ = runs.view_ingestion_run(spark, Tables(spark, path), 2018, 2025)
    return audit


def allocation_run(spark: SparkSession, path: str) -> DataFrame:
    """Runs allocation into a new run folder and returns the row count of each written table."""
    counts, _ = runs.allocation_run(spark, Tables(spark, path))
    return counts


def full_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Runs all ledger-side loads and allocation, publishes their tables and returns the control totals."""
    return runs.full_refresh(spark, Tables(spark, path))


def integrity_check(spark: SparkSession, path: str) -> DataFrame:
    return Q.integrity_check(model(spark, path))


# ---- reports -----------------------------------------------------------------------------------

def _report_view(spark: SparkSession, path: str) -> DataFrame:
    return model(spark, path).reporting_view


def reporting_views(spark: SparkSession, path: str) -> DataFrame:
    return _report_view(spark, path).select(*R.REPORTING_VIEW_COLUMNS)


def localize_labels(spark: SparkSession, path: str, language: str = "en") -> DataFrame:
    return R.localize_labels(Tables(spark, path).cost_objects, language)


def filter_options(spark: SparkSession, path: str, category: str = "Terminaux") -> DataFrame:
    return R.filter_options(_report_view(spark, path), category)


def service_summary(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    return R.service_summary(_report_view(spark, path), year).select(
        "service_code", "service_name", "service_category", "primary_driver", "direct_allocated_cost",
        "indirect_allocated_cost", "total_attributed_cost", "actual_revenue", "budgeted_revenue", "activity_volume",
        "service_net_position", "analytical_margin_pct", "cost_recovery_ratio", "revenue_variance_pct",
        "cost_efficiency_index")


def centre_summary(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    m = model(spark, path)
    return R.centre_summary(m.centre_indicators, m.t.cost_objects, year).select(
        "centre_code", "centre_name", "tier", "centre_type", "total_direct_cost", "allocated_ssc_cost",
        "total_occ_cost", "budget_direct", "cost_variance_abs", "cost_variance_pct", "overhead_share_pct",
        "budget_consumption_ytd")


def executive_totals(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    return R.executive_totals(_report_view(spark, path), year)


def profit_waterfall(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    return R.profit_waterfall(R.executive_totals(_report_view(spark, path), year))


def trailing_periods(spark: SparkSession, path: str) -> DataFrame:
    return R.trailing_periods(_report_view(spark, path))


def top_services(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    return R.top_services(R.service_summary(_report_view(spark, path), year))


def net_result_matrix(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    return R.net_result_matrix(R.service_summary(_report_view(spark, path), year))


def centre_shares(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    return R.centre_shares(model(spark, path).centre_indicators, year)


def charge_split(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    m = model(spark, path)
    return R.charge_split(R.centre_summary(m.centre_indicators, m.t.cost_objects, year))


def budget_vs_actual(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    m = model(spark, path)
    return R.budget_vs_actual(R.centre_summary(m.centre_indicators, m.t.cost_objects, year))


def allocation_mix(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    return R.allocation_mix(R.service_summary(_report_view(spark, path), year))


def allocation_flows(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    m = model(spark, path)
    return R.allocation_flows(m.phase2, m.t.cost_objects, year)


def annual_trend(spark: SparkSession, path: str) -> DataFrame:
    return R.annual_trend(_report_view(spark, path), "service_category", "service_net_position", 2024, R.ALL, 6)


def trend_pivot(spark: SparkSession, path: str) -> DataFrame:
    return R.trend_pivot(annual_trend(spark, path))


def trend_summary(spark: SparkSession, path: str) -> DataFrame:
    return R.trend_summary(_report_view(spark, path))


def display_currency(spark: SparkSession, path: str, currency: str = "EUR", year: int = 2024) -> DataFrame:
    m = model(spark, path)
    rate_row = X.display_rate(spark, m.rates, currency, f"{year}-12-31").first()
    summary = R.service_summary(m.reporting_view, year)
    return R.display_summary(summary, rate_row["display_rate"], rate_row["display_currency"])


def _revenue(spark: SparkSession, path: str):
    vm = view_model(spark, path)
    return vm, vm.revenue_facts


def family_breakdown(spark: SparkSession, path: str, year=2024, family: str = "ALL") -> DataFrame:
    return R.family_breakdown(view_model(spark, path).facts, year, family)


def decomposition_flows(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    _, rev = _revenue(spark, path)
    return R.decomposition_flows(rev.where(F.col("reporting_year") == year))


def top_n_with_others(spark: SparkSession, path: str, year: int = 2024, n: int = 5) -> DataFrame:
    _, rev = _revenue(spark, path)
    return R.top_labels(rev, year, "service_name", n)


def revenue_hierarchy(spark: SparkSession, path: str, year: int = 2024, n: int = 5) -> DataFrame:
    _, rev = _revenue(spark, path)
    return R.revenue_hierarchy(rev, year, n)


def hierarchy_nodes(spark: SparkSession, path: str, selected: str = "Revenue / Terminaux") -> DataFrame:
    _, rev = _revenue(spark, path)
    return R.hierarchy_nodes(R.revenue_hierarchy(rev, 2024, 5), selected)


def reconcile_totals(spark: SparkSession, path: str) -> DataFrame:
    vm, rev = _revenue(spark, path)
    return R.reconcile_totals(rev, vm.service_indicators)


def revenue_by_category(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    _, rev = _revenue(spark, path)
    return R.revenue_by_category(rev, year)


def product_mix(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    _, rev = _revenue(spark, path)
    return R.product_mix(rev, year)


def revenue_totals(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    vm, rev = _revenue(spark, path)
    return R.revenue_totals(rev, vm.service_indicators, year)


def recent_activity(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    unknown = F.lit(None).cast("timestamp").alias("at")

    def batch(source: str, reference: str, rows: DataFrame) -> DataFrame:
        rejected = F.count_if(F.col("outcome") == "REJECTED")
        counts = rows.agg((F.count("*") - rejected).alias("rows_loaded"), rejected.alias("rows_rejected"))
        status = F.when(F.col("rows_rejected") == 0, "SUCCESS").otherwise("PARTIAL_SUCCESS")
        return counts.select(F.lit(source).alias("source"), F.lit(reference).alias("reference"), unknown, "*", status.alias("status"))

    # A few short columns of the posted ledger, so that it is read once for the counts and the issues.
    stamps = ("glupmj", "glupmt")
    ledger = cut_lineage(L.ledger_ingestion(m.t.gl_lines, m.rules, m.rates, keep=stamps).select(
        "source_row_id", "outcome", "reason", L.updated_at().alias("at")))
    audit = V.load_audit(view_model(spark, path)).select(
        F.lit("extract").alias("source"), F.col("measure_type").alias("reference"), unknown, "rows_loaded", "rows_rejected", "status")
    batches = (batch("ledger", DEFAULT.ledger_source_system, ledger).union(batch("budget", "budget_lines", m.budgets))
               .union(batch("activity", "activity_lines", m.activity)).union(audit))
    issues = ledger.where("outcome = 'REJECTED'").select(
        F.lit("ledger").alias("source"), F.col("source_row_id").alias("reference"), "at", F.col("reason").alias("issue_type"),
        F.lit("ERROR").alias("severity"))
    return R.recent_activity(batches, issues)


# ---- report views and developments ---------------------------------------------------------------

def centre_report_view(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return R.centre_report_view(m.centre_indicators, m.t.cost_objects).select(*R.CENTRE_VIEW_COLUMNS)


def allocation_report_view(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return R.allocation_report_view(m.phase1, m.phase2, m.t.cost_objects)


def revenue_fact_view(spark: SparkSession, path: str) -> DataFrame:
    return R.revenue_fact_view(view_model(spark, path).facts)


def centre_cost_trend(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return T.centre_cost_trend(m.direct, m.overhead)


def alert_streaks(spark: SparkSession, path: str) -> DataFrame:
    return T.alert_streaks(alert_worklist(spark, path))


def trend_drilldown(spark: SparkSession, path: str) -> DataFrame:
    return T.trend_drilldown(_report_view(spark, path))


def fx_rate_history_gaps(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return T.fx_rate_history_gaps(_staged(spark, path), m.t.budget_lines, m.rates)


# ---- reviews of posted lines, rates and closed months ---------------------------------------------

def service_cost_origins(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return A.service_cost_origins(m.phase1, m.phase2, m.service_costs)


def mapping_gap_worklist(spark: SparkSession, path: str) -> DataFrame:
    return W.mapping_gap_worklist(model(spark, path).posting)


def reversal_effect(spark: SparkSession, path: str) -> DataFrame:
    return W.reversal_effect(model(spark, path).posting)


def cost_currency_effect(spark: SparkSession, path: str) -> DataFrame:
    m = model(spark, path)
    return W.cost_currency_effect(cut_lineage(W.yearly_cost_by_currency(m.posting)), m.rates)


def fx_rate_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Publishes the merged rate table and returns it."""
    return runs.fx_rate_refresh(spark, Tables(spark, path)).drop("loaded_at")


def ledger_period_close(spark: SparkSession, path: str) -> DataFrame:
    """Closes all past months in a new store; ``runs.close_periods`` continues an existing one."""
    return runs.close_periods(spark, Tables(spark, path), new_run_dir(spark, name="closed-periods"))
