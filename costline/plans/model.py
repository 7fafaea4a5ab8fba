"""The ledger-path model: every derived table of one set of inputs, built lazily.

Each attribute is a DataFrame defined once from the inputs, so a report that
needs several of them shares one plan per intermediate.  The month-level
aggregates that feed many outputs (posted and budgeted totals, the two
indicator tables) are checkpointed to the shared checkpoint folder: they are
small, and cutting their lineage keeps report plans short and lets a lost
executor recover from the checkpoint instead of recomputing the ledger.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.plans import allocation as A
from costline.plans import indicators as K
from costline.plans.alerts import centre_alerts, service_alerts
from costline.plans.fx import fx_rate_load
from costline.plans.ledger import posting_detail
from costline.plans.mapping import mapping_rule_load
from costline.plans.supplemental import activity_ingestion, budget_ingestion
from costline.session import cut_lineage
from costline.settings import DEFAULT, Settings
from costline.sources.tables import Tables


class LedgerModel:
    def __init__(self, tables: Tables, settings: Settings = DEFAULT, posting: DataFrame | None = None):
        self.t = tables
        self.settings = settings
        self._posting = posting

    @cached_property
    def rules(self) -> DataFrame:
        """Clean rule table, read anew by every job."""
        return mapping_rule_load(self.t.mapping_rules)

    @cached_property
    def rates(self) -> DataFrame:
        """Clean rate table, read anew by every job."""
        return fx_rate_load(self.t.fx_quotes, settings=self.settings)

    @cached_property
    def posting(self) -> DataFrame:
        if self._posting is not None:
            return self._posting
        return posting_detail(self.t.gl_lines, self.rules, self.rates, self.settings)

    @cached_property
    def budgets(self) -> DataFrame:
        return budget_ingestion(self.t.budget_lines, self.rules, self.rates, self.settings)

    @cached_property
    def activity(self) -> DataFrame:
        return activity_ingestion(self.t.activity_lines, self.t.cost_objects, self.settings)

    @cached_property
    def posted_totals(self) -> DataFrame:
        """Monthly cost and revenue by target: every later table starts here, so the ledger is posted once."""
        return cut_lineage(A.totals_by_target(self.posting, "ACTUAL", "REVENUE"))

    @cached_property
    def posted_counts(self) -> DataFrame:
        """Number ``n`` of posted lines per outcome, centre and category, for the integrity checks."""
        return cut_lineage(self.posting.groupBy("outcome", "centre_code", "category_code").agg(F.count("*").alias("n")))

    @cached_property
    def budget_totals(self) -> DataFrame:
        """Monthly cost and revenue budgets by target, for the same reason."""
        return cut_lineage(A.totals_by_target(self.budgets, "COST_BUDGET", "SERVICE_BUDGET"))

    @cached_property
    def costs(self) -> DataFrame:
        return A.cost_by_centre_category(self.posted_totals, self.t.cost_objects)

    @cached_property
    def direct(self) -> DataFrame:
        return A.centre_direct_costs(self.costs)

    @cached_property
    def ssc(self) -> DataFrame:
        return A.shared_service_costs(self.costs)

    @cached_property
    def top_share(self) -> DataFrame:
        return A.top_category_share(self.costs)

    @cached_property
    def centre_budgets(self) -> DataFrame:
        return A.centre_budgets(self.budget_totals, self.t.cost_objects)

    @cached_property
    def phase1(self) -> DataFrame:
        return A.allocate_shared_costs(self.ssc, self.t.allocation_rules)

    @cached_property
    def overhead(self) -> DataFrame:
        return A.centre_overhead(self.phase1)

    @cached_property
    def phase2(self) -> DataFrame:
        return A.allocate_to_services(self.direct, self.centre_budgets, self.overhead, self.t.allocation_rules)

    @cached_property
    def service_costs(self) -> DataFrame:
        return A.service_costs(self.phase2)

    @cached_property
    def revenue(self) -> DataFrame:
        return K.revenue_by_service(self.posted_totals)

    @cached_property
    def service_budgets(self) -> DataFrame:
        return K.service_budgets(self.budget_totals)

    @cached_property
    def volumes(self) -> DataFrame:
        return K.service_volumes(self.activity)

    @cached_property
    def centre_indicators(self) -> DataFrame:
        return cut_lineage(K.centre_indicators(self.direct, self.centre_budgets, self.overhead, self.top_share))

    @cached_property
    def service_indicators(self) -> DataFrame:
        return cut_lineage(K.service_indicators(self.service_costs, self.revenue, self.service_budgets,
                                                self.volumes))

    @cached_property
    def alerts(self) -> DataFrame:
        return centre_alerts(self.centre_indicators, self.t.alert_rules).unionByName(
            service_alerts(self.service_indicators, self.t.alert_rules))

    @cached_property
    def reporting_view(self) -> DataFrame:
        from costline.plans.reports import service_report_view
        return service_report_view(self.service_indicators, self.t.cost_objects)
