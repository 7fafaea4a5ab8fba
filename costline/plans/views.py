"""Extract path: annual extracts that were allocated upstream become facts and indicators.

Five extract views arrive as text.  Four of them feed one fact table, one
measure each: direct allocations, indirect allocations, centre costs (from
one of two alternative centre-cost views) and service revenue.  Rows are
parsed leniently, incomplete rows are counted and dropped, costs are made
positive row by row and summed to each measure's grain, labels are mapped to
internal codes and amounts are converted with an annual FX rate.

Every step is a DataFrame transformation.  Label and code lookups work on
distinct labels (dimension-sized) and join back by broadcast; facts are
grouped once, to their grain, before anything else touches them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.functions.codes import stable_code
from costline.functions.dates import year_end
from costline.functions.numbers import MONEY, MONEY_SUM, parse_decimal, parse_year, ratio, round_money, times_rate
from costline.functions.text import currency_code, non_blank, strip, strip_or_empty
from costline.operators.lookup import small_side
from costline.operators.merge import latest_per_key, replace_partitions
from costline.plans.alerts import centre_alerts, service_alerts
from costline.plans.fx import annual_rates, fx_rate_load
from costline.session import cut_lineage
from costline.settings import DEFAULT, Settings
from costline.sources.tables import Tables

MEASURE_OF_VIEW = {
    "ADIRECTE_COUT": "DIRECT_ALLOCATION",
    "AINDIRECTE_COUT": "INDIRECT_ALLOCATION",
    "RECETTE_PF": "SERVICE_REVENUE",
}
CENTRE_SOURCES = ("COUT_PAR_FCC", "CHARGES_REPARTIES")
VIEW_NAMES = ("ADIRECTE_COUT", "AINDIRECTE_COUT", "COUT_PAR_FCC", "CHARGES_REPARTIES", "RECETTE_PF")
# Source columns each view carries.
VIEW_COLUMNS = {
    "ADIRECTE_COUT": ("annee", "code_cc", "categorie", "produit_fini", "montant"),
    "AINDIRECTE_COUT": ("annee", "categorie", "produit_fini", "montant"),
    "COUT_PAR_FCC": ("annee", "code_cc", "desc_cc", "famille", "sous_famille", "montant"),
    "CHARGES_REPARTIES": ("annee", "code_cc", "desc_cc", "famille", "sous_famille", "montant"),
    "RECETTE_PF": ("annee", "categorie", "produit_fini", "compte", "montant"),
}
# Canonical name of each source column.
CANONICAL_OF_SOURCE = {
    "code_cc": "source_cost_centre_code",
    "desc_cc": "source_cost_centre_name",
    "famille": "family",
    "sous_famille": "subfamily",
    "categorie": "service_category",
    "produit_fini": "source_service_name",
    "compte": "account",
}
TEXT_COLUMNS = list(CANONICAL_OF_SOURCE.values())
PARSED_COLUMNS = ["measure_type", "extract_id", "reporting_year", *TEXT_COLUMNS, "amount_source", "source_currency"]
GRAIN_TEXT = ["source_cost_centre_code", "source_cost_centre_name", "family", "subfamily", "service_category",
              "source_service_name", "account"]
FACT_KEY = ["measure_type", "reporting_year", "source_currency", *GRAIN_TEXT]
NORMALISED_KEY = ["measure_type", "reporting_year", "source_currency", "source_cost_centre_code",
                  "source_cost_centre_name", "family", "subfamily", "service_category", "source_service_name",
                  "account"]
# Text columns that make up each measure's grain (besides measure, year and currency).
MEASURE_GRAIN = {
    "DIRECT_ALLOCATION": ("source_cost_centre_code", "service_category", "source_service_name"),
    "INDIRECT_ALLOCATION": ("service_category", "source_service_name"),
    "COST_CENTRE_COST": ("source_cost_centre_code", "source_cost_centre_name", "family", "subfamily"),
    "SERVICE_REVENUE": ("service_category", "source_service_name", "account"),
}
# Text fields each measure requires besides year and amount.
MEASURE_REQUIRED = {
    "DIRECT_ALLOCATION": ("source_cost_centre_code", "source_service_name"),
    "INDIRECT_ALLOCATION": ("source_service_name",),
    "COST_CENTRE_COST": ("source_cost_centre_code",),
    "SERVICE_REVENUE": ("source_service_name",),
}
MEASURES = ("DIRECT_ALLOCATION", "INDIRECT_ALLOCATION", "COST_CENTRE_COST", "SERVICE_REVENUE")
SERVICE_MEASURES = ("DIRECT_ALLOCATION", "INDIRECT_ALLOCATION", "SERVICE_REVENUE")
POOL_CENTRE = "POOL-INDIRECT"
POOL_NAME = "Indirect cost pool"
UNCATEGORISED = "Uncategorised"
FACT_COLUMNS = ["measure_type", "fingerprint", "reporting_year", "period_id", "centre_code", "service_code",
                "family_en", "subfamily_en", "account_en", "amount_source", "source_currency", "fx_rate", "fx_provider",
                "amount_base", "base_currency"]


def _measure_of(centre_source: str):
    if centre_source not in CENTRE_SOURCES:
        raise ValueError(f"centre source must be one of {CENTRE_SOURCES}, not {centre_source!r}")
    mapping = dict(MEASURE_OF_VIEW)
    mapping[centre_source] = "COST_CENTRE_COST"
    view = F.upper(strip("view_name"))
    expr = F.lit(None).cast("string")
    for v, m in mapping.items():
        expr = F.when(view == v, F.lit(m)).otherwise(expr)
    return expr


def parse_view_rows(view_rows: DataFrame, centre_source: str = "COUT_PAR_FCC",
                    settings: Settings = DEFAULT) -> DataFrame:
    """Landed extract rows of the four chosen views in canonical columns, years and amounts parsed."""
    measure = _measure_of(centre_source)
    rows = view_rows.withColumn("measure_type", measure).where(F.col("measure_type").isNotNull())
    return rows.select("measure_type", F.col("extract_id").cast("bigint").alias("extract_id"), *parsed_fields(settings))


def parsed_fields(settings: Settings = DEFAULT) -> list:
    """The canonical columns of extract rows, from their source columns."""
    return [
        parse_year("annee").alias("reporting_year"),
        *[strip_or_empty(src).alias(dst) for src, dst in CANONICAL_OF_SOURCE.items()],
        parse_decimal("montant", MONEY).alias("amount_source"),
        currency_code("devise", settings.view_default_currency).alias("source_currency"),
    ]


def extract_view(view_rows: DataFrame, view: str = "RECETTE_PF", year_from: int = 2020, year_to: int = 2022,
                 filters: dict | None = None, multiplier=1, limit: int | None = None,
                 settings: Settings = DEFAULT) -> DataFrame:
    """One extract view for an inclusive year range, with equality filters and an amount multiplier."""
    if view not in VIEW_NAMES:
        raise ValueError(f"unknown extract view {view!r}; expected one of {VIEW_NAMES}")
    filters = filters or {}
    for key in filters:
        if key not in VIEW_COLUMNS[view]:
            raise ValueError(f"view {view} has no column {key!r}")
    source = view if view in MEASURE_OF_VIEW else "COUT_PAR_FCC"
    rows = view_rows.where(F.upper(strip("view_name")) == view)
    if view in CENTRE_SOURCES:
        rows = rows.withColumn("view_name", F.lit(source))
    for key, value in filters.items():
        if value is None or str(value).strip() == "":
            continue
        rows = rows.where(strip(key) == F.lit(str(value).strip()))
    parsed = parse_view_rows(rows, source if source in CENTRE_SOURCES else "COUT_PAR_FCC", settings)
    parsed = parsed.where((F.col("reporting_year") >= year_from) & (F.col("reporting_year") <= year_to))
    mult = F.lit(str(multiplier)).cast("decimal(18,6)")
    out = parsed.select("measure_type", "reporting_year", "service_category", "source_service_name", "account",
                        "source_cost_centre_code", round_money(F.col("amount_source") * mult).alias("amount_source"),
                        "source_currency")
    return out.limit(limit) if limit is not None else out


def _missing(field: str):
    if field in ("reporting_year", "amount_source"):
        return F.col(field).isNull()
    return F.col(field) == ""


def _complete(measure_col="measure_type"):
    cond = F.col("reporting_year").isNotNull() & F.col("amount_source").isNotNull()
    extra = F.lit(True)
    for m, fields in MEASURE_REQUIRED.items():
        ok = F.lit(True)
        for f in fields:
            ok = ok & ~_missing(f)
        extra = F.when(F.col(measure_col) == m, ok).otherwise(extra)
    return cond & extra


def required_field_issues(parsed: DataFrame) -> DataFrame:
    """Per measure and required field: rows dropped for lacking it (a row may count under several)."""
    fields = ["reporting_year", "amount_source", "source_cost_centre_code", "source_service_name"]
    entries = []
    for f in fields:
        needed = F.lit(f in ("reporting_year", "amount_source"))
        for m, req in MEASURE_REQUIRED.items():
            if f in req:
                needed = needed | (F.col("measure_type") == m)
        entries.append(F.struct(F.lit(f).alias("field"), (needed & _missing(f)).alias("missing")))
    ex = parsed.select("measure_type", F.explode(F.array(*entries)).alias("e")).where(F.col("e.missing"))
    return ex.groupBy("measure_type", F.col("e.field").alias("field")).agg(
        F.count(F.lit(1)).alias("missing_rows")).withColumn("severity", F.lit("WARNING"))


def complete_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(_complete())


def normalise_measure(parsed: DataFrame) -> DataFrame:
    """Complete rows summed to each measure's grain; costs positive row by row, revenue signed."""
    rows = complete_rows(parsed).withColumn(
        "service_category", F.when(F.col("service_category") == "", F.lit(UNCATEGORISED))
        .otherwise(F.col("service_category")))
    grain = []
    for c in GRAIN_TEXT:
        in_grain = F.lit(False)
        for m, cols in MEASURE_GRAIN.items():
            if c in cols:
                in_grain = in_grain | (F.col("measure_type") == m)
        grain.append(F.when(in_grain, F.col(c)).otherwise(F.lit("")).alias(c))
    signed = F.when(F.col("measure_type") == "SERVICE_REVENUE", F.col("amount_source")).otherwise(
        F.abs(F.col("amount_source")))
    shaped = rows.select("measure_type", "reporting_year", "source_currency", *grain, signed.alias("amount"))
    return shaped.groupBy(*NORMALISED_KEY).agg(F.sum("amount").cast(MONEY_SUM).alias("amount_source"),
                                               F.count(F.lit(1)).alias("source_rows"))


def fingerprint(c_amount="amount_source"):
    parts = [F.col("measure_type"), F.col("reporting_year").cast("string"), F.col("source_cost_centre_code"),
             F.col("source_cost_centre_name"), F.col("service_category"), F.col("source_service_name"),
             F.col(c_amount).cast("decimal(28,4)").cast("string"), F.col("account"), F.col("family"),
             F.col("subfamily"), F.col("source_currency")]
    return F.sha2(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]), 256)


def fingerprint_facts(normalised: DataFrame) -> DataFrame:
    """Fingerprint of each normalised fact; every repeat after the first (in key order) is flagged."""
    return _with_fingerprints(normalised).select(*NORMALISED_KEY, "fingerprint", "is_repeat")


def _with_fingerprints(normalised: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    fp = normalised.withColumn("fingerprint", fingerprint())
    w = Window.partitionBy("measure_type", "fingerprint").orderBy(*NORMALISED_KEY)
    return fp.withColumn("is_repeat", F.row_number().over(w) > 1)


def stable_codes(view_rows: DataFrame) -> DataFrame:
    """Every distinct extract label with its stable code."""
    columns = ("code_cc", "categorie", "produit_fini", "famille", "sous_famille")
    pair = F.concat(strip("categorie"), F.lit("-"), strip("produit_fini"))  # NULL if either is
    labels = view_rows.select(F.explode(F.array(*[strip(c) for c in columns], pair)).alias("label")).where(
        "label is not null").distinct()
    return labels.select("label", stable_code("label").alias("code"))


def _label_lookup(view_labels: DataFrame, kind: str, two_keys: bool = False) -> DataFrame:
    lk = view_labels.where(F.upper(strip("label_kind")) == kind).select(
        F.upper(strip("source_key")).alias("__k1"),
        (F.upper(strip("source_key2")) if two_keys else F.lit("")).alias("__k2"),
        strip("target_code").alias("__target"), strip("label_fr").alias("__fr"), strip("label_en").alias("__en"),
        strip("group_fr").alias("__gfr"), strip("group_en").alias("__gen"))
    best = latest_per_key(lk, ["__k1", "__k2"], [F.col("__target").desc_nulls_last(), F.col("__fr").desc_nulls_last(),
                                                 F.col("__en").desc_nulls_last()])
    return small_side(best, source=view_labels)


def _nb(c):
    """Text when not blank, else NULL."""
    return F.when(non_blank(c), F.col(c) if isinstance(c, str) else c)


def conform_centres(normalised: DataFrame, view_labels: DataFrame) -> DataFrame:
    """Internal centre code and names for each extract centre code, plus the indirect cost pool."""
    rows = normalised.where(F.col("measure_type").isin("DIRECT_ALLOCATION", "COST_CENTRE_COST"))
    names = rows.groupBy("source_cost_centre_code").agg(
        F.min(F.when((F.col("measure_type") == "COST_CENTRE_COST") & non_blank("source_cost_centre_name"),
                     F.col("source_cost_centre_name"))).alias("__src_name"))
    lk = _label_lookup(view_labels, "CENTRE")
    j = names.join(lk, F.upper(F.col("source_cost_centre_code")) == F.col("__k1"), "left")
    source_name = F.coalesce(F.col("__src_name"), F.col("source_cost_centre_code"))
    code = F.coalesce(_nb("__target"), F.concat(F.lit("OCC-"), stable_code("source_cost_centre_code")))
    name = F.coalesce(_nb("__fr"), source_name)
    name_en = F.coalesce(_nb("__en"), name)
    centres = j.select("source_cost_centre_code", code.alias("centre_code"), name.alias("centre_name"),
                       name_en.alias("centre_name_en"), F.lit("OCC").alias("tier"))
    pool = normalised.sparkSession.range(1).select(
        F.lit(POOL_CENTRE).alias("source_cost_centre_code"), F.lit(POOL_CENTRE).alias("centre_code"),
        F.lit(POOL_NAME).alias("centre_name"), F.lit(POOL_NAME).alias("centre_name_en"), F.lit("POOL").alias("tier"))
    return centres.unionByName(pool)


def conform_services(normalised: DataFrame, view_labels: DataFrame) -> DataFrame:
    """Internal service code and names for each extract (category, product) pair."""
    pairs = normalised.where(F.col("measure_type").isin(*SERVICE_MEASURES)).select(
        "service_category", "source_service_name").distinct()
    lk = _label_lookup(view_labels, "SERVICE", two_keys=True)
    j = pairs.join(lk, (F.upper(F.col("service_category")) == F.col("__k1"))
                   & (F.upper(F.col("source_service_name")) == F.col("__k2")), "left")
    code = F.coalesce(_nb("__target"), F.concat(F.lit("PSL-"), stable_code(
        F.concat(F.col("service_category"), F.lit("-"), F.col("source_service_name")))))
    service_name = F.coalesce(_nb("__fr"), F.col("source_service_name"))
    category_name = F.coalesce(_nb("__gfr"), F.col("service_category"))
    return j.select("service_category", "source_service_name", code.alias("service_code"),
                    service_name.alias("service_name"), category_name.alias("category_name"),
                    F.coalesce(_nb("__en"), service_name).alias("service_name_en"),
                    F.coalesce(_nb("__gen"), category_name).alias("category_name_en"))


def translate_labels(normalised: DataFrame, view_labels: DataFrame) -> DataFrame:
    """French and English labels for each non-empty family, subfamily and account."""
    values = None
    for kind, col in (("FAMILY", "family"), ("SUBFAMILY", "subfamily"), ("ACCOUNT", "account")):
        part = normalised.where(F.col(col) != "").select(F.lit(kind).alias("kind"), F.col(col).alias("value"))
        values = part if values is None else values.unionByName(part)
    values = values.distinct()
    out = None
    for kind in ("FAMILY", "SUBFAMILY", "ACCOUNT"):
        lk = _label_lookup(view_labels, kind)
        part = values.where(F.col("kind") == kind).join(lk, F.upper(F.col("value")) == F.col("__k1"), "left")
        part = part.select("kind", "value", F.coalesce(_nb("__fr"), F.col("value")).alias("label_fr"),
                           F.coalesce(_nb("__en"), F.col("value")).alias("label_en"))
        out = part if out is None else out.unionByName(part)
    return out


def derive_periods(spark: SparkSession, parsed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly periods of the configured window and one annual period per extract year.

    A year that no date can hold, such as 20210101, has no end date.
    """
    months = spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(settings.first_period + "-01")), F.to_date(F.lit(settings.last_period + "-01")),
        F.expr("interval 1 month"))).alias("d"))
    monthly = months.select(F.date_format("d", "yyyy-MM").alias("period_id"), F.year("d").alias("year"),
                            F.month("d").alias("month"), F.lit("MONTH").alias("granularity"),
                            F.date_format("d", "MMM yyyy").alias("label"), F.last_day("d").alias("period_end_date"),
                            F.lit(False).alias("is_closed"))
    years = parsed.where(F.col("reporting_year").isNotNull()).select("reporting_year").distinct()
    annual = years.select(F.concat(F.col("reporting_year").cast("string"), F.lit("-ANNUAL")).alias("period_id"),
                          F.col("reporting_year").alias("year"), F.lit(None).cast("int").alias("month"),
                          F.lit("YEAR").alias("granularity"),
                          F.concat(F.lit("Annual "), F.col("reporting_year").cast("string")).alias("label"),
                          year_end("reporting_year").alias("period_end_date"),
                          F.lit(True).alias("is_closed"))
    return monthly.unionByName(annual)


class ViewModel:
    """Every derived table of the extract path for one set of inputs, built lazily."""

    def __init__(self, tables: Tables, settings: Settings = DEFAULT, centre_source: str = "COUT_PAR_FCC",
                 year_from: int | None = None, year_to: int | None = None, policy: str | None = None,
                 view_rows: DataFrame | None = None):
        self.t = tables
        self.settings = settings
        self.centre_source = centre_source
        self.year_from = year_from
        self.year_to = year_to
        self.policy = policy or settings.annual_policy
        self._view_rows = view_rows

    @cached_property
    def parsed_all(self) -> DataFrame:
        rows = self._view_rows if self._view_rows is not None else self.t.view_rows
        return parse_view_rows(rows, self.centre_source, self.settings)

    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed rows inside the year range; rows without a year stay (they are counted as invalid)."""
        p = self.parsed_all
        if self.year_from is not None:
            p = p.where(F.col("reporting_year").isNull() | (F.col("reporting_year") >= self.year_from))
        if self.year_to is not None:
            p = p.where(F.col("reporting_year").isNull() | (F.col("reporting_year") <= self.year_to))
        return p

    @cached_property
    def rates(self) -> DataFrame:
        return fx_rate_load(self.t.fx_quotes, settings=self.settings)

    @cached_property
    def normalised(self) -> DataFrame:
        """Rows at the grain of facts; labels, rates and facts all start here, so the extracts are read once."""
        return cut_lineage(normalise_measure(self.parsed))

    @cached_property
    def fingerprinted(self) -> DataFrame:
        return fingerprint_facts(self.normalised)

    @cached_property
    def issues(self) -> DataFrame:
        return required_field_issues(self.parsed)

    @cached_property
    def annual(self) -> DataFrame:
        probes = self.parsed.where(F.col("reporting_year").isNotNull()).select("reporting_year", "source_currency")
        return annual_rates(probes, self.rates, self.policy, self.settings)

    @cached_property
    def coverage_gaps(self) -> DataFrame:
        return self.annual.where(F.col("status") == "FX_RATE_MISSING").select("reporting_year", "source_currency")

    @cached_property
    def centres(self) -> DataFrame:
        return conform_centres(self.normalised, self.t.view_labels)

    @cached_property
    def services(self) -> DataFrame:
        return conform_services(self.normalised, self.t.view_labels)

    @cached_property
    def labels(self) -> DataFrame:
        return translate_labels(self.normalised, self.t.view_labels)

    def has_coverage_gaps(self) -> bool:
        """The FX gate: the only result that returns to the driver before facts are written."""
        return self.coverage_gaps.limit(1).count() > 0

    @cached_property
    def fact_detail(self) -> DataFrame:
        """Loaded facts with every descriptive column reports need (names, raw labels, categories)."""
        n = _with_fingerprints(self.normalised).where(~F.col("is_repeat"))
        # Derived lookups go through a shuffle; adaptive execution broadcasts them after measuring their size.
        c = (self.centres.select(F.col("source_cost_centre_code").alias("__cc"),
                                           F.col("centre_code").alias("__centre"), "centre_name", "centre_name_en"))
        s = (self.services.select(F.col("service_category").alias("__cat"),
                                            F.col("source_service_name").alias("__svc"), "service_code",
                                            "service_name", "category_name", "service_name_en", "category_name_en"))
        n = n.join(c, (F.col("source_cost_centre_code") == F.col("__cc"))
                   & F.col("measure_type").isin("DIRECT_ALLOCATION", "COST_CENTRE_COST"), "left")
        n = n.join(s, (F.col("service_category") == F.col("__cat")) & (F.col("source_service_name") == F.col("__svc"))
                   & F.col("measure_type").isin(*SERVICE_MEASURES), "left")
        lab = self.labels
        for kind, col in (("FAMILY", "family"), ("SUBFAMILY", "subfamily"), ("ACCOUNT", "account")):
            lk = (lab.where(F.col("kind") == kind).select(F.col("value").alias(f"__{col}"),
                                                                     F.col("label_en").alias(f"{col}_en")))
            n = n.join(lk, F.col(col) == F.col(f"__{col}"), "left").drop(f"__{col}")
        fx = (self.annual.select(F.col("reporting_year").alias("__y"), F.col("source_currency").alias("__c"),
                                           F.col("rate").alias("fx_rate"), F.col("provider").alias("fx_provider")))
        n = n.join(fx, (F.col("reporting_year") == F.col("__y")) & (F.col("source_currency") == F.col("__c")), "left")
        centre = (F.when(F.col("measure_type") == "INDIRECT_ALLOCATION", F.lit(POOL_CENTRE))
                  .when(F.col("measure_type") == "SERVICE_REVENUE", F.lit(None).cast("string"))
                  .otherwise(F.col("__centre")))
        return n.select(
            "measure_type", "fingerprint", "reporting_year",
            F.concat(F.col("reporting_year").cast("string"), F.lit("-ANNUAL")).alias("period_id"),
            centre.alias("centre_code"), "service_code", "family_en", "subfamily_en", "account_en",
            "amount_source", "source_currency", "fx_rate", "fx_provider",
            times_rate("amount_source", "fx_rate").alias("amount_base"),
            F.lit(self.settings.base_currency).alias("base_currency"),
            "source_cost_centre_code", "source_cost_centre_name", "family", "subfamily", "account",
            "service_category", "source_service_name", "centre_name", "centre_name_en", "service_name",
            "category_name", "service_name_en", "category_name_en", "source_rows")

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table; empty when any year and currency lacks an annual rate."""
        detail = self.fact_detail
        if self.has_coverage_gaps():
            return detail.where(F.lit(False))
        # Facts are grouped to their grain and feed every extract report; checkpointing them once keeps
        # report plans short and makes them recoverable without re-reading the extracts.
        return cut_lineage(detail)

    @cached_property
    def centre_indicators(self) -> DataFrame:
        return preallocated_centre_indicators(self.facts)

    @cached_property
    def allocations(self) -> DataFrame:
        return preallocated_allocations(self.facts)

    @cached_property
    def service_indicators(self) -> DataFrame:
        return preallocated_service_indicators(self.facts)

    @cached_property
    def alerts(self) -> DataFrame:
        return centre_alerts(self.centre_indicators, self.t.alert_rules).unionByName(
            service_alerts(self.service_indicators, self.t.alert_rules))

    @cached_property
    def revenue_facts(self) -> DataFrame:
        """Revenue facts with their service names and categories, for revenue reports."""
        return self.facts.where(F.col("measure_type") == "SERVICE_REVENUE").select(
            "reporting_year", "period_id", "service_code", F.col("category_name").alias("service_category"),
            "service_name", "account", "amount_base")


def preallocated_centre_indicators(facts: DataFrame) -> DataFrame:
    """Centre indicators from centre-cost facts: direct = total, no overhead, budget measures unknown."""
    g = facts.where(F.col("measure_type") == "COST_CENTRE_COST").groupBy("centre_code", "period_id").agg(
        F.sum("amount_base").cast(MONEY_SUM).alias("total_direct_cost"))
    null_m = F.lit(None).cast(MONEY_SUM)
    null_d = F.lit(None).cast("double")
    return g.select("centre_code", "period_id", "total_direct_cost", null_m.alias("budget_direct"),
                    F.lit(0).cast(MONEY_SUM).alias("allocated_ssc_cost"), F.col("total_direct_cost").alias(
                        "total_occ_cost"), null_m.alias("cost_variance_abs"), null_d.alias("cost_variance_pct"),
                    null_d.alias("overhead_share_pct"), null_d.alias("top_cost_category_share"),
                    null_d.alias("budget_consumption_ytd"), F.lit("GBP").alias("currency_code"))


def preallocated_allocations(facts: DataFrame) -> DataFrame:
    """Allocation detail rows from direct and indirect allocation facts."""
    zero = F.lit(0).cast(MONEY_SUM)
    direct = facts.where(F.col("measure_type") == "DIRECT_ALLOCATION").groupBy(
        F.col("centre_code").alias("source_occ"), F.col("service_code").alias("destination_psl"), "period_id").agg(
        F.sum("amount_base").cast(MONEY_SUM).alias("direct_allocated_cost")).select(
        "source_occ", "destination_psl", "period_id", "direct_allocated_cost",
        zero.alias("indirect_allocated_cost"), F.col("direct_allocated_cost").alias("total_allocated_cost"))
    indirect = facts.where(F.col("measure_type") == "INDIRECT_ALLOCATION").groupBy(
        F.col("service_code").alias("destination_psl"), "period_id").agg(
        F.sum("amount_base").cast(MONEY_SUM).alias("indirect_allocated_cost")).select(
        F.lit(POOL_CENTRE).alias("source_occ"), "destination_psl", "period_id", zero.alias("direct_allocated_cost"),
        "indirect_allocated_cost", F.col("indirect_allocated_cost").alias("total_allocated_cost"))
    both = direct.unionByName(indirect)
    return both.select("source_occ", "destination_psl", "period_id", F.lit("PREALLOCATED_VIEW").alias("driver_code"),
                       F.lit(100).cast("decimal(7,4)").alias("allocation_pct"), "direct_allocated_cost",
                       "indirect_allocated_cost", "total_allocated_cost", F.lit("GBP").alias("currency_code"))


def preallocated_service_indicators(facts: DataFrame) -> DataFrame:
    """Service indicators from allocation and revenue facts; budget measures unknown."""
    rows = facts.where(F.col("measure_type").isin(*SERVICE_MEASURES))

    def part(m):
        return F.coalesce(F.sum(F.when(F.col("measure_type") == m, F.col("amount_base"))), F.lit(0)).cast(MONEY_SUM)

    g = rows.groupBy("service_code", "period_id").agg(part("DIRECT_ALLOCATION").alias("direct_allocated_cost"),
                                                      part("INDIRECT_ALLOCATION").alias("indirect_allocated_cost"),
                                                      part("SERVICE_REVENUE").alias("actual_revenue"))
    total = (F.col("direct_allocated_cost") + F.col("indirect_allocated_cost")).cast(MONEY_SUM)
    g = g.withColumn("total_attributed_cost", total)
    net = (F.col("actual_revenue") - F.col("total_attributed_cost")).cast(MONEY_SUM)
    g = g.withColumn("service_net_position", net)
    null_m = F.lit(None).cast(MONEY_SUM)
    null_d = F.lit(None).cast("double")
    return g.select("service_code", "period_id", "direct_allocated_cost", "indirect_allocated_cost",
                    "total_attributed_cost", "actual_revenue", null_m.alias("budgeted_revenue"),
                    null_m.alias("activity_volume"), "service_net_position",
                    ratio("service_net_position", "actual_revenue", 100.0).alias("analytical_margin_pct"),
                    ratio("actual_revenue", "total_attributed_cost").alias("cost_recovery_ratio"),
                    null_d.alias("revenue_variance_pct"), null_d.alias("cost_efficiency_index"),
                    null_d.alias("revenue_budget_achievement_ytd"), F.lit("GBP").alias("currency_code"))


AUDIT_COLUMNS = ["measure_type", "rows_extracted", "rows_valid", "rows_loaded", "rows_rejected", "status"]


def load_audit(vm: ViewModel, failed: bool | None = None) -> DataFrame:
    """Per measure: rows extracted, valid, loaded and rejected, and the load status (all four measures)."""
    spark = vm.parsed.sparkSession
    measures = spark.createDataFrame([(m,) for m in MEASURES], "measure_type string")
    counts = vm.parsed.groupBy("measure_type").agg(F.count(F.lit(1)).alias("rows_extracted"),
                                                   F.count_if(_complete()).alias("rows_valid"))
    loaded = vm.facts.groupBy("measure_type").agg(F.count(F.lit(1)).alias("rows_loaded"))
    repeats = vm.fingerprinted.groupBy("measure_type").agg(F.count_if("is_repeat").alias("repeats"))
    j = measures.join(counts, "measure_type", "left").join(loaded, "measure_type", "left").join(
        repeats, "measure_type", "left")
    z = F.lit(0).cast("bigint")
    ext = F.coalesce("rows_extracted", z)
    val = F.coalesce("rows_valid", z)
    rej = (ext - val + F.coalesce("repeats", z)).cast("bigint")
    status = F.when(rej == 0, "SUCCESS").otherwise("PARTIAL_SUCCESS")
    if failed is None:
        failed = vm.has_coverage_gaps()
    if failed:
        status = F.lit("FAILED")
    return j.select("measure_type", ext.alias("rows_extracted"), val.alias("rows_valid"),
                    F.coalesce("rows_loaded", z).alias("rows_loaded"), rej.alias("rows_rejected"),
                    status.alias("status"))


def reload_facts(existing: DataFrame, reload: DataFrame) -> DataFrame:
    """Replace, per (measure_type, reporting_year) present in ``reload``, the existing facts."""
    return replace_partitions(existing, reload, ["measure_type", "reporting_year"])


def indicators_by_entity(centres: DataFrame, services: DataFrame, years) -> DataFrame:
    """Centre (OCC) and service (PSL) indicators in one list; ``reloaded`` marks the periods of ``years``."""
    unknown = F.lit(None).cast(MONEY_SUM)
    rows = centres.select(F.lit("OCC").alias("entity_type"), F.col("centre_code").alias("entity_code"), "period_id",
                          F.col("total_occ_cost").alias("cost"), unknown.alias("revenue"), unknown.alias("net_position"))
    rows = rows.union(services.select(F.lit("PSL"), "service_code", "period_id", "total_attributed_cost",
                                      "actual_revenue", "service_net_position"))
    return rows.withColumn("reloaded", F.col("period_id").isin(*[f"{year}-ANNUAL" for year in years]))


def view_facts(vm: ViewModel) -> DataFrame:
    return vm.facts.select(*FACT_COLUMNS)
