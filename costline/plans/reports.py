"""Report tables behind the management dashboards.

Each function takes indicator, allocation or fact tables plus a few filter
parameters and returns a DataFrame.  Reports work on month- or year-level
aggregates; windows without a partition appear only on tables bounded by the
number of centres, services or hierarchy nodes, never on facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.dates import period_year
from costline.functions.numbers import MONEY_SUM, ratio, times_rate
from costline.functions.text import blank_to_null, strip
from costline.operators.lookup import small_side
from costline.operators.topn import NOT_SPECIFIED, OTHER_LABEL, clean_label, top_n_with_others

ALL = "ALL"


def zero():
    return F.lit(0).cast(MONEY_SUM)


def msum(c):
    return F.sum(c).cast(MONEY_SUM)


def _zero_if_null_div(num, den, scale=100.0):
    return F.coalesce(ratio(num, den, scale), F.lit(0.0))


# ---- report views and labels ---------------------------------------------------------------------

def service_report_view(service_indicators: DataFrame, cost_objects: DataFrame) -> DataFrame:
    """Service indicators joined to service names and categories (services missing from the dimension drop)."""
    svc = small_side(cost_objects.where(F.col("object_kind") == "SERVICE").select(
        F.col("code").alias("__code"), F.col("name").alias("service_name"), F.col("name_en").alias("service_name_en"),
        F.col("class").alias("service_category"), F.col("class_detail").alias("service_category_en"),
        F.col("driver").alias("primary_driver")), source=cost_objects)
    j = service_indicators.join(svc, F.col("service_code") == F.col("__code"))
    return j.drop("__code").withColumn("year", period_year("period_id"))


REPORTING_VIEW_COLUMNS = ["service_code", "period_id", "year", "service_name", "service_name_en", "service_category",
                          "service_category_en", "primary_driver", "total_attributed_cost", "actual_revenue",
                          "service_net_position", "analytical_margin_pct"]


CENTRE_VIEW_COLUMNS = ["centre_code", "period_id", "year", "centre_name", "centre_name_en", "tier", "centre_type",
                       "total_direct_cost", "budget_direct", "allocated_ssc_cost", "total_occ_cost",
                       "cost_variance_abs", "cost_variance_pct", "overhead_share_pct", "top_cost_category_share",
                       "budget_consumption_ytd"]


def centre_report_view(centre_indicators: DataFrame, cost_objects: DataFrame) -> DataFrame:
    ctr = small_side(cost_objects.where(F.col("object_kind") == "CENTRE").select(
        F.col("code").alias("__code"), F.col("name").alias("centre_name"), F.col("name_en").alias("centre_name_en"),
        F.col("class").alias("tier"), F.col("class_detail").alias("centre_type")), source=cost_objects)
    return centre_indicators.join(ctr, F.col("centre_code") == F.col("__code")).drop("__code").withColumn(
        "year", period_year("period_id"))


def allocation_report_view(phase1: DataFrame, phase2: DataFrame, cost_objects: DataFrame) -> DataFrame:
    """Both phases' allocation detail with the names of source and receiver, in one shape.

    Rows whose source or receiver is missing from the dimension table are left out.  Phase 2 passes on
    what phase 1 gave, so the phases' totals are not to be added.
    """
    def named(kind: str, side: str) -> DataFrame:
        return small_side(cost_objects.where(F.col("object_kind") == kind).select(
            F.col("code").alias(f"{side}_code"), F.col("name").alias(f"{side}_name"),
            F.col("name_en").alias(f"{side}_name_en"), F.col("class").alias(f"{side}_class"),
            F.col("class_detail").alias(f"{side}_class_en")), source=cost_objects)

    def view(phase: int, detail: DataFrame, source: str, destination: str, receiver: str, costs: list) -> DataFrame:
        rows = detail.select(F.lit(phase).alias("phase"), F.col(source).alias("source_code"),
                             F.col(destination).alias("destination_code"), "period_id", "driver_code",
                             "allocation_pct", *[c.cast(MONEY_SUM).alias(n) for c, n in
                                                 zip(costs, ("direct_cost", "indirect_cost", "total_cost"))])
        joined = rows.join(named("CENTRE", "source"), "source_code").join(named(receiver, "destination"),
                                                                          "destination_code")
        category = [F.when(F.col("phase") == 2, F.col(c)) for c in ("destination_class", "destination_class_en")]
        return joined.select("phase", "source_code", "destination_code", "period_id", "driver_code", "allocation_pct",
                             "source_name", "source_name_en", "destination_name", "destination_name_en",
                             category[0].alias("service_category"), category[1].alias("service_category_en"),
                             "direct_cost", "indirect_cost", "total_cost")

    received = F.col("allocated_indirect_cost")
    return view(1, phase1, "source_ssc", "destination_occ", "CENTRE", [zero(), received, received]).unionByName(
        view(2, phase2, "source_occ", "destination_psl", "SERVICE",
             [F.col("direct_allocated_cost"), F.col("indirect_allocated_cost"), F.col("total_allocated_cost")]))


def phase2_report_view(phase2: DataFrame, cost_objects: DataFrame) -> DataFrame:
    svc = small_side(cost_objects.where(F.col("object_kind") == "SERVICE").select(
        F.col("code").alias("__code"), F.col("name").alias("service_name"), F.col("class").alias("service_category")),
        source=cost_objects)
    return phase2.join(svc, F.col("destination_psl") == F.col("__code")).drop("__code")


def revenue_fact_view(facts: DataFrame) -> DataFrame:
    """Every revenue fact of the extracts with its category, product and account labels."""
    return facts.where(F.col("measure_type") == "SERVICE_REVENUE").select(
        "fingerprint", "reporting_year", "period_id", "service_code", F.col("category_name").alias("service_category"),
        F.col("category_name_en").alias("service_category_en"), "service_name", "service_name_en",
        blank_to_null("account").alias("account"), "account_en", "amount_source", "source_currency", "amount_base")


def localize_labels(cost_objects: DataFrame, language: str = "en") -> DataFrame:
    """Display name and class in the chosen language, falling back to the base label."""
    def pick(en, base):
        return F.when(F.col(en).isNull() | (F.col(en) == ""), F.col(base)).otherwise(F.col(en))

    if language == "en":
        name = pick("name_en", "name")
        klass = F.when(F.col("object_kind") == "SERVICE", pick("class_detail", "class")).otherwise(F.col("class"))
    else:
        name, klass = F.col("name"), F.col("class")
    return cost_objects.select("code", "object_kind", name.alias("display_name"), klass.alias("display_class"))


def filter_options(view: DataFrame, category: str = "Terminaux") -> DataFrame:
    """Sorted distinct values for report filters: years, periods, categories, services of a category."""
    parts = [
        view.select(F.lit("YEAR").alias("option_kind"), F.col("year").cast("string").alias("value")),
        view.select(F.lit("PERIOD").alias("option_kind"), F.col("period_id").alias("value")),
        view.select(F.lit("CATEGORY").alias("option_kind"), F.col("service_category").alias("value")),
        view.where(F.col("service_category") == category).select(F.lit("SERVICE").alias("option_kind"),
                                                                  F.col("service_name").alias("value")),
    ]
    opts = parts[0]
    for p in parts[1:]:
        opts = opts.unionByName(p)
    opts = opts.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("option_kind").orderBy("value")
    return opts.withColumn("position", F.row_number().over(w).cast("int"))


# ---- summaries -----------------------------------------------------------------------------------

def _in_year(df: DataFrame, year, period_id: str | None = None) -> DataFrame:
    out = df.where(F.col("year") == year) if year not in (None, ALL) else df
    if period_id:
        out = out.where(F.col("period_id") == period_id)
    return out


def service_summary(view: DataFrame, year=2024, period_id: str | None = None) -> DataFrame:
    """One row per service for a year: seven sums and four ratios recomputed from them."""
    rows = _in_year(view, year, period_id)
    g = rows.groupBy("service_code").agg(
        F.first("service_name", ignorenulls=True).alias("service_name"),
        F.first("service_category", ignorenulls=True).alias("service_category"),
        F.first("primary_driver", ignorenulls=True).alias("primary_driver"),
        *[msum(c).alias(c) for c in ("direct_allocated_cost", "indirect_allocated_cost", "total_attributed_cost",
                                      "actual_revenue", "budgeted_revenue", "activity_volume",
                                      "service_net_position")])
    return g.select(
        "*",
        ratio("service_net_position", "actual_revenue", 100.0).alias("analytical_margin_pct"),
        ratio("actual_revenue", "total_attributed_cost").alias("cost_recovery_ratio"),
        ratio(F.col("actual_revenue") - F.col("budgeted_revenue"), "budgeted_revenue", 100.0)
        .alias("revenue_variance_pct"),
        ratio("total_attributed_cost", "activity_volume").alias("cost_efficiency_index"))


def centre_summary(centre_indicators: DataFrame, cost_objects: DataFrame, year=2024) -> DataFrame:
    """One row per known centre for a year: five sums, variance, overhead share and a plain consumption ratio."""
    rows = _in_year(centre_report_view(centre_indicators, cost_objects), year)
    g = rows.groupBy("centre_code").agg(
        F.first("centre_name").alias("centre_name"), F.first("tier").alias("tier"),
        F.first("centre_type").alias("centre_type"),
        *[msum(c).alias(c) for c in ("total_direct_cost", "allocated_ssc_cost", "total_occ_cost", "budget_direct",
                                      "cost_variance_abs")])
    return g.select("*", ratio("cost_variance_abs", "budget_direct", 100.0).alias("cost_variance_pct"),
                    ratio("allocated_ssc_cost", "total_occ_cost", 100.0).alias("overhead_share_pct"),
                    ratio("total_direct_cost", "budget_direct").alias("budget_consumption_ytd"))


def executive_totals(view: DataFrame, year=2024, category: str = ALL, service: str = ALL) -> DataFrame:
    """One row of headline figures for a year (zeros when the selection is empty)."""
    rows = _in_year(view, year)
    if category != ALL:
        rows = rows.where(F.col("service_category") == category)
    if service != ALL:
        rows = rows.where(F.col("service_name") == service)
    neg = (F.col("direct_allocated_cost") < 0) | (F.col("indirect_allocated_cost") < 0) | (
        F.col("total_attributed_cost") < 0)
    g = rows.agg(F.coalesce(msum("actual_revenue"), zero()).alias("revenue"),
                 F.coalesce(msum("direct_allocated_cost"), zero()).alias("direct_cost"),
                 F.coalesce(msum("indirect_allocated_cost"), zero()).alias("indirect_cost"),
                 F.coalesce(msum("total_attributed_cost"), zero()).alias("total_cost"),
                 F.count_distinct("service_code").alias("service_count"),
                 F.coalesce(F.bool_or(F.coalesce(neg, F.lit(False))), F.lit(False)).alias("has_negative_cost"))
    net = (F.col("revenue") - F.col("total_cost")).cast(MONEY_SUM)
    return g.select("revenue", "direct_cost", "indirect_cost", "total_cost", net.alias("net"),
                    _zero_if_null_div(net, "revenue").alias("margin_pct"), "service_count", "has_negative_cost")


def profit_waterfall(totals: DataFrame) -> DataFrame:
    """Four steps from revenue to net result."""
    steps = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("revenue").alias("label"), F.col("revenue").alias("amount")),
        F.struct(F.lit(2).alias("step"), F.lit("direct_cost").alias("label"),
                 (-F.col("direct_cost")).cast(MONEY_SUM).alias("amount")),
        F.struct(F.lit(3).alias("step"), F.lit("indirect_cost").alias("label"),
                 (-F.col("indirect_cost")).cast(MONEY_SUM).alias("amount")),
        F.struct(F.lit(4).alias("step"), F.lit("net").alias("label"), F.col("net").alias("amount")))
    return totals.select(F.explode(steps).alias("s")).select(F.col("s.step").cast("int").alias("step"), "s.label",
                                                              F.col("s.amount").cast(MONEY_SUM).alias("amount"))


def trailing_periods(view: DataFrame, category: str = ALL, service: str = ALL, periods: int = 12) -> DataFrame:
    """Six series over the last ``periods`` periods present in the selection."""
    rows = view
    if category != ALL:
        rows = rows.where(F.col("service_category") == category)
    if service != ALL:
        rows = rows.where(F.col("service_name") == service)
    g = rows.groupBy("period_id").agg(F.coalesce(msum("actual_revenue"), zero()).alias("revenue"),
                                      F.coalesce(msum("direct_allocated_cost"), zero()).alias("direct_cost"),
                                      F.coalesce(msum("indirect_allocated_cost"), zero()).alias("indirect_cost"),
                                      F.coalesce(msum("total_attributed_cost"), zero()).alias("total_cost"))
    last = g.orderBy(F.col("period_id").desc()).limit(periods)
    net = (F.col("revenue") - F.col("total_cost")).cast(MONEY_SUM)
    return last.select("period_id", "revenue", "direct_cost", "indirect_cost", "total_cost", net.alias("net"),
                       _zero_if_null_div(net, "revenue").alias("margin_pct"))


def top_services(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` services with most revenue (NULL last, ties by code)."""
    w = Window.orderBy(F.col("actual_revenue").desc_nulls_last(), F.col("service_code").asc())
    ranked = summary.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("rank", "service_code", "service_name", "actual_revenue")


def net_result_matrix(summary: DataFrame) -> DataFrame:
    """Category subtotals in name order, their services by net result, then a grand total."""
    s = summary.select("service_category", "service_name", F.coalesce("actual_revenue", zero()).alias("revenue"),
                       F.coalesce("direct_allocated_cost", zero()).alias("direct_cost"),
                       F.coalesce("indirect_allocated_cost", zero()).alias("indirect_cost"),
                       F.coalesce("service_net_position", zero()).alias("net"),
                       F.col("analytical_margin_pct").alias("margin_pct"))
    services = s.select(F.lit("SERVICE").alias("row_kind"), "service_category", "service_name", "revenue",
                        "direct_cost", "indirect_cost", "net", "margin_pct", F.lit(1).alias("__o"))
    cats = s.groupBy("service_category").agg(msum("revenue").alias("revenue"), msum("direct_cost").alias("direct_cost"),
                                             msum("indirect_cost").alias("indirect_cost"), msum("net").alias("net"))
    cats = cats.select(F.lit("CATEGORY").alias("row_kind"), "service_category",
                       F.lit(None).cast("string").alias("service_name"), "revenue", "direct_cost", "indirect_cost",
                       "net", _zero_if_null_div("net", "revenue").alias("margin_pct"), F.lit(0).alias("__o"))
    total = s.agg(msum("revenue").alias("revenue"), msum("direct_cost").alias("direct_cost"),
                  msum("indirect_cost").alias("indirect_cost"), msum("net").alias("net"), F.count(F.lit(1)).alias("n"))
    total = total.where(F.col("n") > 0).select(
        F.lit("TOTAL").alias("row_kind"), F.lit(None).cast("string").alias("service_category"),
        F.lit(None).cast("string").alias("service_name"), "revenue", "direct_cost", "indirect_cost", "net",
        _zero_if_null_div("net", "revenue").alias("margin_pct"), F.lit(2).alias("__o"))
    rows = cats.unionByName(services).unionByName(total)
    # One row per service and category: a window over the whole matrix is service-sized.
    w = Window.orderBy(F.when(F.col("row_kind") == "TOTAL", 1).otherwise(0), F.col("service_category").asc(),
                       F.col("__o"), F.col("net").desc(), F.col("service_name").asc())
    return rows.withColumn("position", F.row_number().over(w).cast("int")).select(
        "position", "row_kind", "service_category", "service_name", "revenue", "direct_cost", "indirect_cost", "net",
        "margin_pct")


def centre_shares(centre_indicators: DataFrame, year=2024) -> DataFrame:
    """Each centre's total, period count, mean and share of all centres' cost, ranked."""
    rows = centre_indicators.withColumn("year", period_year("period_id"))
    rows = _in_year(rows, year)
    g = rows.groupBy("centre_code").agg(msum("total_occ_cost").alias("total"), F.count(F.lit(1)).alias("periods"))
    everything = Window.partitionBy()
    grand = F.sum("total").over(everything)
    out = g.select("centre_code", "total", "periods", ratio("total", "periods").alias("mean"),
                   _zero_if_null_div(F.col("total"), grand).alias("share_pct"))
    w = Window.orderBy(F.col("total").desc(), F.col("centre_code").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "centre_code", "total",
                                                                             "periods", "mean", "share_pct")


def charge_split(summary: DataFrame) -> DataFrame:
    """Direct and received indirect cost per centre in long form, with kind totals and shares."""
    long = summary.select("centre_code", F.explode(F.array(
        F.struct(F.lit("direct").alias("cost_kind"), F.coalesce("total_direct_cost", zero()).alias("amount")),
        F.struct(F.lit("indirect").alias("cost_kind"), F.coalesce("allocated_ssc_cost", zero()).alias("amount"))
    )).alias("k")).select("centre_code", "k.cost_kind", F.col("k.amount").cast(MONEY_SUM).alias("amount"))
    by_kind = Window.partitionBy("cost_kind")
    # The summary has one row per centre, so these windows are centre-sized.
    everything = Window.partitionBy()
    long = long.withColumn("kind_total", F.sum("amount").over(by_kind).cast(MONEY_SUM)).withColumn(
        "centre_count", F.count(F.lit(1)).over(by_kind).cast("bigint"))
    # Summing the amounts of kinds whose total is positive gives the sum of the positive kind totals.
    positive = F.sum(F.when(F.col("kind_total") > 0, F.col("amount")).otherwise(F.lit(0))).over(everything)
    share = F.when((F.col("kind_total") > 0) & (positive != 0),
                   F.col("kind_total").cast("double") / positive.cast("double") * 100.0)
    return long.withColumn("share_pct", share).select("centre_code", "cost_kind", "amount", "kind_total",
                                                      "centre_count", "share_pct")


def budget_vs_actual(summary: DataFrame) -> DataFrame:
    """Actual, budget, variance and consumption per centre in long form."""
    actual = F.col("total_direct_cost").cast("double")
    budget = F.coalesce(F.col("budget_direct"), zero()).cast("double")
    everything = Window.partitionBy()
    any_budget = F.max(F.col("budget_direct").isNotNull().cast("int")).over(everything) == 1
    rows = summary.select("centre_code", actual.alias("a"), budget.alias("b"), any_budget.alias("any_budget"))
    ms = F.array(
        F.struct(F.lit("actual").alias("measure"), F.col("a").alias("value"), F.lit(True).alias("show")),
        F.struct(F.lit("budget").alias("measure"), F.col("b").alias("value"), F.col("any_budget").alias("show")),
        F.struct(F.lit("variance").alias("measure"), (F.col("a") - F.col("b")).alias("value"),
                 F.col("any_budget").alias("show")),
        F.struct(F.lit("consumption").alias("measure"),
                 F.when(F.col("b") != 0, F.col("a") / F.col("b")).otherwise(F.lit(0.0)).alias("value"),
                 F.col("any_budget").alias("show")))
    return rows.select("centre_code", F.explode(ms).alias("m")).where(F.col("m.show")).select(
        "centre_code", "m.measure", "m.value")


def allocation_mix(summary: DataFrame) -> DataFrame:
    """Direct and indirect cost per service with their percent of total and their category sum."""
    long = summary.select("service_code", "service_category", "total_attributed_cost", F.explode(F.array(
        F.struct(F.lit("direct").alias("cost_kind"), F.col("direct_allocated_cost").alias("amount")),
        F.struct(F.lit("indirect").alias("cost_kind"), F.col("indirect_allocated_cost").alias("amount")))).alias("k"))
    long = long.select("service_code", "service_category", "k.cost_kind", F.col("k.amount").cast(MONEY_SUM)
                       .alias("amount"), "total_attributed_cost")
    w = Window.partitionBy("service_category", "cost_kind")
    return long.select("service_code", "service_category", "cost_kind", "amount",
                       ratio("amount", "total_attributed_cost", 100.0).alias("pct"),
                       F.sum("amount").over(w).cast(MONEY_SUM).alias("category_amount"))


def allocation_flows(phase2: DataFrame, cost_objects: DataFrame, year=2024, root: str = "All costs") -> DataFrame:
    """Weighted edges root -> centre -> service category -> service name, nodes keyed by (level, label)."""
    rows = phase2_report_view(phase2, cost_objects).where(period_year("period_id") == year)
    e1 = rows.groupBy("source_occ").agg(msum("total_allocated_cost").alias("value")).select(
        F.lit(0).alias("source_level"), F.lit(root).alias("source_label"), F.lit(1).alias("target_level"),
        F.col("source_occ").alias("target_label"), "value")
    e2 = rows.groupBy("source_occ", "service_category").agg(msum("total_allocated_cost").alias("value")).select(
        F.lit(1).alias("source_level"), F.col("source_occ").alias("source_label"), F.lit(2).alias("target_level"),
        F.col("service_category").alias("target_label"), "value")
    e3 = rows.groupBy("service_category", "service_name").agg(msum("total_allocated_cost").alias("value")).select(
        F.lit(2).alias("source_level"), F.col("service_category").alias("source_label"), F.lit(3).alias("target_level"),
        F.col("service_name").alias("target_label"), "value")
    return e1.unionByName(e2).unionByName(e3)


def decomposition_flows(rows: DataFrame, level1: str = "service_category", level2: str = "service_name",
                        measure: str = "amount_base", root: str = "Revenue") -> DataFrame:
    """Edges root -> level 1 -> level 2 for any measure; widths floored at zero, signed values kept."""
    r = rows.select(clean_label(level1).alias("l1"), clean_label(level2).alias("l2"), F.col(measure).alias("v"))
    e1 = r.groupBy("l1").agg(msum("v").alias("signed_value")).select(
        F.lit(0).alias("source_level"), F.lit(root).alias("source_label"), F.lit(1).alias("target_level"),
        F.col("l1").alias("target_label"), "signed_value")
    e2 = r.groupBy("l1", "l2").agg(msum("v").alias("signed_value")).select(
        F.lit(1).alias("source_level"), F.col("l1").alias("source_label"), F.lit(2).alias("target_level"),
        F.col("l2").alias("target_label"), "signed_value")
    out = e1.unionByName(e2)
    return out.withColumn("width", F.greatest(F.col("signed_value"), zero()).cast(MONEY_SUM))


def family_breakdown(facts: DataFrame, year=2024, family: str = ALL) -> DataFrame:
    """Centre cost facts by family and subfamily, for one year (or ALL) and one family (or ALL)."""
    rows = facts.where((F.col("measure_type") == "COST_CENTRE_COST") & (strip("family") != ""))
    if year != ALL:
        rows = rows.where(F.col("reporting_year") == year)
    if family != ALL:
        rows = rows.where(F.col("family") == family)
    sub = F.when(strip("subfamily") == "", F.lit(NOT_SPECIFIED)).otherwise(F.col("subfamily"))
    return rows.groupBy("family", sub.alias("subfamily")).agg(msum("amount_base").alias("amount"),
                                                              F.count(F.lit(1)).alias("facts"))


# ---- revenue reports (extract path) --------------------------------------------------------------

def _select_revenue(revenue: DataFrame, year=2024, category: str = ALL, service: str = ALL) -> DataFrame:
    rows = revenue if year == ALL else revenue.where(F.col("reporting_year") == year)
    if category != ALL:
        rows = rows.where(F.col("service_category") == category)
    if service != ALL:
        rows = rows.where(F.col("service_name") == service)
    return rows


def revenue_by_category(revenue: DataFrame, year=2024) -> DataFrame:
    g = _select_revenue(revenue, year).groupBy("service_category").agg(msum("amount_base").alias("revenue"))
    return g.where(F.col("revenue") > 0)


def product_mix(revenue: DataFrame, year=2024) -> DataFrame:
    g = _select_revenue(revenue, year).groupBy("service_category", "service_name").agg(
        msum("amount_base").alias("revenue"))
    w = Window.partitionBy("service_category")
    g = g.withColumn("category_revenue", F.sum("revenue").over(w).cast(MONEY_SUM))
    return g.withColumn("share_pct", ratio("revenue", "category_revenue", 100.0))


def revenue_totals(revenue: DataFrame, service_indicators: DataFrame, year=2024, category: str = ALL,
                   service: str = ALL) -> DataFrame:
    """Revenue of the selection, cost of only the selected services, net and service count."""
    sel = _select_revenue(revenue, year, category, service)
    head = sel.agg(msum("amount_base").alias("revenue"), F.count_distinct("service_code").alias("services"),
                   F.count(F.lit(1)).alias("__n"))
    chosen = sel.select("service_code").distinct()
    costs = service_indicators if year == ALL else service_indicators.where(period_year("period_id") == year)
    cost_rows = costs.join(chosen, "service_code", "left_semi")
    cost = cost_rows.agg(F.coalesce(msum("total_attributed_cost"), zero()).alias("cost"))
    both = head.unionByName(cost, allowMissingColumns=True).agg(
        F.max("revenue").alias("revenue"), F.max("cost").alias("cost"), F.max("services").alias("services"),
        F.max("__n").alias("__n"))
    return both.where(F.col("__n") > 0).select(
        "revenue", "cost", (F.col("revenue") - F.col("cost")).cast(MONEY_SUM).alias("net"), "services")


def top_labels(revenue: DataFrame, year=2024, label: str = "service_name", n: int = 5) -> DataFrame:
    """Top ``n`` revenue members by label plus a remainder row."""
    rows = _select_revenue(revenue, year).select(clean_label(label).alias("label"), "amount_base")
    totals = rows.groupBy("label").agg(msum("amount_base").alias("value"))
    return top_n_with_others(totals, [], "label", "value", n).select("rank", "label", "value", "is_other")


HIERARCHY_LEVELS = ("service_category", "service_name", "account")


def revenue_hierarchy(revenue: DataFrame, year=2024, n: int = 5, root: str = "Revenue", by: tuple = ()) -> DataFrame:
    """Revenue tree root -> category -> product -> account, N children per parent plus a remainder.

    With ``by`` (e.g. the year column), one tree is built per value of those columns.
    """
    spark = revenue.sparkSession
    rows = revenue if year == ALL else revenue.where(F.col("reporting_year") == year)
    leaves = rows.select(*by, *[clean_label(c).alias(c) for c in HIERARCHY_LEVELS], "amount_base")
    leaf = leaves.groupBy(*by, *HIERARCHY_LEVELS).agg(msum("amount_base").alias("value"))
    by = list(by)
    nodes = []
    kept_parents = None
    for depth, lvl in enumerate(HIERARCHY_LEVELS):
        parents = list(HIERARCHY_LEVELS[:depth])
        totals = leaf.groupBy(*by, *parents, lvl).agg(msum("value").alias("value"))
        if kept_parents is not None:
            totals = totals.join(kept_parents, by + parents, "left_semi")
        chosen = top_n_with_others(totals, by + parents, lvl, "value", n)
        path = F.array(F.lit(root), *[F.col(p) for p in parents], F.col(lvl))
        is_leaf = F.col("is_other") | F.lit(depth == len(HIERARCHY_LEVELS) - 1)
        nodes.append(chosen.select(*by, path.alias("path"), F.lit(depth + 1).alias("level"), F.col(lvl).alias("label"),
                                   "value", "is_other", is_leaf.alias("is_leaf")))
        kept_parents = chosen.where(~F.col("is_other")).select(*by, *parents, lvl)
    # Without ``by`` a global aggregate always yields one row, so empty input still gets a zero root.
    total = (leaf.groupBy(*by) if by else leaf).agg(F.coalesce(msum("value"), zero()).alias("value"))
    root_row = total.select(*by, F.array(F.lit(root)).alias("path"), F.lit(0).alias("level"), F.lit(root).alias("label"),
                            F.col("value").cast(MONEY_SUM).alias("value"), F.lit(False).alias("is_other"),
                            F.lit(False).alias("is_leaf"))
    out = root_row
    for part in nodes:
        out = out.unionByName(part)
    return out.withColumn("level", F.col("level").cast("int"))


def hierarchy_nodes(tree: DataFrame, selected: str = "Revenue / Terminaux") -> DataFrame:
    """Tree nodes with path ids, parents, depth, signed and floored values and a selection mark."""
    node_id = F.array_join("path", " / ")
    size = F.size("path")
    parent = F.when(size > 1, F.array_join(F.slice("path", 1, size - 1), " / ")).otherwise(F.lit(""))
    n = tree.select(node_id.alias("id"), "label", parent.alias("parent"), (size - 1).cast("int").alias("depth"),
                    F.col("value").alias("signed_value"),
                    F.greatest(F.col("value"), zero()).cast(MONEY_SUM).alias("value"))
    s = F.lit(selected)
    related = (F.col("id") == s) | s.startswith(F.concat(F.col("id"), F.lit(" / "))) | F.col("id").startswith(
        F.concat(s, F.lit(" / ")))
    # The tree has at most 1 + N + N^2 + N^3 nodes plus remainders; a window over it is tree-sized.
    everything = Window.partitionBy()
    found = F.max((F.col("id") == s).cast("int")).over(everything) == 1
    return n.withColumn("is_active", F.when(found, related).otherwise(F.lit(True)))


def reconcile_totals(revenue: DataFrame, service_indicators: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per year: revenue facts total, revenue tree root and indicator revenue, and whether they agree."""
    kpi = revenue.groupBy("reporting_year").agg(msum("amount_base").alias("kpi_revenue"))
    tree = revenue_hierarchy(revenue, ALL, by=("reporting_year",)).where(F.col("level") == 0).select(
        "reporting_year", F.col("value").alias("tree_revenue"))
    ind = service_indicators.groupBy(period_year("period_id").alias("reporting_year")).agg(
        msum("actual_revenue").alias("indicator_revenue"))
    j = kpi.join(tree, "reporting_year", "left").join(ind, "reporting_year", "left")
    tol = F.lit(tolerance).cast("decimal(10,4)")
    agrees = (F.abs(F.col("kpi_revenue") - F.coalesce("tree_revenue", zero())) <= tol) & (
        F.abs(F.col("kpi_revenue") - F.coalesce("indicator_revenue", zero())) <= tol)
    return j.select("reporting_year", "kpi_revenue", "tree_revenue", "indicator_revenue",
                    (F.col("kpi_revenue") - F.col("tree_revenue")).cast(MONEY_SUM).alias("difference"),
                    F.coalesce(agrees, F.lit(False)).alias("agrees"))


# ---- trends (ledger path) ------------------------------------------------------------------------

def annual_trend(view: DataFrame, dimension: str = "service_category", measure: str = "service_net_position",
                 year=2024, period: str = ALL, n: int = 6) -> DataFrame:
    """Yearly totals by member up to a year; one top-N set for the whole window, the rest as a remainder."""
    rows = view.where(F.col("year") <= year)
    if period != ALL:
        rows = rows.where(F.col("period_id").endswith("-" + period[-2:]))
    rows = rows.select(F.col("year").alias("reporting_year"), clean_label(dimension).alias("member"),
                       F.col(measure).alias("v"))
    totals = rows.groupBy("member").agg(msum("v").alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col("member").asc()).limit(n).select(F.col("member").alias("__m"))
    j = rows.join(F.broadcast(top), F.col("member") == F.col("__m"), "left")
    is_other = F.col("__m").isNull()
    label = F.when(is_other, F.lit(OTHER_LABEL)).otherwise(F.col("member"))
    return j.groupBy("reporting_year", label.alias("member"), is_other.alias("is_other")).agg(
        msum("v").alias("value"))


def trend_pivot(trend: DataFrame) -> DataFrame:
    """Complete year x member grid of a trend, gaps as 0, stacked values floored at 0, signed year totals."""
    by_member = trend.groupBy("reporting_year", "member").agg(msum("value").alias("value"))
    # A trend has a few members and years; their sets fit in one row.
    seen = by_member.agg(F.collect_set("reporting_year").alias("years"), F.collect_set("member").alias("members"))
    grid = seen.select(F.explode("years").alias("reporting_year"), "members").select(
        "reporting_year", F.explode("members").alias("member"))
    filled = grid.join(by_member, ["reporting_year", "member"], "left").withColumn(
        "value", F.coalesce("value", zero()))
    w = Window.partitionBy("reporting_year")
    return filled.select("reporting_year", "member", "value",
                         F.greatest(F.col("value"), zero()).cast(MONEY_SUM).alias("stacked_value"),
                         F.sum("value").over(w).cast(MONEY_SUM).alias("year_total"))


def trend_summary(view: DataFrame) -> DataFrame:
    """Total, yearly mean, first-to-last change and best and worst year for net result and charges."""
    yearly = view.groupBy(F.col("year").alias("y")).agg(msum("service_net_position").alias("net_result"),
                                                        msum("total_attributed_cost").alias("charges"))
    long = yearly.select("y", F.explode(F.array(
        F.struct(F.lit("net_result").alias("measure"), F.col("net_result").alias("v")),
        F.struct(F.lit("charges").alias("measure"), F.col("charges").alias("v")))).alias("m")).select(
        "y", "m.measure", "m.v")
    g = long.groupBy("measure").agg(
        msum("v").alias("total"), F.count(F.lit(1)).alias("years"), F.min("y").alias("first_year"),
        F.max("y").alias("last_year"),
        F.min_by("v", "y").alias("first_value"), F.max_by("v", "y").alias("last_value"),
        F.min_by("y", F.struct(-F.col("v"), F.col("y"))).alias("hi_year"),
        F.min_by("y", F.struct(F.col("v"), F.col("y"))).alias("lo_year"))
    variation = F.when(F.col("first_value") == 0, F.lit(0.0)).otherwise(
        (F.col("last_value") - F.col("first_value")).cast("double") / F.abs(F.col("first_value").cast("double")) * 100.0)
    is_net = F.col("measure") == "net_result"
    return g.select("measure", "total", ratio("total", "years").alias("yearly_mean"),
                    F.col("first_year").cast("int").alias("first_year"),
                    F.col("last_year").cast("int").alias("last_year"), variation.alias("variation_pct"),
                    F.when(is_net, F.col("hi_year")).otherwise(F.col("lo_year")).cast("int").alias("best_year"),
                    F.when(is_net, F.col("lo_year")).otherwise(F.col("hi_year")).cast("int").alias("worst_year"))


def display_summary(summary: DataFrame, rate, display_currency: str) -> DataFrame:
    """A service summary's money columns in a display currency at one rate; ratios unchanged."""
    r = F.lit(str(rate)).cast("decimal(18,10)")
    return summary.select("service_code", F.lit(display_currency).alias("display_currency"),
                          r.alias("display_rate"),
                          *[times_rate(c, r).alias(c)
                            for c in ("actual_revenue", "total_attributed_cost", "service_net_position")],
                          "analytical_margin_pct")


def recent_activity(batches: DataFrame, issues: DataFrame, n_batches: int = 20, n_issues: int = 100) -> DataFrame:
    """The latest load batches and data-quality issues, newest first, as one operations list.

    ``batches``: (source, reference, at, status, rows_loaded, rows_rejected);
    ``issues``: (source, reference, at, issue_type, severity).  The limits are the report's size.
    """
    b = batches.orderBy(F.col("at").desc_nulls_last(), "source", "reference").limit(n_batches).select(
        F.lit("BATCH").alias("activity_kind"), "source", "reference", "at", F.col("status").alias("detail"),
        F.col("rows_loaded").cast("bigint").alias("rows_loaded"), F.col("rows_rejected").cast("bigint")
        .alias("rows_rejected"))
    i = issues.orderBy(F.col("at").desc_nulls_last(), "source", "reference").limit(n_issues).select(
        F.lit("ISSUE").alias("activity_kind"), "source", "reference", "at",
        F.concat_ws(":", "severity", "issue_type").alias("detail"), F.lit(None).cast("bigint").alias("rows_loaded"),
        F.lit(None).cast("bigint").alias("rows_rejected"))
    return b.unionByName(i)
