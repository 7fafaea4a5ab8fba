"""Cost aggregation and two-phase allocation.

Phase 1 spreads each shared service centre's (SSC) monthly cost over
operational centres (OCC); phase 2 spreads each OCC's direct and received cost
over service lines (PSL).  Percentages are taken as exact fractions and each
allocated amount is rounded to 4 decimals.

Facts are aggregated to (centre, category, month) first; everything after
that works on these small aggregates, so allocation never touches the facts
again and hot centres are absorbed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.numbers import MONEY_SUM, PCT, apply_fraction, money_sum, ratio
from costline.operators.lookup import small_side

def zero():
    return F.lit(0).cast(MONEY_SUM)


def centre_classes(cost_objects: DataFrame) -> DataFrame:
    return cost_objects.where(F.col("object_kind") == "CENTRE").select(F.col("code").alias("__centre"),
                                                                       F.col("class").alias("tier"))


def category_classes(cost_objects: DataFrame) -> DataFrame:
    return cost_objects.where(F.col("object_kind") == "CATEGORY").select(F.col("code").alias("__category"),
                                                                         F.col("class").alias("category_type"))


def totals_by_target(rows: DataFrame, *outcomes: str) -> DataFrame:
    """Posted rows of the given outcomes summed per centre, service, category and month."""
    return (rows.where(F.col("outcome").isin(*outcomes))
            .groupBy("outcome", "centre_code", "service_code", "category_code", "period_id")
            .agg(money_sum("amount_base").alias("amount_base")))


def cost_by_centre_category(posting: DataFrame, cost_objects: DataFrame) -> DataFrame:
    """ACTUAL facts summed per (centre, category, month), tagged with centre tier and category type.

    Tier and type are NULL for codes missing from the dimension table.
    """
    sums = (posting.where(F.col("outcome") == "ACTUAL")
            .groupBy("centre_code", "category_code", "period_id")
            .agg(money_sum("amount_base").alias("amount")))
    sums = sums.join(small_side(centre_classes(cost_objects), source=cost_objects), F.col("centre_code") == F.col("__centre"), "left")
    sums = sums.join(small_side(category_classes(cost_objects), source=cost_objects), F.col("category_code") == F.col("__category"), "left")
    return sums.drop("__centre", "__category")


def centre_direct_costs(costs: DataFrame) -> DataFrame:
    """Direct-cost categories on operational centres, per centre and month."""
    return (costs.where((F.col("tier") == "OCC") & (F.col("category_type") == "DIRECT_COST"))
            .groupBy("centre_code", "period_id").agg(money_sum("amount").alias("total_direct_cost")))


def shared_service_costs(costs: DataFrame) -> DataFrame:
    """All categories on shared service centres, per centre and month."""
    return (costs.where(F.col("tier") == "SSC")
            .groupBy(F.col("centre_code").alias("ssc_code"), "period_id").agg(money_sum("amount").alias("ssc_cost")))


def top_category_share(costs: DataFrame) -> DataFrame:
    """Largest category's share of an operational centre's monthly cost, all categories included."""
    occ = costs.where(F.col("tier") == "OCC")
    per_cat = occ.groupBy("centre_code", "period_id", "category_code").agg(F.sum("amount").alias("cat"))
    agg = per_cat.groupBy("centre_code", "period_id").agg(F.max("cat").alias("top"), F.sum("cat").alias("total"))
    share = F.when(F.col("total").cast("double") != 0,
                   F.col("top").cast("double") / F.col("total").cast("double") * 100.0)
    return agg.select("centre_code", "period_id", share.alias("top_cost_category_share"))


def centre_budgets(budgets: DataFrame, cost_objects: DataFrame) -> DataFrame:
    """Loaded direct-cost budgets of operational centres, per centre and month."""
    b = budgets.where(F.col("outcome") == "COST_BUDGET")
    b = b.join(small_side(centre_classes(cost_objects), source=cost_objects), F.col("centre_code") == F.col("__centre"))
    b = b.join(small_side(category_classes(cost_objects), source=cost_objects), F.col("category_code") == F.col("__category"))
    return (b.where((F.col("tier") == "OCC") & (F.col("category_type") == "DIRECT_COST"))
            .groupBy("centre_code", "period_id").agg(money_sum("amount_base").alias("budget_direct")))


def allocation_rules_of(allocation_rules: DataFrame, phase: int) -> DataFrame:
    """Distinct rules of one phase (repeated rows are copies)."""
    return allocation_rules.where(F.col("phase") == phase).select(
        "source_code", "destination_code", "driver_code", F.col("allocation_pct").cast(PCT).alias("allocation_pct")
    ).distinct()


def validate_allocation_rules(allocation_rules: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Percent total per (phase, source); a run is allowed only when every source is within tolerance of 100."""
    rules = allocation_rules.select("phase", "source_code", "destination_code", "driver_code",
                                    F.col("allocation_pct").cast(PCT).alias("allocation_pct")).distinct()
    totals = rules.groupBy("phase", "source_code").agg(F.sum("allocation_pct").cast("decimal(12,4)").alias("total_pct"))
    passes = F.abs(F.col("total_pct") - F.lit(100)) <= F.lit(tolerance)
    # The rule table holds one row per allocation source; a global window over it is rule-sized.
    everything = Window.partitionBy()
    return totals.withColumn("passes", passes).withColumn("run_allowed", F.min(F.col("passes").cast("int"))
                                                          .over(everything) == 1)


def allocate_shared_costs(ssc_costs: DataFrame, allocation_rules: DataFrame) -> DataFrame:
    """Phase 1 detail: one row per rule and month with the SSC's cost times the rule's fraction."""
    rules = small_side(allocation_rules_of(allocation_rules, 1), source=allocation_rules)
    j = ssc_costs.join(rules, F.col("ssc_code") == F.col("source_code"))
    return j.select(F.col("source_code").alias("source_ssc"), F.col("destination_code").alias("destination_occ"),
                    "period_id", "driver_code", "allocation_pct", F.col("ssc_cost").alias("source_ssc_cost"),
                    apply_fraction("ssc_cost", "allocation_pct").alias("allocated_indirect_cost"),
                    F.lit("GBP").alias("currency_code"))


def centre_overhead(phase1: DataFrame) -> DataFrame:
    return phase1.groupBy(F.col("destination_occ").alias("centre_code"), "period_id").agg(
        money_sum("allocated_indirect_cost").alias("allocated_ssc_cost"))


def centre_periods(direct: DataFrame, budgets: DataFrame) -> DataFrame:
    """Union of centre months with direct cost or budget; missing values stay NULL."""
    return direct.join(budgets, ["centre_code", "period_id"], "full_outer")


def allocate_to_services(direct: DataFrame, budgets: DataFrame, overhead: DataFrame,
                         allocation_rules: DataFrame) -> DataFrame:
    """Phase 2 detail: each centre month's direct and received cost spread over services."""
    periods = centre_periods(direct, budgets).join(overhead, ["centre_code", "period_id"], "left")
    periods = periods.select("centre_code", "period_id",
                             F.coalesce("total_direct_cost", zero()).alias("direct"),
                             F.coalesce("allocated_ssc_cost", zero()).alias("overhead"))
    rules = small_side(allocation_rules_of(allocation_rules, 2), source=allocation_rules)
    j = periods.join(rules, F.col("centre_code") == F.col("source_code"))
    d = apply_fraction("direct", "allocation_pct")
    i = apply_fraction("overhead", "allocation_pct")
    return j.select(F.col("source_code").alias("source_occ"), F.col("destination_code").alias("destination_psl"),
                    "period_id", "driver_code", "allocation_pct", d.alias("direct_allocated_cost"),
                    i.alias("indirect_allocated_cost"), (d + i).cast(MONEY_SUM).alias("total_allocated_cost"),
                    F.lit("GBP").alias("currency_code"))


def service_costs(phase2: DataFrame) -> DataFrame:
    return phase2.groupBy(F.col("destination_psl").alias("service_code"), "period_id").agg(
        money_sum("direct_allocated_cost").alias("direct_allocated_cost"),
        money_sum("indirect_allocated_cost").alias("indirect_allocated_cost"),
        money_sum("total_allocated_cost").alias("total_attributed_cost"))


def service_cost_origins(phase1: DataFrame, phase2: DataFrame, services: DataFrame) -> DataFrame:
    """Each service's monthly cost by the centre where it arose and the operational centre it came through."""
    direct = phase2.select(F.col("source_occ").alias("origin_centre"), F.col("source_occ").alias("via_centre"),
                           F.col("destination_psl").alias("service_code"), "period_id",
                           F.col("direct_allocated_cost").alias("amount"))
    received = phase1.select(F.col("source_ssc").alias("origin_centre"), F.col("destination_occ").alias("via_centre"),
                             "period_id", "allocated_indirect_cost")
    onward = phase2.select(F.col("source_occ").alias("via_centre"), F.col("destination_psl").alias("service_code"),
                           "period_id", "allocation_pct")
    shared = received.join(onward, ["via_centre", "period_id"]).select(
        "origin_centre", "via_centre", "service_code", "period_id",
        apply_fraction("allocated_indirect_cost", "allocation_pct").alias("amount"))
    paths = direct.unionByName(shared).where("amount <> 0")
    totals = services.select("service_code", "period_id", "total_attributed_cost")
    return paths.join(totals, ["service_code", "period_id"], "left").select(
        "origin_centre", "via_centre", "service_code", "period_id", "amount",
        ratio("amount", "total_attributed_cost", 100.0).alias("service_share_pct"))


def allocation_leakage(costs: DataFrame, direct: DataFrame, budgets: DataFrame, overhead: DataFrame,
                       services: DataFrame, allocation_rules: DataFrame) -> DataFrame:
    """Per month: cost booked, cost attributed to services, and where the difference went."""
    booked = costs.groupBy("period_id").agg(money_sum("amount").alias("booked"))
    attributed = services.groupBy("period_id").agg(money_sum("total_attributed_cost").alias("attributed"))
    p1_sources = allocation_rules_of(allocation_rules, 1).select(F.col("source_code").alias("__src")).distinct()
    p2_sources = allocation_rules_of(allocation_rules, 2).select(F.col("source_code").alias("__src")).distinct()
    ssc = costs.where(F.col("tier") == "SSC").join(small_side(p1_sources, source=allocation_rules), F.col("centre_code") == F.col("__src"),
                                                   "left_anti")
    unallocated_ssc = ssc.groupBy("period_id").agg(money_sum("amount").alias("unallocated_ssc"))
    kept = centre_periods(direct, budgets).select("centre_code", "period_id")
    dropped = overhead.join(kept, ["centre_code", "period_id"], "left_anti").groupBy("period_id").agg(
        money_sum("allocated_ssc_cost").alias("dropped_overhead"))
    occ = direct.join(small_side(p2_sources, source=allocation_rules), F.col("centre_code") == F.col("__src"), "left_anti")
    unallocated_occ = occ.groupBy("period_id").agg(money_sum("total_direct_cost").alias("unallocated_occ"))
    other = costs.where(~F.coalesce(F.col("tier").isin("SSC"), F.lit(False))
                        & ~F.coalesce((F.col("tier") == "OCC") & (F.col("category_type") == "DIRECT_COST"),
                                      F.lit(False)))
    not_other = other.groupBy("period_id").agg(money_sum("amount").alias("not_allocated_other"))
    out = booked
    for part in (attributed, unallocated_ssc, dropped, unallocated_occ, not_other):
        out = out.join(part, "period_id", "left")
    cols = ["attributed", "unallocated_ssc", "dropped_overhead", "unallocated_occ", "not_allocated_other"]
    out = out.select("period_id", "booked", *[F.coalesce(c, zero()).alias(c) for c in cols])
    rounding = F.col("booked")
    for c in cols:
        rounding = rounding - F.col(c)
    return out.withColumn("rounding", rounding.cast(MONEY_SUM))
