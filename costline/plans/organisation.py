"""Costs of organisation units with everything beneath them, and of shared centres that serve each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions.numbers import MONEY_SUM, money_sum
from costline.functions.text import strip
from costline.plans.allocation import allocation_rules_of
from costline.session import cut_lineage


def ancestors(links: DataFrame) -> DataFrame:
    """All pairs of ``code`` and ``above``, at any distance, from links to the next unit above.

    Each pass joins the pairs found so far with themselves, which doubles the distance, so a tree of any depth
    takes few passes.  Units that are above each other end up above themselves.
    """
    pairs, known = cut_lineage(links.select("code", "above").distinct()), -1
    while (count := pairs.count()) != known:
        known = count
        further = pairs.join(pairs.select(F.col("code").alias("above"), F.col("above").alias("next")), "above")
        pairs = cut_lineage(pairs.union(further.select("code", F.col("next").alias("above"))).distinct())
    return pairs


def org_cost_rollup(posted_totals: DataFrame, tree: DataFrame) -> DataFrame:
    """Yearly cost of every unit, its own and with all units beneath it.

    A unit above itself has status CYCLE and no total; units beneath such a unit are BELOW_CYCLE.  Roots that name
    a parent which does not exist are UNKNOWN_PARENT.  Costs of centres outside the tree are left out.
    """
    units = tree.select(strip("code").alias("code"), F.coalesce(strip("parent_code"), F.lit("")).alias("parent"))
    links = units.join(units.select(F.col("code").alias("above")), F.col("parent") == F.col("above")).select("code", "above")
    pairs = ancestors(links)
    circular = pairs.where("code = above").select(F.col("code").alias("above"), F.lit(True).alias("circular"))
    above = pairs.join(circular, "above", "left").groupBy("code").agg(
        F.count("*").cast("int").alias("depth"), F.bool_or(F.col("code") == F.col("above")).alias("in_cycle"),
        F.coalesce(F.bool_or("circular"), F.lit(False)).alias("below_cycle"))
    state = units.join(above, "code", "left").withColumn("status", F.when(F.col("in_cycle"), "CYCLE").when(
        F.col("below_cycle"), "BELOW_CYCLE").when(F.col("depth").isNull() & (F.col("parent") != ""), "UNKNOWN_PARENT").otherwise("OK"))

    costs = cut_lineage(posted_totals.where("outcome = 'ACTUAL'").groupBy(
        F.col("centre_code").alias("code"), F.substring("period_id", 1, 4).cast("int").alias("year")).agg(
        money_sum("amount_base").alias("cost")))
    both = pairs.where("code <> above").union(units.select("code", "code"))
    totals = both.join(costs, "code").groupBy(F.col("above").alias("code"), "year").agg(
        money_sum("cost").alias("total"))
    years = costs.agg(F.collect_set("year").alias("years"))  # one row
    rows = state.crossJoin(F.broadcast(years)).withColumn("year", F.explode("years"))
    zero, ok = F.lit(0).cast(MONEY_SUM), ~F.col("status").isin("CYCLE", "BELOW_CYCLE")
    return rows.join(costs, ["code", "year"], "left").join(totals, ["code", "year"], "left").select(
        "code", "year", "status", F.when(ok, F.coalesce("depth", F.lit(0))).alias("depth"),
        F.coalesce("cost", zero).alias("own_cost"),
        F.when(F.col("status") != "CYCLE", F.coalesce("total", zero)).alias("total_cost"))


def _products(left: DataFrame, right: DataFrame) -> DataFrame:
    """The shares that reach ``end`` from ``start`` through ``left`` and then ``right``."""
    onward = right.select(F.col("start").alias("end"), F.col("end").alias("last"), F.col("share").alias("onward"))
    return left.join(onward, "end").select("start", F.col("last").alias("end"), (F.col("share") * F.col("onward")).alias("share"))


def _summed(shares: DataFrame) -> DataFrame:
    return shares.groupBy("start", "end").agg(F.sum("share").alias("share"))


def passed_on(mutual: DataFrame, rest: float = 1e-15) -> DataFrame:
    """The share of ``start``'s own cost that arrives at ``end`` in all rounds together.

    Cost is passed on until less than ``rest`` of it is still on its way.  Each step doubles the number of rounds.
    """
    moving = cut_lineage(mutual)
    total = moving
    while (moving.groupBy("start").agg(F.sum("share").alias("s")).agg(F.max("s")).first()[0] or 0) > rest:
        total = cut_lineage(_summed(total.union(_products(total, moving))))
        moving = cut_lineage(_summed(_products(moving, moving)))
    return total


def reciprocal_allocation(ssc_costs: DataFrame, allocation_rules: DataFrame, mutual_rules: DataFrame) -> DataFrame:
    """Spread shared-centre cost over operational centres when shared centres also serve each other.

    A centre's ``full_cost`` is its own and what it takes over from other shared centres; what it does not pass on to
    them goes to operational centres by the first-phase rules.  A centre without such rules keeps its part as
    ``UNALLOCATED``.  It is an error if a centre passes on all of its cost or more.
    """
    mutual = mutual_rules.select("source_code", "destination_code", "allocation_pct").distinct().select(
        F.col("source_code").alias("start"), F.col("destination_code").alias("end"),
        (F.col("allocation_pct").cast("double") / 100).alias("share"))
    given = mutual_rules.distinct().groupBy("source_code").agg(F.sum("allocation_pct").alias("given"))
    endless = given.where("given >= 100").select("source_code").first()
    if endless:
        raise ValueError(f"the shared centre {endless[0]} passes on all of its cost to other shared centres")
    own = cut_lineage(ssc_costs.select("ssc_code", "period_id", F.col("ssc_cost").cast("double").alias("cost")))
    received = own.join(passed_on(mutual), F.col("ssc_code") == F.col("start")).select(
        F.col("end").alias("ssc_code"), "period_id", (F.col("cost") * F.col("share")).alias("cost"))
    full = own.union(received).groupBy("ssc_code", "period_id").agg(F.sum("cost").alias("full_cost")).where("full_cost > 0")
    kept = full.join(given, F.col("ssc_code") == F.col("source_code"), "left").select(
        F.col("ssc_code").alias("source_ssc"), "period_id", "full_cost",
        (F.col("full_cost") * (1 - F.coalesce(F.col("given").cast("double"), F.lit(0.0)) / 100)).alias("kept"))
    rules = allocation_rules_of(allocation_rules, 1).select(
        F.col("source_code").alias("source_ssc"), F.col("destination_code").alias("destination_occ"), "allocation_pct")
    share = F.coalesce(F.col("allocation_pct").cast("double") / 100, F.lit(1.0))
    return kept.join(rules, "source_ssc", "left").select(
        "source_ssc", F.coalesce("destination_occ", F.lit("UNALLOCATED")).alias("destination_occ"), "period_id", "full_cost",
        (F.col("kept") * share).alias("allocated_cost"))
