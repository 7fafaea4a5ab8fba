"""Monthly centre and service indicators with year-to-date ratios.

Running sums restart every calendar year; their windows are partitioned by
(entity, year) over month-level aggregates, never over facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.dates import period_year
from costline.functions.numbers import MONEY_SUM, money_sum, ratio

def zero():
    return F.lit(0).cast(MONEY_SUM)

CENTRE_INDICATOR_COLUMNS = ["centre_code", "period_id", "total_direct_cost", "budget_direct", "allocated_ssc_cost",
                            "total_occ_cost", "cost_variance_abs", "cost_variance_pct", "overhead_share_pct",
                            "top_cost_category_share", "budget_consumption_ytd", "currency_code"]
SERVICE_INDICATOR_COLUMNS = ["service_code", "period_id", "direct_allocated_cost", "indirect_allocated_cost",
                             "total_attributed_cost", "actual_revenue", "budgeted_revenue", "activity_volume",
                             "service_net_position", "analytical_margin_pct", "cost_recovery_ratio",
                             "revenue_variance_pct", "cost_efficiency_index", "revenue_budget_achievement_ytd",
                             "currency_code"]


def _ytd(df: DataFrame, entity: str, value: str) -> F.Column:
    w = (Window.partitionBy(entity, period_year("period_id")).orderBy("period_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(value).over(w).cast(MONEY_SUM)


def budget_consumption_ytd(centre_rows: DataFrame) -> DataFrame:
    """Running direct cost over running budget per centre, restarting each January."""
    rows = centre_rows.select("centre_code", "period_id",
                              F.coalesce("total_direct_cost", zero()).alias("d"),
                              F.coalesce("budget_direct", zero()).alias("b"))
    out = rows.withColumn("actual_ytd", _ytd(rows, "centre_code", "d")).withColumn(
        "budget_ytd", _ytd(rows, "centre_code", "b"))
    return out.select("centre_code", "period_id", "actual_ytd", "budget_ytd",
                      ratio("actual_ytd", "budget_ytd").alias("budget_consumption_ytd"))


def centre_indicators(direct: DataFrame, budgets: DataFrame, overhead: DataFrame, top_share: DataFrame) -> DataFrame:
    """Centre months with direct cost or budget, with overhead, variances, shares and YTD consumption."""
    rows = direct.join(budgets, ["centre_code", "period_id"], "full_outer")
    rows = rows.join(overhead, ["centre_code", "period_id"], "left").join(top_share, ["centre_code", "period_id"],
                                                                          "left")
    rows = rows.select("centre_code", "period_id",
                       F.coalesce("total_direct_cost", zero()).alias("total_direct_cost"),
                       F.coalesce("budget_direct", zero()).alias("budget_direct"),
                       F.coalesce("allocated_ssc_cost", zero()).alias("allocated_ssc_cost"),
                       F.coalesce("top_cost_category_share", F.lit(0.0)).alias("top_cost_category_share"))
    w = (Window.partitionBy("centre_code", period_year("period_id")).orderBy("period_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = (F.col("total_direct_cost") + F.col("allocated_ssc_cost")).cast(MONEY_SUM)
    variance = (F.col("total_direct_cost") - F.col("budget_direct")).cast(MONEY_SUM)
    out = rows.select(
        "*",
        total.alias("total_occ_cost"),
        variance.alias("cost_variance_abs"),
        ratio(F.sum("total_direct_cost").over(w), F.sum("budget_direct").over(w)).alias("budget_consumption_ytd"),
    )
    out = out.withColumn("cost_variance_pct", ratio("cost_variance_abs", "budget_direct", 100.0)).withColumn(
        "overhead_share_pct", ratio("allocated_ssc_cost", "total_occ_cost", 100.0)).withColumn(
        "currency_code", F.lit("GBP"))
    return out.select(*CENTRE_INDICATOR_COLUMNS)


def revenue_by_service(posting: DataFrame) -> DataFrame:
    return (posting.where(F.col("outcome") == "REVENUE").groupBy("service_code", "period_id")
            .agg(money_sum("amount_base").alias("actual_revenue")))


def service_budgets(budgets: DataFrame) -> DataFrame:
    return (budgets.where(F.col("outcome") == "SERVICE_BUDGET").groupBy("service_code", "period_id")
            .agg(money_sum("amount_base").alias("budgeted_revenue")))


def service_volumes(activity: DataFrame) -> DataFrame:
    return (activity.where(F.col("outcome") == "LOADED").groupBy("service_code", "period_id")
            .agg(money_sum("volume_units").alias("activity_volume")))


def service_totals(revenue: DataFrame, budgets: DataFrame, volumes: DataFrame) -> DataFrame:
    """Revenue, revenue budget and volume per service month present in any of them."""
    keys = ["service_code", "period_id"]
    return revenue.join(budgets, keys, "full_outer").join(volumes, keys, "full_outer").select(
        *keys, "actual_revenue", "budgeted_revenue", "activity_volume")


def service_indicators(costs: DataFrame, revenue: DataFrame, budgets: DataFrame, volumes: DataFrame) -> DataFrame:
    """Service months with attributed cost or ledger revenue, with profitability ratios and YTD achievement."""
    keys = ["service_code", "period_id"]
    rows = costs.join(revenue, keys, "full_outer").join(budgets, keys, "left").join(volumes, keys, "left")
    z = {c: F.coalesce(c, zero()).alias(c) for c in
         ["direct_allocated_cost", "indirect_allocated_cost", "total_attributed_cost", "actual_revenue",
          "budgeted_revenue", "activity_volume"]}
    rows = rows.select(*keys, *z.values())
    w = (Window.partitionBy("service_code", period_year("period_id")).orderBy("period_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    net = (F.col("actual_revenue") - F.col("total_attributed_cost")).cast(MONEY_SUM)
    out = rows.select("*", net.alias("service_net_position"),
                      ratio(F.sum("actual_revenue").over(w), F.sum("budgeted_revenue").over(w))
                      .alias("revenue_budget_achievement_ytd"))
    out = (out.withColumn("analytical_margin_pct", ratio("service_net_position", "actual_revenue", 100.0))
           .withColumn("cost_recovery_ratio", ratio("actual_revenue", "total_attributed_cost"))
           .withColumn("revenue_variance_pct",
                       ratio(F.col("actual_revenue") - F.col("budgeted_revenue"), "budgeted_revenue", 100.0))
           .withColumn("cost_efficiency_index", ratio("total_attributed_cost", "activity_volume"))
           .withColumn("currency_code", F.lit("GBP")))
    return out.select(*SERVICE_INDICATOR_COLUMNS)


def revenue_achievement_ytd(indicators: DataFrame) -> DataFrame:
    rows = indicators.select("service_code", "period_id",
                             F.coalesce("actual_revenue", zero()).alias("r"),
                             F.coalesce("budgeted_revenue", zero()).alias("b"))
    out = rows.withColumn("actual_revenue_ytd", _ytd(rows, "service_code", "r")).withColumn(
        "budget_revenue_ytd", _ytd(rows, "service_code", "b"))
    return out.select("service_code", "period_id", "actual_revenue_ytd", "budget_revenue_ytd",
                      ratio("actual_revenue_ytd", "budget_revenue_ytd").alias("revenue_budget_achievement_ytd"))
