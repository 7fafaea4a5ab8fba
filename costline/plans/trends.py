"""Developments over time: moving totals, lasting alerts, drill-downs and gaps in the rate history.

All of them work on month- or year-level aggregates and on windows per centre, service or currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.numbers import MONEY_SUM
from costline.functions.text import currency_code
from costline.operators.topn import OTHER_LABEL, clean_label
from costline.plans.reports import msum, zero
from costline.settings import DEFAULT, Settings


def centre_cost_trend(direct: DataFrame, overhead: DataFrame, months: int = 12) -> DataFrame:
    """Monthly direct and received cost per centre with moving totals over calendar months.

    Months without cost between a centre's first and last month count as 0.  ``months_covered`` below
    ``months`` marks moving totals that are still partial.
    """
    cost = direct.join(overhead, ["centre_code", "period_id"], "full_outer")
    day = F.to_date(F.concat("period_id", F.lit("-01")))
    calendar = cost.groupBy("centre_code").agg(F.min(day).alias("first"), F.max(day).alias("last")).select(
        "centre_code", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("day")).select(
        "centre_code", F.date_format("day", "yyyy-MM").alias("period_id"))
    own, received = F.coalesce("total_direct_cost", zero()), F.coalesce("allocated_ssc_cost", zero())
    rows = calendar.join(cost, ["centre_code", "period_id"], "left").select(
        "centre_code", "period_id", own.alias("direct_cost"), received.alias("received_cost"),
        (own + received).cast(MONEY_SUM).alias("total_cost"))
    in_order = Window.partitionBy("centre_code").orderBy("period_id")
    recent = in_order.rowsBetween(1 - months, 0)
    return rows.select("*", *[F.sum(f"{c}_cost").over(recent).cast(MONEY_SUM).alias(f"{c}_{months}m")
                              for c in ("direct", "received", "total")],
                       F.least(F.row_number().over(in_order), F.lit(months)).alias("months_covered"))


def alert_streaks(worklist: DataFrame) -> DataFrame:
    """One row per unbroken run of months in which an alert stood."""
    alert = ["entity_type", "entity_code", "rule_name"]
    month = F.substring("period_id", 1, 4).cast("int") * 12 + F.substring("period_id", 6, 2).cast("int")
    # Consecutive months share the difference between the month and its rank.
    run = month - F.dense_rank().over(Window.partitionBy(*alert).orderBy("period_id"))
    latest = worklist.select(F.max("period_id")).scalar()
    return worklist.withColumn("run", run).groupBy(*alert, "run").agg(
        F.min("period_id").alias("first_period"), F.max("period_id").alias("last_period"),
        F.count("*").cast("int").alias("months"), F.first("severity").alias("severity"),
        F.first("recommended_action").alias("recommended_action")).select(
        *alert, "first_period", "last_period", "months", (F.col("last_period") == latest).alias("is_current"),
        "severity", "recommended_action")


def trend_drilldown(view: DataFrame, year: int = 2024, n: int = 6) -> DataFrame:
    """Yearly net result and charges of the top ``n`` services of each category, the rest as a remainder."""
    measures = F.array(F.struct(F.lit("net_result").alias("measure"), F.col("service_net_position").alias("v")),
                       F.struct(F.lit("charges").alias("measure"), F.col("total_attributed_cost").alias("v")))
    yearly = view.where(F.col("year") <= year).select(
        "service_category", F.col("year").alias("reporting_year"), clean_label("service_name").alias("member"),
        F.explode(measures).alias("m")).groupBy(
        "m.measure", "service_category", "reporting_year", "member").agg(msum("m.v").alias("value"))
    group = ["measure", "service_category"]
    total = F.sum("value").over(Window.partitionBy(*group, "member"))
    rank = F.dense_rank().over(Window.partitionBy(*group).orderBy(F.col("total").desc_nulls_last(), "member"))
    ranked = yearly.withColumn("total", total).withColumn("is_other", rank > n)
    label = F.when(F.col("is_other"), OTHER_LABEL).otherwise(F.col("member"))
    return ranked.groupBy(*group, "reporting_year", label.alias("member"), "is_other").agg(msum("value").alias("value"))


def fx_rate_history_gaps(staged: DataFrame, budget_lines: DataFrame, rates: DataFrame, first_day: str = "2018-01-01",
                         last_day: str = "2025-12-31", settings: Settings = DEFAULT) -> DataFrame:
    """Per currency the spans of days without a usable rate, and the ledger lines dated in them."""
    base = settings.base_currency
    start, end = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    quoted = rates.where(F.col("to_currency") == base).select(F.col("from_currency").alias("currency"), "rate_date")
    lines = staged.groupBy(F.col("source_currency").alias("currency"), "transaction_date").count()
    currencies = quoted.select("currency").union(lines.select("currency")).union(
        budget_lines.select(currency_code("source_currency", base))).distinct()
    # A row without a date stands for the time before the first rate.
    dates = quoted.distinct().union(currencies.select("currency", F.lit(None).cast("date"))).where(
        F.col("currency") != base)
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy(F.col("rate_date").asc_nulls_first()))
    usable_to = F.date_add("rate_date", settings.max_rate_age_days)
    gaps = dates.select("currency", F.greatest(start, F.date_add(usable_to, 1)).alias("gap_start"),
                        F.least(end, F.date_sub(following, 1)).alias("gap_end"),
                        F.col("rate_date").alias("last_rate_date")).where("gap_start <= gap_end")
    held = lines.select(F.col("currency").alias("c"), "transaction_date", "count")
    return gaps.join(held, (F.col("currency") == F.col("c"))
                     & F.col("transaction_date").between(F.col("gap_start"), F.col("gap_end")), "left").groupBy(
        "currency", "gap_start", "gap_end", "last_rate_date").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("ledger_lines")).select(
        "currency", "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).alias("days"),
        "last_rate_date", "ledger_lines")
