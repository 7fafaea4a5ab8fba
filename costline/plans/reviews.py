"""Reviews of posted ledger lines: missing mappings, reversals, currency effects and late changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.dates import cyyddd_to_date
from costline.functions.numbers import MONEY, MONEY_SUM, RATE, money_sum, times_rate
from costline.plans.fx import fx_annual_average
from costline.plans.ledger import is_ledger_type, post_lines, posting_input
from costline.settings import DEFAULT, Settings

MAPPING_REASONS = ("UNMAPPED_ACCOUNT", "UNMAPPED_COST_CENTRE", "UNMAPPED_SERVICE")
POSTED = "outcome in ('ACTUAL', 'REVENUE')"
CLOSE_COLUMNS = ["period_id", "source_row_id", "outcome", "category_code", "target_code", "amount_base"]


def _target():
    return F.when(F.col("outcome") == "ACTUAL", F.col("centre_code")).otherwise(F.col("service_code"))


def mapping_gap_worklist(posting: DataFrame) -> DataFrame:
    """Ledger keys without a mapping rule, the one that holds back most money first.

    Parts of the key that a rule of that kind does not use are ``*``.  Lines without a usable rate add no
    money and are counted.
    """
    def part(name: str, unused_by: str):
        return F.when(F.col("reason") == unused_by, "*").otherwise(F.col(name)).alias(name)

    key = ["issue_type", "company_code", "business_unit", "object_account", "subsidiary"]
    lines = posting.where(F.col("reason").isin(*MAPPING_REASONS)).select(
        F.col("reason").alias("issue_type"), "company_code", part("business_unit", "UNMAPPED_ACCOUNT"),
        part("object_account", "UNMAPPED_COST_CENTRE"), part("subsidiary", "UNMAPPED_COST_CENTRE"),
        "transaction_date", "fx_rate", times_rate(F.abs("amount"), "fx_rate").alias("held"))
    gaps = lines.groupBy(*key).agg(
        F.count("*").alias("lines"), F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.coalesce(F.sum("held"), F.lit(0)).cast(MONEY_SUM).alias("held_amount"),
        F.count_if(F.col("fx_rate").isNull()).alias("lines_without_rate"))
    # One row per ledger key: the chart of accounts bounds this list, not the number of lines.
    return gaps.withColumn("priority", F.row_number().over(Window.orderBy(F.col("held_amount").desc(), *key)))


def reversal_effect(posting: DataFrame) -> DataFrame:
    """Posted totals per target and month, and what they would be had reversed lines been subtracted."""
    reversed_amount = F.when(F.col("is_reversal"), F.col("amount_base")).otherwise(F.lit(0).cast(MONEY))
    totals = posting.where(POSTED).groupBy("outcome", _target().alias("target_code"), "period_id").agg(
        money_sum("amount_base").alias("posted_amount"), F.count_if("is_reversal").alias("reversal_lines"),
        money_sum(reversed_amount).alias("reversed_amount"))
    net = F.col("posted_amount") - F.col("reversed_amount") - F.col("reversed_amount")
    return totals.withColumn("net_amount", net.cast(MONEY_SUM))


def yearly_cost_by_currency(posting: DataFrame) -> DataFrame:
    """Posted cost per centre, year and source currency, in that currency and in the base currency."""
    return posting.where(F.col("outcome") == "ACTUAL").groupBy(
        "centre_code", F.substring("period_id", 1, 4).cast("int").alias("year"), "source_currency").agg(
        money_sum("amount_source").alias("amount_source"), money_sum("amount_base").alias("amount_base"))


def cost_currency_effect(costs: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each centre's change in cost on the year before, split into currency movement and real change.

    ``costs`` comes from ``yearly_cost_by_currency``.  The currency effect values the year's cost at both
    years' average rates; it is NULL when one of them is missing.
    """
    averages = fx_annual_average(rates).where(F.col("to_currency") == settings.base_currency)

    def average(shift: int, name: str) -> DataFrame:
        return averages.select(F.col("from_currency").alias("source_currency"), (F.col("year") + shift).alias("year"),
                               F.col("average_rate").alias(name))

    valued = costs.join(average(0, "ours"), ["source_currency", "year"], "left").join(
        average(1, "theirs"), ["source_currency", "year"], "left")
    in_base = F.col("source_currency") == settings.base_currency
    ours, theirs = (F.when(in_base, F.lit(1).cast(RATE)).otherwise(F.col(c)) for c in ("ours", "theirs"))
    moved = valued.withColumn("effect", times_rate("amount_source", ours) - times_rate("amount_source", theirs))
    years = moved.groupBy("centre_code", "year").agg(
        money_sum("amount_base").alias("cost"),
        F.when(F.count("effect") == F.count("*"), F.sum("effect")).cast(MONEY_SUM).alias("currency_effect"))
    before = costs.groupBy("centre_code", (F.col("year") + 1).alias("year")).agg(
        money_sum("amount_base").alias("prior_cost"))
    real = F.col("cost") - F.col("prior_cost") - F.col("currency_effect")
    return years.join(before, ["centre_code", "year"]).select(
        "centre_code", "year", "cost", "prior_cost", "currency_effect", real.cast(MONEY_SUM).alias("real_change"))


def facts_at_close(gl: DataFrame, rules: DataFrame, rates: DataFrame, close_days: int = 10,
                   settings: Settings = DEFAULT) -> DataFrame:
    """Posted facts as they stood when their month closed (``at_close``) and as they stand now (``current``).

    A month closes ``close_days`` days after its last day.  The version of a line that counted then is the
    last one that had arrived, so one ordered pass over each line's versions serves all months.
    """
    versions = Window.partitionBy("glukid").orderBy("glupmj", "glupmt")
    closing = F.date_add(F.last_day(cyyddd_to_date("gldgj")), close_days)
    closing_code = (F.year(closing) - 1900) * 1000 + F.dayofyear(closing)
    following = F.col("following")
    tagged = gl.where(is_ledger_type(settings.ledger_type)).withColumn("following", F.lead("glupmj").over(versions))
    tagged = tagged.withColumns({
        "current": following.isNull(),
        "at_close": F.coalesce((F.col("glupmj") <= closing_code) & (following.isNull() | (following > closing_code)),
                               F.lit(False))}).where("current or at_close")
    lines = posting_input(tagged, settings.ledger_type, settings, one_version=False, keep=("current", "at_close"))
    kept = lines.where((F.col("gldgj") > 0) & F.col("amount").isNotNull()).drop("gldgj")
    return post_lines(kept, rules, rates, settings).where(POSTED).withColumn("target_code", _target()).select(
        *CLOSE_COLUMNS, "current", "at_close")


def changes_after_close(frozen: DataFrame, current: DataFrame) -> DataFrame:
    """Frozen and current facts side by side, with what happened to each line after its month closed."""
    key, compared = CLOSE_COLUMNS[:2], CLOSE_COLUMNS[2:]
    then = frozen.select(*key, F.struct(*compared).alias("then"))
    now = current.select(*key, F.struct(*compared).alias("now"))
    status = (F.when(F.col("then").isNull(), "LATE_NEW").when(F.col("now").isNull(), "LATE_REMOVED")
              .when(~F.col("then").eqNullSafe(F.col("now")), "LATE_CHANGED").otherwise("FROZEN"))
    shown = F.coalesce("then", "now")
    amount = {side: F.coalesce(F.col(f"{side}.amount_base"), F.lit(0)).cast(MONEY) for side in ("then", "now")}
    return then.join(now, key, "full").select(
        *key, status.alias("status"), *[shown[c].alias(c) for c in compared[:3]],
        amount["then"].alias("frozen_amount"), amount["now"].alias("current_amount"),
        (amount["now"] - amount["then"]).cast(MONEY).alias("adjustment"))
