"""Which mapping rules decide ledger lines, and which never can."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costline.operators import rules as R
from costline.plans.mapping import RULE_KEY, clean_mapping_rules, mapping_rule_load
from costline.session import cut_lineage
from costline.settings import DEFAULT, Settings

_KEYS = ["company_code", "business_unit", "object_account", "subsidiary", "transaction_date"]


def _contests(probes: DataFrame, rules: DataFrame, spec: R.RuleSpec, settings: Settings) -> DataFrame:
    """Probes with ``won`` (the winning rule's line number) and ``fitting`` (those of all rules that fit)."""
    found = R.with_rule_candidates(probes, rules, spec, "transaction_date", "rule", settings.ledger_source_system)
    fitting = F.collect_set((F.col("rule_precedence") % F.lit(R._LINES)).cast("int")).alias("fitting")
    return found.groupBy(*probes.columns).agg(R.winning_line("rule"), fitting).withColumnRenamed("rule_line_no", "won").where(
        "won is not null")


def mapping_rule_usage(staged: DataFrame, raw_rules: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per row of the rule table how many staged lines it fits and wins, and what hides it if it wins none.

    Lines with the same keys and date are counted once and weighed.  An account rule is sought for all lines, a
    centre rule for those whose account is a cost, and a service rule for those whose account is revenue.
    """
    rules = mapping_rule_load(raw_rules)
    probes = staged.where("transaction_date is not null").groupBy(*_KEYS).agg(F.count("*").alias("lines"))
    accounts = cut_lineage(_contests(probes, rules, R.ACCOUNT, settings))
    nature = R.attach_rule_targets(accounts.withColumnRenamed("won", "account_line_no"), rules, "account", {"target_nature": "nature"})
    onward = [_contests(nature.where(F.col("nature") == kind).select(*_KEYS, "lines"), rules, spec, settings)
              for kind, spec in (("COST", R.CENTRE), ("REVENUE", R.SERVICE))]
    contests = accounts.unionByName(onward[0]).unionByName(onward[1])
    wins = F.col("line_no") == F.col("won")
    usage = contests.withColumn("line_no", F.explode("fitting")).groupBy("line_no").agg(
        F.sum("lines").alias("fits"), F.sum(F.when(wins, F.col("lines"))).alias("wins"),
        F.max(F.when(wins, F.col("transaction_date"))).alias("last_won"), F.collect_set("won").alias("winners"))

    # Of rows with the same key the last one counts.
    key = Window.partitionBy(*RULE_KEY)
    rows = clean_mapping_rules(raw_rules).withColumn("kept", F.max("line_no").over(key))
    joined = rows.join(usage, "line_no", "left")
    fits, won = F.coalesce("fits", F.lit(0)), F.coalesce("wins", F.lit(0))
    status = (F.when(F.col("kept") != F.col("line_no"), "REPLACED").when(won > 0, "USED")
              .when(fits > 0, "OUTRANKED").otherwise("UNUSED"))
    hidden_by = (F.when(F.col("status") == "REPLACED", F.array("kept")).when(F.col("status") == "OUTRANKED", F.array_sort("winners"))
                 .otherwise(F.array().cast("array<int>")))
    return joined.withColumn("status", status).select(
        "line_no", "rule_kind", "status", fits.alias("lines_fitting"), won.alias("lines_won"), "last_won", hidden_by.alias("hidden_by"))
