"""Dated mapping rules: loading and resolution of ledger keys.

Three rule kinds map ledger keys to analytical targets: ``CENTRE`` (business
unit to cost centre), ``ACCOUNT`` (object account and subsidiary to category,
nature and sign) and ``SERVICE`` (business unit, account and subsidiary to
service line).  Resolution works on distinct probes so the rule join touches
far fewer rows than the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions.numbers import MULTIPLIER, parse_decimal
from costline.functions.text import blank_to_null, strip
from costline.operators import rules as R
from costline.operators.merge import latest_per_key, upsert
from costline.settings import DEFAULT, Settings

RULE_KEY = ["rule_kind", "source_system", "company_code", "business_unit", "object_account", "subsidiary", "valid_from"]
RULE_COLUMNS = RULE_KEY[:-1] + ["valid_from", "valid_to", "target_code", "target_nature", "sign_multiplier", "line_no"]


def clean_mapping_rules(raw: DataFrame) -> DataFrame:
    """Rule rows with text stripped, wildcards and defaults applied (one row per file row)."""
    kind = F.upper(strip("rule_kind"))
    is_account = kind == "ACCOUNT"
    wildcard_sub = F.coalesce(blank_to_null("subsidiary"), F.lit(R.WILDCARD))
    bu = F.when(kind == "SERVICE", F.coalesce(blank_to_null("business_unit"), F.lit(R.WILDCARD))).otherwise(
        strip("business_unit"))
    mult = F.coalesce(parse_decimal("sign_multiplier", MULTIPLIER), F.lit(1).cast(MULTIPLIER))
    return raw.select(
        kind.alias("rule_kind"),
        strip("source_system").alias("source_system"),
        strip("company_code").alias("company_code"),
        bu.alias("business_unit"),
        strip("object_account").alias("object_account"),
        wildcard_sub.alias("subsidiary"),
        F.col("valid_from").cast("date").alias("valid_from"),
        F.col("valid_to").cast("date").alias("valid_to"),
        strip("target_code").alias("target_code"),
        F.when(is_account, F.upper(strip("target_nature"))).alias("target_nature"),
        F.when(is_account, mult).cast(MULTIPLIER).alias("sign_multiplier"),
        F.col("line_no").cast("int").alias("line_no"),
    )


def mapping_rule_load(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Clean rule table: one row per null-safe rule key, the highest line number winning.

    With ``existing`` the new rules are upserted into a previously loaded table.
    """
    incoming = latest_per_key(clean_mapping_rules(raw), RULE_KEY, [F.col("line_no").desc()])
    if existing is None:
        return incoming.select(*RULE_COLUMNS)
    return upsert(existing.select(*RULE_COLUMNS), incoming.select(*RULE_COLUMNS), RULE_KEY)


def resolve_cost_centre(probes: DataFrame, rules: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct (company_code, business_unit, transaction_date) probes with their centre."""
    p = probes.select("company_code", "business_unit", "transaction_date").distinct()
    out = R.resolve(p, rules, R.CENTRE, "transaction_date", "centre", {"target_code": "centre_code"},
                    settings.ledger_source_system)
    return out.select("company_code", "business_unit", "transaction_date", "centre_code",
                      F.col("centre_line_no").alias("rule_line_no"),
                      F.col("centre_line_no").isNotNull().alias("matched"))


def resolve_account(probes: DataFrame, rules: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct (company_code, object_account, subsidiary, transaction_date) probes with category, nature, sign."""
    p = probes.select("company_code", "object_account", "subsidiary", "transaction_date").distinct()
    out = R.resolve(p, rules, R.ACCOUNT, "transaction_date", "account",
                    {"target_code": "category_code", "target_nature": "target_nature",
                     "sign_multiplier": "sign_multiplier"}, settings.ledger_source_system)
    return out.select("company_code", "object_account", "subsidiary", "transaction_date", "category_code",
                      "target_nature", "sign_multiplier", F.col("account_line_no").alias("rule_line_no"),
                      F.col("account_line_no").isNotNull().alias("matched"))


def resolve_service(probes: DataFrame, rules: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct (company, business unit, account, subsidiary, date) probes with their service line."""
    keys = ["company_code", "business_unit", "object_account", "subsidiary", "transaction_date"]
    p = probes.select(*keys).distinct()
    out = R.resolve(p, rules, R.SERVICE, "transaction_date", "service", {"target_code": "service_code"},
                    settings.ledger_source_system)
    return out.select(*keys, "service_code", F.col("service_line_no").alias("rule_line_no"),
                      F.col("service_line_no").isNotNull().alias("matched"))
