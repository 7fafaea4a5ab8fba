"""Budget and activity files: load, map, convert, and reject with reasons.

Both files are keyed by (source_system, source_row_id); a reload of an id
replaces the earlier row (latest ``loaded_at`` wins).  Budgets are mapped with
the same dated rules and converted with the same rates as ledger lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions.dates import is_configured_period
from costline.functions.numbers import MONEY, parse_decimal, round_money
from costline.functions.text import blank_to_null, currency_code, strip, strip_or_empty
from costline.operators.lookup import small_side
from costline.operators.merge import latest_per_key
from costline.plans.fx import with_base_rate
from costline.plans.ledger import resolve_targets
from costline.settings import DEFAULT, Settings

BUDGET_COLUMNS = ["source_system", "source_row_id", "outcome", "reason", "period_id", "centre_code", "category_code",
                  "service_code", "amount_base"]
ACTIVITY_COLUMNS = ["source_system", "source_row_id", "outcome", "reason", "service_code", "period_id",
                    "volume_units", "unit_name"]


def _keyed_latest(rows: DataFrame, value_col: str) -> DataFrame:
    """Latest load per (source_system, source_row_id), then the larger value; remaining ties by the other
    columns ascending, so a reload that repeats the time and value still resolves the same way every run."""
    keyed = rows.where(F.col("source_row_id").isNotNull())
    rest = [c for c in keyed.columns if c not in ("source_system", "source_row_id", "loaded_at", value_col)]
    return latest_per_key(keyed, ["source_system", "source_row_id"],
                          [F.col("loaded_at").desc(), F.col(value_col).desc_nulls_last()]
                          + [F.col(c).asc_nulls_first() for c in rest])


def budget_ingestion(budget_lines: DataFrame, rules: DataFrame, rates: DataFrame,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Budget rows as COST_BUDGET, SERVICE_BUDGET or REJECTED with the first failing reason."""
    clean = budget_lines.select(
        F.upper(strip("source_system")).alias("source_system"),
        blank_to_null("source_row_id").alias("source_row_id"),
        strip_or_empty("company_code").alias("company_code"),
        strip_or_empty("business_unit").alias("business_unit"),
        strip_or_empty("object_account").alias("object_account"),
        strip_or_empty("subsidiary").alias("subsidiary"),
        strip("period_id").alias("period_id"),
        parse_decimal("amount_source", MONEY).alias("amount"),
        currency_code("source_currency", settings.base_currency).alias("source_currency"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )
    latest = _keyed_latest(clean, "amount").drop("loaded_at")
    period_ok = is_configured_period("period_id", settings.first_period, settings.last_period)
    dated = latest.withColumn("budget_date", F.when(period_ok, F.to_date(F.concat(F.col("period_id"), F.lit("-01")))))
    resolved = resolve_targets(dated, rules, "budget_date", settings)
    fx = with_base_rate(resolved, rates, "source_currency", "budget_date", "fx", settings)
    nature = F.col("target_nature")
    centre = F.when(nature == "COST", F.col("rule_centre"))
    service = F.when(nature == "REVENUE", F.col("rule_service"))
    reason = (F.when(~period_ok, "PERIOD_NOT_CONFIGURED")
              .when(F.col("amount").isNull(), "INVALID_AMOUNT")
              .when(F.col("account_line_no").isNull() | ~nature.isin("COST", "REVENUE"), "UNMAPPED_ACCOUNT")
              .when(F.col("fx_rate").isNull(), "FX_RATE_MISSING")
              .when((nature == "COST") & centre.isNull(), "UNMAPPED_COST_CENTRE")
              .when((nature == "REVENUE") & service.isNull(), "UNMAPPED_SERVICE"))
    outcome = F.when(reason.isNotNull(), "REJECTED").when(nature == "COST", "COST_BUDGET").otherwise("SERVICE_BUDGET")
    amount_base = round_money(F.abs(F.col("amount") * F.col("sign_multiplier")) * F.col("fx_rate"))
    return fx.select("source_system", "source_row_id", outcome.alias("outcome"), reason.alias("reason"),
                     "period_id", centre.alias("centre_code"),
                     F.when(outcome != "SERVICE_BUDGET", F.col("category_code")).alias("category_code"), service.alias("service_code"),
                     amount_base.alias("amount_base"))


def activity_ingestion(activity_lines: DataFrame, cost_objects: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Activity rows as LOADED or REJECTED; volumes keep their units."""
    clean = activity_lines.select(
        strip("source_system").alias("source_system"),
        blank_to_null("source_row_id").alias("source_row_id"),
        F.upper(strip("service_code")).alias("service_code"),
        strip("period_id").alias("period_id"),
        parse_decimal("volume_units", MONEY).alias("volume_units"),
        strip("unit_name").alias("unit_name"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )
    latest = _keyed_latest(clean, "volume_units").drop("loaded_at")
    services = small_side(cost_objects.where(F.col("object_kind") == "SERVICE")
                           .select(F.col("code").alias("__svc")).distinct(), source=cost_objects)
    j = latest.join(services, F.col("service_code") == F.col("__svc"), "left")
    reason = (F.when(F.col("__svc").isNull(), "UNKNOWN_SERVICE")
              .when(~is_configured_period("period_id", settings.first_period, settings.last_period),
                    "PERIOD_NOT_CONFIGURED")
              .when(F.col("volume_units").isNull() | (F.col("volume_units") < 0), "INVALID_VOLUME"))
    return j.select("source_system", "source_row_id",
                    F.when(reason.isNull(), "LOADED").otherwise("REJECTED").alias("outcome"), reason.alias("reason"),
                    "service_code", "period_id", "volume_units", "unit_name")
