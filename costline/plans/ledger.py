"""General-ledger path: extract, canonical form, validation, staging and posting.

Plan shape at scale: the only shuffle of ledger lines is the staging step,
which hash-partitions lines by ``glukid`` to keep each line's latest version.
Rule resolution then joins broadcast rule tables and picks winners with a hash
aggregate on the same partitioning, and FX is a broadcast equi-join on
(currency, day) against a daily rate table whose size depends only on the rate
history.  Posting therefore adds no further exchange of the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.functions.dates import cyyddd_to_date, date_to_cyyddd, is_configured_period, period_id, to_date_value
from costline.functions.dates import valid_cyyddd_to_date
from costline.functions.numbers import MONEY, round_money
from costline.functions.text import currency_code, strip, strip_or_empty
from costline.operators import rules as R
from costline.operators.merge import latest_per_key, upsert
from costline.plans.fx import with_base_rate
from costline.settings import DEFAULT, Settings

RAW_COLUMNS = ["glukid", "glco", "gldoc", "gldct", "glmcu", "globj", "glsub", "gldgj", "glaa", "glcrcd", "gllt",
               "glexa", "glupmj", "glupmt"]
CANONICAL_COLUMNS = ["source_row_id", "company_code", "document_number", "document_type", "business_unit",
                     "object_account", "subsidiary", "transaction_date", "amount_source", "source_currency",
                     "ledger_type", "description"]
STAGED_COLUMNS = ["batch_id", "source_system", "source_row_id", "company_code", "business_unit", "object_account",
                  "subsidiary", "transaction_date", "amount_source", "source_currency", "ledger_type", "description"]
# Ledger columns a batch must carry to be validated.
REQUIRED_RAW = ["glukid", "glco", "glmcu", "globj", "glsub", "gldgj", "glaa", "glcrcd"]
POSTING_COLUMNS = ["source_row_id", "outcome", "reason", "transaction_date", "period_id", "category_code",
                   "centre_code", "service_code", "amount_source", "source_currency", "fx_rate", "amount_base"]
INGESTION_COLUMNS = ["source_row_id", "outcome", "reason", "period_id", "category_code", "centre_code",
                     "service_code", "amount_base"]


def is_ledger_type(ledger_type: str):
    return strip("gllt") == ledger_type


def ledger_extract(gl: DataFrame, date_from="2020-01-01", date_to="2020-12-31", ledger_type: str = "AA") -> DataFrame:
    """Raw ledger rows of one ledger type dated in an inclusive range (filter on the encoded date)."""
    lo = date_to_cyyddd(to_date_value(date_from))
    hi = date_to_cyyddd(to_date_value(date_to))
    cond = (F.col("gldgj") >= lo) & (F.col("gldgj") <= hi) & (F.col("gldgj") > 0) & is_ledger_type(ledger_type)
    return gl.where(cond).select(*RAW_COLUMNS)


def canonical_select(settings: Settings = DEFAULT, keep: tuple = ()) -> list:
    return [
        F.col("glukid").cast("string").alias("source_row_id"),
        strip_or_empty("glco").alias("company_code"),
        F.col("gldoc").cast("string").alias("document_number"),
        strip_or_empty("gldct").alias("document_type"),
        strip_or_empty("glmcu").alias("business_unit"),
        strip_or_empty("globj").alias("object_account"),
        strip_or_empty("glsub").alias("subsidiary"),
        cyyddd_to_date("gldgj").alias("transaction_date"),
        F.col("glaa").cast(MONEY).alias("amount_source"),
        currency_code("glcrcd", settings.base_currency).alias("source_currency"),
        strip_or_empty("gllt").alias("ledger_type"),
        strip_or_empty("glexa").alias("description"),
        *[F.col(k) for k in keep],
    ]


def canonical_ledger(gl: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Twelve canonical columns per dated ledger row (repeats kept)."""
    return gl.where(F.col("gldgj") > 0).select(*canonical_select(settings))


def ledger_validation(gl: DataFrame, ledger_type: str = "AA", settings: Settings = DEFAULT) -> DataFrame:
    """Violations per validation rule for one batch of ledger lines, and whether the batch passes."""
    missing = [c for c in REQUIRED_RAW if c not in gl.columns]
    if missing:
        spark = gl.sparkSession
        row = spark.range(1).select(F.lit("MISSING_COLUMNS").alias("rule"),
                                    F.lit(len(missing)).cast("bigint").alias("violations"))
        return row.select("rule", "violations", F.lit(False).alias("passes"), F.lit(False).alias("batch_passes"))
    batch = gl.where(is_ledger_type(ledger_type))
    cur = currency_code("glcrcd", settings.base_currency)
    counts = batch.agg(
        F.count_if(F.col("glukid").isNull()).alias("NULL_ROW_ID"),
        F.count_if(F.col("gldgj").isNull() | (F.col("gldgj") <= 0)).alias("INVALID_DATE"),
        F.count_if(F.col("glaa").isNull()).alias("NON_NUMERIC_AMOUNT"),
        F.count_if(cur == "").alias("BLANK_CURRENCY"),
    )
    rules = ["NULL_ROW_ID", "INVALID_DATE", "NON_NUMERIC_AMOUNT", "BLANK_CURRENCY"]
    all_pass = F.lit(True)
    for r in rules:
        all_pass = all_pass & (F.col(r) == 0)
    entries = [F.struct(F.lit("MISSING_COLUMNS").alias("rule"), F.lit(0).cast("bigint").alias("violations"))]
    entries += [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules]
    out = counts.select(all_pass.alias("batch_passes"), F.explode(F.array(*entries)).alias("e"))
    return out.select("e.rule", "e.violations", (F.col("e.violations") == 0).alias("passes"), "batch_passes")


def latest_versions(gl: DataFrame) -> DataFrame:
    """One raw row per ``glukid``: the greatest (glupmj, glupmt); equal versions are copies."""
    return latest_per_key(gl, ["glukid"], [F.col("glupmj").desc(), F.col("glupmt").desc()])


def staged_ledger(gl: DataFrame, batch_id: int = 1, source_system: str | None = None, ledger_type: str = "AA",
                  settings: Settings = DEFAULT) -> DataFrame:
    """Canonical lines of one ledger type, latest version per line id, tagged with batch and system."""
    system = source_system or settings.ledger_source_system
    dated = gl.where((F.col("gldgj") > 0) & is_ledger_type(ledger_type))
    latest = latest_versions(dated)
    return latest.select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(system).alias("source_system"),
                         *canonical_select(settings)).select(*STAGED_COLUMNS)


def posting_input(gl: DataFrame, ledger_type: str = "AA", settings: Settings = DEFAULT, one_version: bool = True,
                  keep: tuple = ()) -> DataFrame:
    """Latest version of every line of the ledger type, in the shape posting needs (any date, any amount).

    Without ``one_version`` all given versions stay.  ``keep`` names further columns to carry along.
    """
    lines = gl.where(is_ledger_type(ledger_type))
    return (latest_versions(lines) if one_version else lines).select(
        *keep,
        "glukid", "gldgj",
        strip_or_empty("glco").alias("company_code"),
        strip_or_empty("glmcu").alias("business_unit"),
        strip_or_empty("globj").alias("object_account"),
        strip_or_empty("glsub").alias("subsidiary"),
        cyyddd_to_date("gldgj").alias("transaction_date"),
        F.col("glaa").alias("amount"),
        currency_code("glcrcd", settings.base_currency).alias("source_currency"),
    )


def resolve_targets(lines: DataFrame, rules: DataFrame, date_col: str, settings: Settings = DEFAULT) -> DataFrame:
    """Lines (distinct rows) with account, centre and service rule targets resolved in one pass.

    Adds category_code, target_nature, sign_multiplier, rule_centre, rule_service and the winning line numbers.
    """
    system = settings.ledger_source_system
    cols = lines.columns
    cand = R.with_rule_candidates(lines, rules, R.ACCOUNT, date_col, "account", system)
    cand = R.with_rule_candidates(cand, rules, R.CENTRE, date_col, "centre", system)
    cand = R.with_rule_candidates(cand, rules, R.SERVICE, date_col, "service", system)
    picked = cand.groupBy(*cols).agg(R.winning_line("account"), R.winning_line("centre"), R.winning_line("service"))
    picked = R.attach_rule_targets(picked, rules, "account", {"target_code": "category_code",
                                                              "target_nature": "target_nature",
                                                              "sign_multiplier": "sign_multiplier"})
    picked = R.attach_rule_targets(picked, rules, "centre", {"target_code": "rule_centre"})
    return R.attach_rule_targets(picked, rules, "service", {"target_code": "rule_service"})


def post_lines(lines: DataFrame, rules: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Map, convert and route lines; one row per line with outcome and first failing reason.

    ``lines`` carries glukid, company_code, business_unit, object_account, subsidiary, transaction_date,
    amount and source_currency.  Output keeps those and adds the posting columns.
    """
    resolved = resolve_targets(lines, rules, "transaction_date", settings)
    return route_lines(with_base_rate(resolved, rates, "source_currency", "transaction_date", "fx", settings),
                       lines.columns, settings)


def route_lines(priced: DataFrame, keep: list, settings: Settings = DEFAULT) -> DataFrame:
    """Route lines that have rule targets and ``fx_rate``; returns the columns in ``keep`` and the posting columns."""
    mapped = F.col("account_line_no").isNotNull()
    nature = F.col("target_nature")
    amount_source = F.abs(F.col("amount") * F.col("sign_multiplier")).cast(MONEY)
    period = period_id("transaction_date")
    period_ok = is_configured_period(period, settings.first_period, settings.last_period)
    centre = F.when(nature == "COST", F.col("rule_centre"))
    service = F.when(nature == "REVENUE", F.col("rule_service"))
    reason = (F.when(~mapped, "UNMAPPED_ACCOUNT")
              .when(F.col("fx_rate").isNull(), "FX_RATE_MISSING")
              .when(~period_ok, "PERIOD_NOT_CONFIGURED")
              .when((nature == "COST") & centre.isNull(), "UNMAPPED_COST_CENTRE")
              .when((nature == "REVENUE") & service.isNull(), "UNMAPPED_SERVICE")
              .when(~nature.isin("COST", "REVENUE"), "UNMAPPED_ACCOUNT"))
    outcome = F.when(reason.isNotNull(), "REJECTED").when(nature == "COST", "ACTUAL").otherwise("REVENUE")
    return priced.select(
        *keep,
        F.col("glukid").cast("string").alias("source_row_id"),
        outcome.alias("outcome"),
        reason.alias("reason"),
        period.alias("period_id"),
        F.col("category_code"),
        centre.alias("centre_code"),
        service.alias("service_code"),
        amount_source.alias("amount_source"),
        F.col("fx_rate"),
        round_money(amount_source * F.col("fx_rate")).alias("amount_base"),
        (F.col("amount") * F.col("sign_multiplier") < 0).alias("is_reversal"),
    )


def posting_detail(gl: DataFrame, rules: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Posting of every kept actuals line: latest version, dated, with an amount."""
    lines = posting_input(gl, settings.ledger_type, settings)
    kept = lines.where((F.col("gldgj") > 0) & F.col("amount").isNotNull()).drop("gldgj")
    return post_lines(kept, rules, rates, settings)


def ledger_posting(gl: DataFrame, rules: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return posting_detail(gl, rules, rates, settings).select(*POSTING_COLUMNS)


def ledger_rejects(posting: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rejected lines of a posting detail frame as data-quality issues."""
    return posting.where(F.col("outcome") == "REJECTED").select(
        F.lit(settings.ledger_source_system).alias("source_system"), "source_row_id",
        F.col("reason").alias("issue_type"), F.lit("ERROR").alias("severity"),
        "business_unit", "object_account", "subsidiary", "source_currency", "transaction_date")


FACT_COLUMNS = ["source_system", "source_row_id", "outcome", "period_id", "category_code", "centre_code",
                "service_code", "amount_base"]


def posted_facts(posting: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return posting.where(F.col("outcome").isin("ACTUAL", "REVENUE")).select(
        F.lit(settings.ledger_source_system).alias("source_system"), *FACT_COLUMNS[1:])


def ledger_fact_upsert(existing_facts: DataFrame, batch_facts: DataFrame) -> DataFrame:
    """Merge a batch of posted facts into existing facts by (source_system, source_row_id)."""
    return upsert(existing_facts.select(*FACT_COLUMNS), batch_facts.select(*FACT_COLUMNS),
                  ["source_system", "source_row_id"])


def ledger_ingestion(gl: DataFrame, rules: DataFrame, rates: DataFrame, date_from="2018-01-01",
                     date_to="2025-12-31", settings: Settings = DEFAULT, keep: tuple = ()) -> DataFrame:
    """Outcome of every staged line of a batch: posted, rejected by posting, or invalid (date or amount).

    Lines are staged (latest version per id), then those dated in the range are posted and those
    without a usable date are kept as INVALID_DATE rejects.  Invalid lines go through posting with the others, so the
    ledger is read once; they keep no targets.  ``keep`` names further ledger columns to carry along.
    """
    dated = F.coalesce(F.col("gldgj") > 0, F.lit(False))
    in_range = F.col("transaction_date").between(F.lit(to_date_value(date_from)), F.lit(to_date_value(date_to)))
    invalid = F.when(~dated, "INVALID_DATE").when(F.col("amount").isNull(), "INVALID_AMOUNT")
    lines = posting_input(gl, settings.ledger_type, settings, keep=keep).where(~dated | in_range)
    posted = post_lines(lines.withColumn("invalid", invalid).drop("gldgj"), rules, rates, settings)
    valid = F.col("invalid").isNull()
    outcome = F.when(valid, F.col("outcome")).otherwise("REJECTED").alias("outcome")
    return posted.select(*keep, "source_row_id", outcome, F.coalesce("invalid", "reason").alias("reason"),
                         *[F.when(valid, F.col(c)).alias(c) for c in INGESTION_COLUMNS[3:]])


def default_batch_id() -> int:
    return int(dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S"))


def updated_at() -> Column:
    """When a ledger row was last updated: its CYYDDD date and HHMMSS time, NULL when they form none."""
    stamp = F.concat(F.date_format(valid_cyyddd_to_date("glupmj"), "yyyy-MM-dd"), F.lpad(F.col("glupmt").cast("string"), 6, "0"))
    return F.try_to_timestamp(stamp, F.lit("yyyy-MM-ddHHmmss"))
