"""Currency: rate tables, as-of rates, conversions and reference-rate feeds.

All analytics are in the base currency.  Only ``currency -> base`` rates are
consulted; other pairs are derived: inverse for base to currency, and a cross
rate through the base otherwise.  Derived rates are rounded half-up to 10
decimals and converted amounts to 4.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.functions.dates import cyyddd_to_date, year_end
from costline.functions.numbers import MONEY, RATE
from costline.functions.text import currency_code, strip
from costline.operators.asof import asof_latest, daily_validity
from costline.operators.lookup import small_side
from costline.operators.merge import latest_per_key, upsert
from costline.settings import ANNUAL_POLICIES, DEFAULT, Settings

RATE_KEY = ["rate_date", "from_currency", "to_currency", "provider"]
RATE_COLUMNS = RATE_KEY[:3] + ["provider", "rate", "is_estimated", "loaded_at"]
# Text values of is_estimated that mean true.
ESTIMATED_TRUE = ("1", "true", "TRUE")


def clean_quotes(quotes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    prov = F.coalesce(F.when(strip("provider") != "", strip("provider")), F.lit(settings.manual_fx_provider))
    return quotes.select(
        F.col("rate_date").cast("date").alias("rate_date"),
        F.upper(strip("from_currency")).alias("from_currency"),
        F.upper(strip("to_currency")).alias("to_currency"),
        prov.alias("provider"),
        F.col("rate").cast(RATE).alias("rate"),
        F.coalesce(strip("is_estimated").isin(*ESTIMATED_TRUE), F.lit(False)).alias("is_estimated"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )


def fx_rate_load(quotes: DataFrame, existing: DataFrame | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Rate table: one row per (date, pair, provider), the latest load winning (then the larger rate)."""
    incoming = latest_per_key(clean_quotes(quotes, settings), RATE_KEY,
                              [F.col("loaded_at").desc(), F.col("rate").desc()]).select(*RATE_COLUMNS)
    if existing is None:
        return incoming
    return upsert(existing.select(*RATE_COLUMNS), incoming, RATE_KEY)


def base_rate_points(rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One rate to the base per (currency, rate_date): latest load, then provider ascending."""
    to_base = rates.where((F.col("to_currency") == settings.base_currency)
                          & (F.col("from_currency") != settings.base_currency))
    best = latest_per_key(to_base, ["from_currency", "rate_date"],
                          [F.col("loaded_at").desc(), F.col("provider").asc()])
    return best.select(F.col("from_currency").alias("currency"), "rate_date", "rate", "provider", "is_estimated")


def daily_base_rates(rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Usable rate to the base for every (currency, day) it is valid, within the maximum age.

    Size is bounded by currencies x rate history span, independent of the facts.
    """
    points = base_rate_points(rates, settings)
    return daily_validity(points, ["currency"], "rate_date", settings.max_rate_age_days, "day").select(
        "currency", "day", "rate", "rate_date", "provider")


def ledger_currency_probes(gl: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct (currency, date) of dated ledger rows, base currency excluded."""
    cur = currency_code("glcrcd", settings.base_currency)
    return (gl.where(F.col("gldgj") > 0)
            .select(cur.alias("currency"), cyyddd_to_date("gldgj").alias("probe_date"))
            .where(F.col("currency") != settings.base_currency).distinct())


def fx_asof(probes: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """For (currency, probe_date) probes: latest rate to base on or before the date, its age and status."""
    points = base_rate_points(rates, settings)
    found = asof_latest(probes.select("currency", "probe_date"), points, ["currency"], "probe_date", "rate_date",
                        ["rate", "provider"])
    age = F.datediff("probe_date", "rate_date")
    status = (F.when(F.col("rate_date").isNull(), "MISSING")
              .when(age <= settings.max_rate_age_days, "OK").otherwise("STALE"))
    return found.select("currency", "probe_date", "rate_date", "rate", "provider", age.alias("age_days"),
                        status.alias("status"))


_daily_cache: "WeakKeyDictionary[DataFrame, dict]" = WeakKeyDictionary()


def _daily(rates: DataFrame, settings: Settings) -> DataFrame:
    """The daily rate table of a rate frame, built once per frame so its size is checked once."""
    per = _daily_cache.setdefault(rates, {})
    if settings not in per:
        per[settings] = daily_base_rates(rates, settings)
    return per[settings]


def _rate_lookup(rates: DataFrame, settings: Settings, tag: str) -> DataFrame:
    daily = _daily(rates, settings)
    return small_side(daily.select(
        F.col("currency").alias(f"{tag}_currency"), F.col("day").alias(f"{tag}_day"),
        F.col("rate").alias(f"{tag}_rate"), F.col("rate_date").alias(f"{tag}_rate_date"),
        F.col("provider").alias(f"{tag}_provider")), source=daily)


def with_base_rate(frame: DataFrame, rates: DataFrame, currency_col: str, date_col: str, prefix: str,
                   settings: Settings = DEFAULT) -> DataFrame:
    """Adds ``{prefix}_rate/_rate_date/_provider`` of ``currency -> base`` at the date (NULL when unusable).

    The base currency converts at 1 with provider IDENTITY on the same date.
    """
    lk = _rate_lookup(rates, settings, f"__{prefix}")
    j = frame.join(lk, (F.col(currency_col) == F.col(f"__{prefix}_currency"))
                   & (F.col(date_col) == F.col(f"__{prefix}_day")), "left")
    is_base = F.col(currency_col) == settings.base_currency
    return j.select(
        *frame.columns,
        F.when(is_base, F.lit(1).cast(RATE)).otherwise(F.col(f"__{prefix}_rate")).alias(f"{prefix}_rate"),
        F.when(is_base, F.col(date_col)).otherwise(F.col(f"__{prefix}_rate_date")).alias(f"{prefix}_rate_date"),
        F.when(is_base, F.lit("IDENTITY")).otherwise(F.col(f"__{prefix}_provider")).alias(f"{prefix}_provider"),
    )


def cross_rate(src_rate: Column, tgt_rate: Column) -> Column:
    # decimal(18,10) / decimal(18,10) keeps 20 decimals before rounding to 10.
    return F.round(src_rate.cast(RATE) / tgt_rate.cast(RATE), 10).cast(RATE)


def convert_frame(frame: DataFrame, rates: DataFrame, amount_col: str, currency_col: str, date_col: str,
                  target: str, settings: Settings = DEFAULT) -> DataFrame:
    """Adds rate, rate_date, provider, amount_target and status for conversion into ``target``."""
    base = settings.base_currency
    f = with_base_rate(frame, rates, currency_col, date_col, "__src", settings)
    f = f.withColumn("__tgt_currency", F.lit(target))
    f = with_base_rate(f, rates, "__tgt_currency", date_col, "__tgt", settings)
    src = F.col(currency_col)
    same = src == F.lit(target)
    rate = (F.when(same, F.lit(1).cast(RATE))
            .when(F.lit(target) == base, F.col("__src_rate"))
            .when(src == base, cross_rate(F.lit(1), F.col("__tgt_rate")))
            .otherwise(cross_rate(F.col("__src_rate"), F.col("__tgt_rate"))))
    rate_date = (F.when(same, F.col(date_col))
                 .when(F.lit(target) == base, F.col("__src_rate_date"))
                 .when(src == base, F.col("__tgt_rate_date"))
                 .otherwise(F.least(F.col("__src_rate_date"), F.col("__tgt_rate_date"))))
    provider = (F.when(same, F.lit("IDENTITY"))
                .when(F.lit(target) == base, F.col("__src_provider"))
                .when(src == base, F.col("__tgt_provider"))
                .otherwise(F.concat_ws("|", F.col("__src_provider"), F.col("__tgt_provider"))))
    ok = rate.isNotNull()
    out = f.select(*frame.columns,
                   F.when(ok, rate).alias("rate"),
                   F.when(ok, rate_date).alias("rate_date"),
                   F.when(ok, provider).alias("provider"))
    return out.withColumn("amount_target", F.round(F.col(amount_col) * F.col("rate"), 4).cast(MONEY)).withColumn(
        "status", F.when(F.col("rate").isNull(), "FX_RATE_MISSING").otherwise("OK"))


def fx_annual_average(rates: DataFrame) -> DataFrame:
    """Yearly unweighted mean per pair over all dates and providers."""
    return (rates.groupBy("from_currency", "to_currency", F.year("rate_date").alias("year"))
            .agg(F.round(F.avg(F.col("rate").cast(RATE)), 10).cast(RATE).alias("average_rate"),
                 F.count(F.lit(1)).alias("observations"),
                 F.bool_or("is_estimated").alias("is_estimated"),
                 F.array_join(F.array_sort(F.collect_set("provider")), ",").alias("providers"))
            .withColumn("rate_date", year_end(F.col("year"))))


def annual_rates(probes: DataFrame, rates: DataFrame, policy: str = "ANNUAL_AVERAGE",
                 settings: Settings = DEFAULT) -> DataFrame:
    """For (reporting_year, source_currency) probes: the annual rate to base under ``policy``."""
    if policy not in ANNUAL_POLICIES:
        raise ValueError(f"unknown annual policy {policy!r}; expected one of {ANNUAL_POLICIES}")
    base = settings.base_currency
    p = probes.select("reporting_year", "source_currency").distinct().withColumn(
        "rate_date", year_end(F.col("reporting_year")))
    is_base = F.col("source_currency") == base
    if policy == "ANNUAL_AVERAGE":
        avg = small_side(fx_annual_average(rates).where(F.col("to_currency") == base).select(
            F.col("from_currency").alias("__cur"), F.col("year").alias("__year"),
            F.col("average_rate").alias("__rate"),
            F.concat(F.lit("ANNUAL_AVERAGE["), F.col("providers"), F.lit("]")).alias("__provider")), source=rates)
        j = p.join(avg, (F.col("source_currency") == F.col("__cur")) & (F.col("reporting_year") == F.col("__year")),
                   "left")
    else:
        j = with_base_rate(p, rates, "source_currency", "rate_date", "__ye", settings).select(
            *p.columns, F.col("__ye_rate").alias("__rate"), F.col("__ye_provider").alias("__provider"))
    rate = F.when(is_base, F.lit(1).cast(RATE)).otherwise(F.col("__rate"))
    provider = F.when(is_base, F.lit("IDENTITY")).otherwise(F.col("__provider"))
    return j.select("reporting_year", "source_currency", rate.alias("rate"), "rate_date",
                    F.when(rate.isNotNull(), provider).alias("provider"),
                    F.when(rate.isNull(), "FX_RATE_MISSING").otherwise("OK").alias("status"))


def available_currencies(rates: DataFrame, target: str) -> DataFrame:
    """Source currencies with a rate to ``target``, plus the target itself."""
    spark = rates.sparkSession
    src = rates.where(F.col("to_currency") == target).select(F.col("from_currency").alias("currency"))
    return src.unionByName(spark.range(1).select(F.lit(target).alias("currency"))).distinct()


def display_rate(spark, rates: DataFrame, display_currency: str, on_date, settings: Settings = DEFAULT) -> DataFrame:
    """One row: the base -> display rate on a date (inverse of display -> base), or 1 in the base currency."""
    one = spark.range(1).select(F.lit(settings.base_currency).alias("cur"), F.lit(on_date).cast("date").alias("d"),
                                F.lit(1).cast(MONEY).alias("amt"))
    conv = convert_frame(one, rates, "amt", "cur", "d", display_currency, settings)
    ok = F.col("rate").isNotNull()
    return conv.select(F.when(ok, F.lit(display_currency)).otherwise(F.lit(settings.base_currency))
                       .alias("display_currency"),
                       F.when(ok, F.col("rate")).otherwise(F.lit(1).cast(RATE)).alias("display_rate"))


# Reference-rate documents: an envelope with a Cube that holds dated Cubes, which hold the quotes.
_ENVELOPE = ("Cube array<struct<Cube array<struct<_time string, "
             "Cube array<struct<_currency string, _rate string>>>>>>")


def ecb_quotes(feeds: DataFrame) -> DataFrame:
    """Every (feed, date, currency, units per EUR) quote of reference-rate XML documents, EUR included."""
    parsed = F.from_xml("xml", _ENVELOPE, {"ignoreNamespace": "true"})
    days = feeds.select("feed_id", "fetched_at", F.explode(F.flatten(parsed["Cube"]["Cube"])).alias("day")).select(
        "feed_id", "fetched_at", F.trim("day._time").try_cast("date").alias("rate_date"), "day.Cube").where(
        "rate_date is not null")
    quotes = days.select("feed_id", "fetched_at", "rate_date", F.explode("Cube").alias("q")).select(
        "feed_id", "fetched_at", "rate_date", F.upper(F.trim("q._currency")).alias("currency"),
        F.trim("q._rate").try_cast(RATE).alias("units_per_eur"))
    quotes = quotes.where((F.col("currency") != "") & F.col("units_per_eur").isNotNull())
    euro = days.select("feed_id", "fetched_at", "rate_date", F.lit("EUR").alias("currency"),
                       F.lit(1).cast(RATE).alias("units_per_eur"))
    return quotes.unionByName(euro)


def ecb_rate_load(feeds: DataFrame) -> DataFrame:
    """One quote per (rate_date, currency); the latest fetched feed wins; ``feeds`` counts carriers."""
    q = ecb_quotes(feeds)
    counts = q.groupBy("rate_date", "currency").agg(F.countDistinct("feed_id").alias("feeds"))
    best = latest_per_key(q, ["rate_date", "currency"], [F.col("fetched_at").desc(), F.col("feed_id").desc()])
    return best.join(counts, ["rate_date", "currency"]).select("rate_date", "currency", "units_per_eur", "feeds")


def ecb_rebase(quotes: DataFrame, settings: Settings = DEFAULT, strict: bool = False) -> DataFrame:
    """Rates to the base (provider ECB) from euro-based quotes; dates without the base are reported."""
    base = settings.base_currency
    base_q = quotes.where(F.col("currency") == base).select("rate_date", F.col("units_per_eur").alias("__base"))
    j = quotes.join(base_q, "rate_date", "left")
    ok = j.where(F.col("__base").isNotNull()).select(
        "rate_date", "currency", F.lit(base).alias("to_currency"),
        cross_rate(F.col("__base"), F.col("units_per_eur")).alias("rate"),
        F.lit("ECB").alias("provider"), F.lit(False).alias("is_estimated"), F.lit("OK").alias("status"))
    missing = (j.where(F.col("__base").isNull()).select("rate_date").distinct()
               .select("rate_date", F.lit(None).cast("string").alias("currency"), F.lit(base).alias("to_currency"),
                       F.lit(None).cast(RATE).alias("rate"), F.lit("ECB").alias("provider"),
                       F.lit(False).alias("is_estimated"), F.lit("BASE_MISSING").alias("status")))
    if strict and missing.limit(1).count() > 0:
        raise ValueError("reference-rate feed lacks the base currency on at least one date")
    return ok.unionByName(missing)


def ecb_rate_rows(rebased: DataFrame, loaded_at) -> DataFrame:
    """Rebased ECB rates shaped as rate-table rows, for upserting into the rate table."""
    return rebased.where(F.col("status") == "OK").select(
        "rate_date", F.col("currency").alias("from_currency"), "to_currency", "provider", "rate", "is_estimated",
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"))
