"""Checks of the loaded ledger: lines booked twice, and differences from the source's own inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ALIKE = ["company_code", "business_unit", "object_account", "subsidiary", "amount_source", "source_currency"]
DOUBLE_COLUMNS = ["source_row_id", "earlier_row_id", "transaction_date", "days_apart", "company_code", "business_unit",
                  "object_account", "amount_source", "source_currency"]


def double_postings(staged: DataFrame, max_days: int = 30) -> DataFrame:
    """Lines with an alike line at most ``max_days`` earlier: same keys, amount and currency.

    Each line is compared with the last alike one before it, in the order of date and line id.  Standing charges can
    give one key very many lines, so a key is cut into slices of time; the first line of a slice is
    compared with the last of the slice before.
    """
    rows = staged.where("transaction_date is not null and amount_source <> 0").select(
        *_ALIKE, "transaction_date", F.col("source_row_id").cast("bigint").alias("id"),
        F.floor(F.datediff("transaction_date", F.lit("1970-01-01").cast("date")) / max(max_days, 1)).alias("slice"))
    place = F.struct("transaction_date", "id")
    order = Window.partitionBy(*_ALIKE, "slice").orderBy("transaction_date", "id")
    rows = rows.withColumns({"before": F.lag(place).over(order), "is_last": F.lead("id").over(order).isNull()})
    lasts = rows.where("is_last").select(*_ALIKE, (F.col("slice") + 1).alias("slice"), place.alias("last"))
    heads = rows.where("before is null").drop("before").join(lasts, [*_ALIKE, "slice"]).withColumnRenamed("last", "before")
    pairs = rows.where("before is not null").unionByName(heads)
    return pairs.withColumn("days_apart", F.datediff("transaction_date", "before.transaction_date")).where(
        F.col("days_apart") <= max_days).select(
        F.col("id").cast("string").alias("source_row_id"), F.col("before.id").cast("string").alias("earlier_row_id"), *DOUBLE_COLUMNS[2:])


def ledger_source_diff(gl: DataFrame, inventory: DataFrame) -> DataFrame:
    """Lines that are not the same in the loaded ledger and in the source's inventory, with the kind of difference.

    Both sides meet by line id.  The latest version of a loaded line counts, which an aggregate before the shuffle
    finds.
    """
    stamp = lambda side: F.struct(f"{side}.glupmj", f"{side}.glupmt")
    loaded = gl.groupBy("glukid").agg(F.max(F.struct("glupmj", "glupmt", "glaa")).alias("loaded"))
    source = inventory.select("glukid", F.struct("glupmj", "glupmt", "glaa").alias("source"))
    status = (F.when(F.col("loaded").isNull(), "MISSING").when(F.col("source").isNull(), "DELETED")
              .when(stamp("source") > stamp("loaded"), "OUTDATED").when(stamp("source") < stamp("loaded"), "AHEAD")
              .when(~F.col("source.glaa").eqNullSafe(F.col("loaded.glaa")), "CHANGED"))
    amount = lambda side: F.coalesce(f"{side}.glaa", F.lit(0))
    return loaded.join(source, "glukid", "full_outer").withColumn("status", status).where("status is not null").select(
        "glukid", "status", F.col("loaded.glaa").alias("loaded_amount"), F.col("source.glaa").alias("source_amount"),
        (amount("source") - amount("loaded")).cast("decimal(18,2)").alias("difference"))
