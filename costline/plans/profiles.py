"""Profiles of monthly ledger loads, kept as small summaries that add up without the lines.

A summary holds counts, a sketch of the line ids and a sketch of the amounts.  Sketches of several loads merge, so a
new load is compared with all earlier ones without reading those again.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costline.functions.dates import valid_cyyddd_to_date

SUMMARY_SCHEMA = "load_month string, row_count bigint, null_amounts bigint, ids binary, amounts binary"
# Sizes of the sketches: ids are counted within about 1 percent (one standard deviation), shares of amounts
# within about 0.2 percent.
_ID_BITS, _AMOUNT_SIZE = 14, 2000
# Amounts are compared where each side has reached another 200th of its rows.
_STEPS = 200


def load_summaries(gl: DataFrame) -> DataFrame:
    """One summary per month in which lines were last updated; rows without a valid update day are left out."""
    size = F.abs("glaa").cast("double")
    return gl.withColumn("load_month", F.date_format(valid_cyyddd_to_date("glupmj"), "yyyy-MM")).where(
        "load_month is not null").groupBy("load_month").agg(
        F.count("*").alias("row_count"), F.count_if(F.col("glaa").isNull()).alias("null_amounts"),
        F.hll_sketch_agg("glukid", _ID_BITS).alias("ids"), F.kll_sketch_agg_double(size, _AMOUNT_SIZE).alias("amounts"))


def store_summaries(spark: SparkSession, gl: DataFrame, folder: str) -> DataFrame:
    """Summarise the months of ``gl`` that ``folder`` does not hold yet, add them, and return all summaries."""
    try:
        known = spark.read.schema(SUMMARY_SCHEMA).parquet(folder)
        gl = gl.withColumn("_month", F.date_format(valid_cyyddd_to_date("glupmj"), "yyyy-MM")).join(
            F.broadcast(known.select(F.col("load_month").alias("_month"))), "_month", "left_anti")  # a row per month
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    load_summaries(gl).write.mode("append").parquet(folder)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(folder)


def load_profile(summaries: DataFrame) -> DataFrame:
    """Per load its size, distinct lines, median amount and drift, from the summaries alone.

    ``drift`` is the largest difference between the shares of amounts up to any value in this load and in all
    earlier ones together.
    """
    # One row per month, so one task merges them in order.
    so_far = Window.orderBy("load_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("load_month").rowsBetween(Window.unboundedPreceding, -1)
    rows = summaries.withColumns({
        "lines_so_far": F.hll_sketch_estimate(F.hll_union_agg("ids").over(so_far)),
        "before": F.kll_merge_agg_double("amounts").over(earlier)})
    has = lambda sketch: F.coalesce(F.kll_sketch_get_n_double(sketch), F.lit(0)) > 0
    both = has("amounts") & has("before")
    places = F.array(*[F.lit((i + 1) / _STEPS) for i in range(_STEPS)])
    rows = rows.withColumns({side: F.when(both, F.kll_sketch_get_quantile_double(sketch, places))
                             for side, sketch in (("new", "amounts"), ("old", "before"))})
    # The share of rows up to x is the number of steps whose amount is at most x.
    share = lambda side, x: F.size(F.filter(side, lambda amount: amount <= x)) / _STEPS
    gaps = F.transform(F.array_union("new", "old"), lambda x: F.abs(share("new", x) - share("old", x)))
    return rows.select("load_month", "row_count", "null_amounts", F.hll_sketch_estimate("ids").alias("distinct_lines"), "lines_so_far",
                       F.when(has("amounts"), F.kll_sketch_get_quantile_double("amounts", F.lit(0.5))).alias("median_amount"),
                       F.array_max(gaps).alias("drift"))


def ledger_load_profile(spark: SparkSession, gl: DataFrame, folder: str) -> DataFrame:
    return load_profile(store_summaries(spark, gl, os.path.join(folder, "summaries")))
