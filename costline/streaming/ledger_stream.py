"""Continuous ledger posting with Structured Streaming.

Posting a ledger line depends only on that line's version and on static
rules, rates and dimensions, so each micro-batch posts its own rows, stamped
with the line version (glupmj, glupmt), and appends them to a posting log.
The current facts are the latest version per line id read from the log:

* arrival order does not matter: an older version that lands late loses to
  the newer one already in the log;
* exact repeats and replayed micro-batches (after a crash between the write and
  the checkpoint commit) write identical rows, which collapse on read;
* progress lives in the stream checkpoint, so a restart resumes from the last
  committed offsets without loss.

The log is append-only: nothing is overwritten or deleted, so a lost executor
or a restarted job can only add copies, never lose rows.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costline.functions.numbers import MONEY
from costline.functions.text import currency_code, strip_or_empty
from costline.functions.dates import cyyddd_to_date
from costline.operators.merge import latest_per_key
from costline.plans.ledger import INGESTION_COLUMNS, is_ledger_type, post_lines
from costline.settings import DEFAULT, Settings

STREAM_COLUMNS = INGESTION_COLUMNS + ["glupmj", "glupmt"]


def post_versions(rows: DataFrame, rules: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Post every raw version of the ledger type; undated or amountless versions are INVALID rejects."""
    aa = rows.where(is_ledger_type(settings.ledger_type)).select(
        "glukid", "gldgj", "glupmj", "glupmt",
        strip_or_empty("glco").alias("company_code"),
        strip_or_empty("glmcu").alias("business_unit"),
        strip_or_empty("globj").alias("object_account"),
        strip_or_empty("glsub").alias("subsidiary"),
        cyyddd_to_date("gldgj").alias("transaction_date"),
        F.col("glaa").alias("amount"),
        currency_code("glcrcd", settings.base_currency).alias("source_currency"),
    ).distinct()
    ok = aa.where((F.col("gldgj") > 0) & F.col("amount").isNotNull()).drop("gldgj")
    posted = post_lines(ok, rules, rates, settings).select(*STREAM_COLUMNS)
    bad = aa.where(~((F.col("gldgj") > 0) & F.col("amount").isNotNull()))
    reason = F.when(F.col("gldgj").isNull() | (F.col("gldgj") <= 0), "INVALID_DATE").otherwise("INVALID_AMOUNT")
    rejected = bad.select(
        F.col("glukid").cast("string").alias("source_row_id"), F.lit("REJECTED").alias("outcome"),
        reason.alias("reason"), F.lit(None).cast("string").alias("period_id"),
        F.lit(None).cast("string").alias("category_code"), F.lit(None).cast("string").alias("centre_code"),
        F.lit(None).cast("string").alias("service_code"), F.lit(None).cast(MONEY).alias("amount_base"),
        "glupmj", "glupmt")
    return posted.unionByName(rejected)


def current_facts(log: DataFrame) -> DataFrame:
    """One row per line id: the posting of its latest version (copies from replays collapse)."""
    latest = latest_per_key(log.select(*STREAM_COLUMNS).distinct(), ["source_row_id"],
                            [F.col("glupmj").desc(), F.col("glupmt").desc()])
    return latest.select(*INGESTION_COLUMNS)


def read_current_facts(spark: SparkSession, log_dir: str) -> DataFrame:
    return current_facts(spark.read.parquet(log_dir))


def start_ledger_stream(spark: SparkSession, landing_dir: str, log_dir: str, rules: DataFrame, rates: DataFrame,
                        schema, checkpoint_dir: str, settings: Settings = DEFAULT,
                        max_files_per_trigger: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Start posting ledger files as they land in ``landing_dir``; returns the running query.

    ``checkpoint_dir`` is this stream's own folder on shared storage; started again with it, also in a new
    session, the stream goes on where it stopped.  With ``available_now`` the query processes what has landed and stops.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def post_batch(batch: DataFrame, epoch_id: int) -> None:
        out = post_versions(batch, rules, rates, settings).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        out.write.mode("append").partitionBy("epoch").parquet(log_dir)

    writer = stream.writeStream.foreachBatch(post_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
