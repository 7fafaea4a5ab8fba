"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists (name, function).  A function takes the session, the documents that are left and the
folder of input tables, and returns documents with the same columns; the last returns sequences.
``run`` writes what each stage returns to shared storage and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.llm.decontaminate import find_benchmark_leaks
from costline.llm.frames import stored, table
from costline.llm.language_id import identify_languages, language_model
from costline.llm.line_dedup import drop_common_lines
from costline.llm.packing import pack_documents
from costline.llm.simhash import near_duplicate_groups


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a ``key`` of their id and text, as ids can be null or repeated; null ids come last."""
    return docs.withColumn("key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash")))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keyed documents whose key is not in the only column of ``keys``."""
    return docs.join(keys.toDF("dropped"), F.expr("key <=> dropped"), "left_anti").drop("key")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language cannot be told."""
    keyed = _keyed(docs)
    found = identify_languages(keyed, language_model(docs), "key", declared=F.col("lang"), host=F.col("source"))
    return _without(keyed, found.where("not accepted").select("key"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that ten or more documents share; a document that was nothing else goes."""
    cleaned = drop_common_lines(docs)
    left = (F.col("n_dropped") == 0) | (F.btrim("text") != "")
    return cleaned.where(left).withColumn(
        "n_chars", F.when(F.col("n_dropped") == 0, F.col("n_chars")).otherwise(F.char_length("text"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group, with the smallest id."""
    keyed = _keyed(docs)
    first = near_duplicate_groups(keyed, "key").where("key <=> component_id").groupBy(F.col("key").alias("first")).agg(
        F.count("*").alias("copies"))
    kept = keyed.join(first, F.expr("key <=> first"))
    # Only repeated rows are grouped, so that most texts are not sorted.
    repeated = kept.where("copies > 1").groupBy("key").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return kept.where("copies = 1").select(docs.columns).union(repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark, unless it is only a few words long."""
    keyed = _keyed(docs)
    leaks = find_benchmark_leaks(keyed, table(spark, folder, "benchmark"), "key")
    return _without(keyed, leaks.where("not short").select("key"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of 4096, ready for training."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", remove_common_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the ``documents`` table."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
