"""Remove lines that many documents share, such as menus, notices and licence headers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.llm.frames import WHITE_SPACE, sha256_hex, stored, table
from costline.operators.lookup import small_side


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case; other letters stay."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(key) == F.char_length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(
        F.translate(key, string.ascii_uppercase, string.ascii_lowercase))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop every line whose key stands in at least ``min_documents`` documents.

    Returns the columns of ``docs`` with the remaining lines as text, plus ``n_lines`` (before) and
    ``n_dropped``; columns of these names are replaced.  Lines end at ``\\n``.  Keys shorter than
    ``min_chars`` are never dropped.  A null text counts as one empty line and stays null.  Repeated
    rows (same id and text) count as one document and get the same result; rows that share an id but
    not the text are told apart when lines are dropped.

    Only line hashes are shuffled to count documents; texts move once, to meet their own flags.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    identity = [F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("version")]
    lines = (
        docs.select(*identity, F.posexplode(F.split(text, "\n", -1)).alias("position", "line"))
        .withColumn("key", line_key(F.col("line")))
        .withColumn("counted", F.char_length("key") >= min_chars)
        # 128 bits; a line that is not counted gets a hash of its own place, which spreads blank lines.
        .select("id", "version", "position", "counted",
                F.when(F.col("counted"), F.xxhash64("key"))
                .otherwise(F.xxhash64("version", "position")).alias("hash"),
                F.xxhash64(F.lit(1), "key").alias("check"))
    )
    lines = stored(lines, "lines")
    common = (
        lines.where("counted").select("hash", "check", "id").distinct()
        .groupBy("hash", "check").count()
        .where(F.col("count") >= min_documents)
        .select("hash", "check", F.lit(True).alias("counted"), F.lit(True).alias("drop"))
    )
    # If the list of common lines is small, each task gets all of it, and no task all copies of one line.
    common = small_side(stored(common, "common"))
    flags = (
        lines.join(common, ["hash", "check", "counted"], "left")
        .groupBy("id", "version")
        .agg(F.sort_array(F.collect_set(F.struct("position", F.coalesce("drop", F.lit(False)).alias("drop"))))
             .alias("flags"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *identity)
    own = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    joined = rows.alias("r").join(
        flags.alias("f"), F.expr("r.id <=> f.id and r.version = f.version"), "left")
    kept = F.array_join(F.filter(F.split(own, "\n", -1), lambda line, i: ~F.get(F.col("flags"), i)["drop"]), "\n")
    dropped = F.size(F.filter("flags", lambda flag: flag["drop"])).cast("long")
    result = joined.select(
        "row", F.size("flags").cast("long").alias("lines"), dropped.alias("dropped"), kept.alias("kept"))
    text = F.when(F.col("dropped") == 0, F.col("row").getField(text_col)).otherwise(F.col("kept"))
    columns = [(text if c == text_col else F.col("row").getField(c)).alias(c)
               for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return result.select(*columns, F.col("lines").alias("n_lines"), F.col("dropped").alias("n_dropped"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many lines it had and lost, and the digest of what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", sha256_hex(F.coalesce("text", F.lit(""))).alias("kept_sha256"))
