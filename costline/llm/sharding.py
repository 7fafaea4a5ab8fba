"""Deal rows over numbered shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, so no table of assignments is kept.
When shards are appended, a key either stays where it is or moves to a new shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from costline.llm.frames import stored, table
from costline.operators.lookup import small_side
from costline.session import new_run_dir

# Multiplier of the linear congruential generator that draws each key's jumps.
_STEP = np.uint64(2862933555777941757)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each unsigned 64-bit key.

    Each key jumps ahead from shard 0 by growing distances; its shard is the last one it reaches.
    """
    state, reached = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * _STEP + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead = ((reached[moving] + 1) * ((1 << 31) / draw)).astype(np.int64)
        stays = ahead < shards
        moving = moving[stays]
        reached[moving] = ahead[stays]
    return reached


def shard_of(key: Column | str, shards: int) -> Column:
    """The shard of each key among ``shards``; null keys share one."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("int")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hashes in batches:
            yield pa.array(jump(hashes.to_numpy().view(np.uint64), shards).astype(np.int32))

    return place(F.xxhash64(key))


def write_shards(docs: DataFrame, shards: int, key_col: str = "doc_id", folder: str | None = None) -> DataFrame:
    """Write rows to one folder per shard and read them back with ``shard`` and ``slot``.

    ``folder`` must be new; by default it is one on the cluster's shared storage.  ``slot`` numbers the rows
    of a shard from 0 without gaps: it is the row's place in the shard's files, so it holds as long as the
    files do.  All rows are kept, repeated ones and those with a null key too.  A shard with many rows is
    written by many tasks.  Columns of the input named ``shard`` or ``slot`` are replaced.
    """
    folder = folder or new_run_dir(docs.sparkSession, name="shards")
    placed = docs.drop("shard", "slot").withColumn("shard", shard_of(f"`{key_col}`", shards))
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(folder)
    return read_shards(docs.sparkSession, folder, placed.schema)


def read_shards(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The rows that ``write_shards`` wrote to ``folder``, with ``shard`` and ``slot``."""
    rows = spark.read.schema(schema).parquet(folder)
    file, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    sizes = rows.groupBy("shard", file.alias("file")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(W.partitionBy("shard").orderBy("file")) - F.col("rows")
    starts = stored(sizes.select("file", before.alias("start")), "shard-files")
    located = rows.select(*rows.columns, file.alias("_file"), place.alias("_row"))
    return located.join(small_side(starts), F.col("_file") == F.col("file")).select(
        *rows.columns, (F.col("start") + F.col("_row")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard and place in it, and its shard if there were one more."""
    dealt = write_shards(table(spark, folder, "documents").select("doc_id", "text"), shards)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return dealt.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", shards + 1).alias("grown_shard"))
