"""Remove passages that an earlier document already holds, word for word.

Every run of ``window`` words is an edge in a graph of word runs.  Most edges occur once, so edges are
first sampled: each window is represented by the smallest hash among its short word runs, and only
windows whose representative occurs in two documents can be repeated.  Repeated edges that follow each
other in both documents without a branch are compacted to one passage with its source coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costline.llm.frames import sha256_hex, slices, stored, table
from costline.llm.words import find_words, mix, positions, shingles, text_bytes

# Words in the short runs that represent a window.
_RUN = 6


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and first words of the texts, the representative of each window and the offsets."""
    words = find_words(*text_bytes(texts))
    hashes = words.hashes()
    run = min(_RUN, window)
    runs, bounds = shingles(hashes, words.first, run)
    counts = np.maximum(np.diff(bounds) - (window - run), 0)
    at = positions(bounds[:-1], counts)
    smallest = runs[at]
    for k in range(1, window - run + 1):
        smallest = np.minimum(smallest, runs[at + k])
    return hashes, words.first, smallest, np.concatenate([[0], np.cumsum(counts)])


def _shared_representatives(docs: DataFrame, id_type: T.DataType, window: int) -> DataFrame:
    """Per document the window representatives that occur in another document too."""
    schema = T.StructType([T.StructField("id", id_type), T.StructField("variant", T.IntegerType()),
                           T.StructField("run", T.LongType()), T.StructField("known", T.BooleanType())])

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, _, smallest, bounds = _windows(batch.column("text"), window)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            order = np.lexsort((smallest, owner))
            smallest, owner = smallest[order], owner[order]
            new = np.ones(len(owner), bool)
            new[1:] = (smallest[1:] != smallest[:-1]) | (owner[1:] != owner[:-1])
            rows, found = pa.array(owner[new]), smallest[new]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("variant").take(rows), pa.array(found.view(np.int64)),
                 pa.array(_first_equal(found) < np.arange(len(found)))], names=schema.names)

    runs = docs.mapInArrow(represent, schema)
    repeated = runs.groupBy("run").count().where("count > 1").select(F.col("run").alias("repeated"))
    # A run seen before in its batch is known to be repeated.  Such rows are spread over all tasks, so
    # that a run in a large share of all documents does not meet in one.
    key = F.when(F.col("known"), F.xxhash64("id", "run")).otherwise(F.col("run"))
    return (runs.join(repeated, key == F.col("repeated"), "left").where("known or repeated is not null")
            .groupBy("id", "variant").agg(F.collect_list("run").alias("runs")))


def _first_equal(*keys: np.ndarray) -> np.ndarray:
    """For each row the index of the first row with equal keys."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    first = np.empty(len(order), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return first


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 13) -> DataFrame:
    """Remove each word covered by ``window`` words that also stand in a document with a smaller id.

    Returns the id column, ``kept`` (the words left, joined by one space), ``n_words``, ``n_removed`` and
    ``passages``: (start, length, source_id, source_start) in words of the input.  Windows are judged on
    the input.  Words are runs of anything but ASCII white space.  Null and empty texts have no words.
    Documents without an id lose nothing and cause no removal.  Repeated rows get the same result; rows
    that share an id but not the text do not count as each other's source.  Other columns are not read.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    # Sixteen bits of the text's hash tell apart rows that share an id.
    variant = F.xxhash64(text).bitwiseAND(F.lit(0xFFFF)).cast("int")
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), variant.alias("variant"), text.alias("text"))
    id_type = docs.schema["id"].dataType
    named = docs.where("id is not null")

    # A later copy of a whole text needs no windows of its own: its first copy is the source of all.
    same_text = W.partitionBy("hash", "check")
    copies = stored(
        named.select("id", "variant", F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("check"))
        .distinct().withColumn("copy_of", F.min("id").over(same_text)).where("copy_of < id")
        .select("id", "variant", "copy_of"), "copies")
    runs = stored(_shared_representatives(named, id_type, window).join(copies, ["id", "variant"], "left_anti"), "runs")

    # The texts are shuffled once: the plan uses their exchange here and again for the result.
    edges = _repeated_edges(named.join(runs, ["id", "variant"]), id_type, window)
    # Windows with a source in their own batch need no other and are spread over all tasks.
    spread = F.when(F.col("near_id").isNotNull(), F.xxhash64("id", "position"))
    same_words = W.partitionBy("edge", "check", spread).orderBy("id", "position")
    found = edges.withColumns({"source_id": F.coalesce("near_id", F.first("id").over(same_words)),
                               "source_start": F.coalesce("near_start", F.first("position").over(same_words))}
                              ).where("id > source_id")
    in_text = W.partitionBy("id", "variant").orderBy("position")
    step = F.col("position") - F.lag("position").over(in_text)  # 0 for repeated rows
    follows = ((step <= 1) & (F.lag("source_id").over(in_text) == F.col("source_id"))
               & (F.col("source_start") - F.lag("source_start").over(in_text) == step))
    passages = (
        found.withColumn("path", F.when(follows, 0).otherwise(1))
        .withColumn("path", F.sum("path").over(in_text))
        .groupBy("id", "variant", "path")
        .agg(F.min("position").alias("start"), (F.max("position") - F.min("position") + window).alias("length"),
             F.first("source_id").alias("source_id"), F.min("source_start").alias("source_start"))
        .groupBy("id", "variant")
        .agg(F.sort_array(F.collect_list(F.struct("start", "length", "source_id", "source_start"))).alias("passages"))
    )
    notes = passages.join(copies, ["id", "variant"], "full")
    joined = named.join(notes, ["id", "variant"], "left").select("id", "text", "passages", "copy_of")
    nameless = docs.where("id is null").select("id", "text", *[
        F.lit(None).cast(joined.schema[c].dataType).alias(c) for c in ("passages", "copy_of")])
    return _cut(joined.union(nameless), id_col, id_type, window)


def _repeated_edges(docs: DataFrame, id_type: T.DataType, window: int) -> DataFrame:
    """A hash (of 64 and 16 bits) and the place of every window whose representative other documents have too.

    ``near_id`` and ``near_start`` are the first place of the same words in an earlier document of the
    batch, if any.  Documents are sorted, so that a repeated task forms the same batches.
    """
    schema = T.StructType([T.StructField("id", id_type), T.StructField("variant", T.IntegerType()),
                           T.StructField("position", T.IntegerType()), T.StructField("edge", T.LongType()),
                           T.StructField("check", T.IntegerType()), T.StructField("near_id", id_type),
                           T.StructField("near_start", T.IntegerType())])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, first, smallest, bounds = _windows(batch.column("text"), window)
            shared = batch.column("runs").flatten().to_numpy().view(np.uint64)
            chosen = np.flatnonzero(np.isin(smallest, shared))
            owner = np.searchsorted(bounds, chosen, side="right") - 1
            position = (chosen - bounds[owner]).astype(np.int32)
            edge = shingles(hashes, first, window)[0][chosen]
            check = (shingles(mix(hashes), first, window)[0][chosen] >> np.uint64(48)).astype(np.int32)
            source = _first_equal(edge, check)
            ids = batch.column("id").take(pa.array(owner))
            near = pa.array(source, mask=pc.equal(ids, ids.take(pa.array(source))).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [ids, batch.column("variant").take(pa.array(owner)), pa.array(position), pa.array(edge.view(np.int64)),
                 pa.array(check), ids.take(near), pa.array(position).take(near)], names=schema.names)

    return docs.sortWithinPartitions("id", "variant").mapInArrow(edges, schema)


def _cut(docs: DataFrame, id_col: str, id_type: T.DataType, window: int) -> DataFrame:
    passage = docs.schema["passages"].dataType
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("kept", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("passages", passage)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, counts, removed, passages = [], [], [], batch.column("passages").to_pylist()
            copies = batch.column("copy_of").to_pylist()
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                words = text.split()
                n = len(words)
                if copies[row] is not None and n >= window:
                    words = []
                    passages[row] = [{"start": 0, "length": n, "source_id": copies[row], "source_start": 0}]
                elif passages[row]:
                    end, left = 0, []
                    for p in passages[row]:
                        left += words[end:p["start"]]
                        end = max(end, p["start"] + p["length"])
                    words = left + words[end:]
                kept.append(b" ".join(words))
                counts.append(n)
                removed.append(n - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(passages, batch.column("passages").type)], names=schema.names)

    return docs.mapInArrow(cut, schema)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many words it had and lost, and the digest of what is left."""
    cleaned = remove_repeated_passages(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", sha256_hex("kept").alias("kept_sha256"))
