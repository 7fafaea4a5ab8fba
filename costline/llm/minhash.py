"""MinHash fingerprints: the share of equal components of two texts estimates how alike they are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costline.llm.components import connected_components
from costline.llm.frames import slices, stored
from costline.llm.words import find_words, mix, shingles, text_bytes

# Words per shingle, hash functions, and components per band: with 5 of them in a band, texts that share
# four fifths of their shingles agree in one of 25 bands with a probability above 0.9999.
WIDTH, HASHES, BAND = 5, 128, 5


def _functions(seed: int = 7) -> np.ndarray:
    """Multipliers and offsets of the universal hash functions x -> (a x + b) >> 48."""
    a, b = np.random.default_rng(seed).integers(0, 1 << 64, (2, HASHES), np.uint64, endpoint=False)
    return np.stack([a | np.uint64(1), b])


def text_shingles(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text and the offsets of the texts in them.

    A text of fewer words is one shingle; a text without words has a shingle of its own kind.
    """
    words = find_words(*text_bytes(texts))
    hashes, counts = words.hashes(), np.diff(words.first)
    values, bounds = shingles(hashes, words.first, width)
    short = np.flatnonzero(counts < width)
    whole = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        more = counts[short] > k
        whole[more] = mix(whole[more] ^ hashes[words.first[short[more]] + k])
    return np.insert(values, bounds[short], whole), np.concatenate([[0], np.cumsum(np.maximum(counts - width + 1, 1))])


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of ``HASHES`` 16-bit components per text."""
    values, bounds = text_shingles(texts)
    out = np.empty((len(texts), HASHES), np.uint16)
    with np.errstate(over="ignore"):
        for k, (a, b) in enumerate(_functions().T):
            out[:, k] = np.minimum.reduceat(values * a + b, bounds[:-1]) >> np.uint64(48)
    return out


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a whole text in hexadecimal, four digits for each component; null is empty."""

    @F.arrow_udf("string")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            batch = pa.record_batch([texts], names=["text"])
            found = [signatures(part.column(0)).astype(">u2").tobytes().hex() for part in slices([batch], "text", 1 << 20)]
            joined, size = "".join(found), 4 * HASHES
            yield pa.array([joined[i:i + size] for i in range(0, len(joined), size)], pa.string())

    return compute(text)


def likeness(one: str, other: str) -> Column:
    """The share of equal components of two columns of fingerprints: an estimate of the texts' Jaccard similarity."""

    part = lambda column, i: F.substring(column, 4 * i + 1, F.lit(4))
    equal = F.filter(F.sequence(F.lit(0), F.lit(HASHES - 1)), lambda i: part(one, i) == part(other, i))
    return F.size(equal) / HASHES


def near_duplicate_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_similarity: float = 0.8) -> DataFrame:
    """Links ``a``, ``b``, ``similarity`` between documents whose shingle sets are at least that similar.

    Documents with equal fingerprints are represented by the one with the smallest id.  Under each band
    of the fingerprint, in the order of fingerprints, a document is paired with the first of the band and
    with its neighbour, which keeps groups connected with two pairs per document and band instead of all
    pairs; each pair is verified on the exact shingle sets.  Rows with a null id are left out.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id is not null")
    prints = stored(docs.select("id", fingerprint("text").alias("print")), "fingerprints")
    first = prints.groupBy("print").agg(F.min("id").alias("id"))
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.substring("print", 1 + 4 * BAND * i, 4 * BAND).alias("key"))
                      for i in range(HASHES // BAND)])
    members = first.select("id", "print", F.explode(bands).alias("band")).select("id", "print", "band.*")
    heads = members.groupBy("band", "key").agg(F.min(F.struct("print", "id")).alias("head"), F.count("*").alias("n"))
    grouped = members.join(heads.where("n > 1"), ["band", "key"])
    before = F.lag("id").over(W.partitionBy("band", "key").orderBy("print"))
    partners = grouped.select("id", F.array(F.col("head.id"), before).alias("partners"))
    pairs = partners.select("id", F.explode("partners").alias("b")).where("b <> id").select(
        F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = stored(_shingle_sets(docs.join(wanted, "id", "left_semi")), "shingles")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("ours")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("theirs")), "b"))
    common = F.size(F.array_intersect("ours", "theirs"))
    near = both.select("a", "b", (common / (F.size("ours") + F.size("theirs") - common)).alias("similarity"))
    copies = prints.join(first.withColumnRenamed("id", "a"), "print").where("id <> a").select(
        "a", F.col("id").alias("b"), F.lit(1.0).alias("similarity"))
    return near.where(F.col("similarity") >= min_similarity).union(copies.distinct())


def _shingle_sets(docs: DataFrame) -> DataFrame:
    schema = T.StructType([docs.schema["id"], T.StructField("shingles", T.ArrayType(T.LongType()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, bounds = text_shingles(batch.column("text"))
            sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets], names=schema.names)

    return docs.mapInArrow(build, schema).select("id", F.array_distinct("shingles").alias("shingles"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_similarity: float = 0.8) -> DataFrame:
    """``node`` and ``component`` of every document that has a near duplicate."""
    return connected_components(near_duplicate_links(docs, id_col, text_col, min_similarity))
