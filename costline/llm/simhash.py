"""Near-duplicate texts by SimHash: texts with similar shingles get fingerprints with few differing bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costline.llm.components import connected_components
from costline.llm.frames import slices, stored, table

_BITS = 64


def fingerprint(text: bytes | None, width: int) -> int:
    """64 bits, each set where more than half of the text's ``width``-word shingles have it set.

    A-Z count as lower case.  A text with fewer words is one shingle; one without words gives zero.
    """
    # On bytes, lower() and split() know ASCII only, as wanted.
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = [len(w) + 1 for w in words]
    starts = [0, *accumulate(sizes)]
    ends = [s - 1 for s in starts[min(width, len(words)):]]
    counts = np.zeros(_BITS, np.int64)
    for k in range(0, len(ends), 1 << 14):
        part = slice(k, k + (1 << 14))
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts[part], ends[part])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4) -> DataFrame:
    """The id column and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("fingerprint", T.LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            values = [fingerprint(t, width) for t in batch.column(text_col).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(np.array(values, np.uint64).view(np.int64))], names=schema.names)

    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(compute, schema)


def spanning_links(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links between unsigned values of few differing bits that connect all values such links connect.

    Each value is compared once with those not reached yet, so a group of close values yields one
    link per value instead of one per pair.
    """
    links, waiting = [], []
    while len(values) and (waiting or len(values) > 1):
        if not waiting:
            waiting, values = [values[0]], values[1:]
        value = waiting.pop()
        near = np.bitwise_count(values ^ value) <= max_distance
        if near.any():
            found = values[near]
            links += [(int(value), int(x)) for x in found]
            waiting.extend(found)
            values = values[~near]
    return links


def fingerprint_links(distinct: DataFrame, max_distance: int = 4, group_rows: int = 1 << 14) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints with at most ``max_distance`` differing bits.

    Fingerprints are cut into ``max_distance + 2`` blocks of bits; a close pair agrees in two blocks at
    least, so it meets under the key of some two blocks.  Groups of more than ``group_rows`` are dealt
    into parts and every two parts are compared in a task of their own.
    """
    n = max_distance + 2
    bounds = [_BITS * i // n for i in range(n + 1)]
    masks = [sum(((1 << bounds[i + 1]) - (1 << bounds[i])) for i in pair) for pair in combinations(range(n), 2)]
    signed = [m - (1 << _BITS) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    keyed = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    large = keyed.groupBy("blocks", "bits").count().where(F.col("count") > group_rows)
    parts = F.coalesce(F.ceil(F.col("count") / group_rows), F.lit(1))
    own, other = F.col("own"), F.col("other")
    groups = (
        keyed.join(large, ["blocks", "bits"], "left")
        .select("blocks", "bits", "fingerprint", parts.alias("parts"))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .groupBy("blocks", "bits", F.least(own, other).alias("first"), F.greatest(own, other).alias("second"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            members = batch.column("members")
            values, offsets = members.values.to_numpy().view(np.uint64), members.offsets.to_numpy()
            for start, end in zip(offsets[:-1], offsets[1:]):
                found += spanning_links(values[start:end], max_distance)
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return groups.mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                          max_distance: int = 4) -> DataFrame:
    """Per row the id column, ``fingerprint`` (signed long) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints that differ in at most
    ``max_distance`` bits.  Texts without words have fingerprint zero and are linked like any other.  Ids
    that are null name no group: a component of such rows alone has a null ``component_id``.  Repeated
    rows are returned each; extra columns are not read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct")
    members = connected_components(fingerprint_links(distinct, max_distance))
    labelled = distinct.join(members, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def documents_by_near_duplicate_group(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
