"""Store token ids so that any single token can be read without decoding its neighbours.

Ids are held as directly addressable codes.  The lowest eight bits of every id form the first level;
ids with more bits continue in the next level.  A bitmap per level marks those that continue, and a
directory of running counts turns a mark's position into a position in the next level.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costline.llm.frames import slices, table
from costline.llm.tokens import shared_encoder
from costline.session import new_run_dir

# Bits between two entries of the rank directory.
_RANK_STEP = 512


def encode(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids.

    The layout is a level count (u4), then for each level its length (u4), its chunks, its continuation
    bitmap and its rank directory (u4 for every 512 positions), all little-endian.
    """
    parts, rest = [], ids.astype("<u4")
    while len(rest):
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), _RANK_STEP),
                                                               dtype=np.int64))[:-1]])
        parts += [np.array(len(rest), "<u4").tobytes(), rest.astype(np.uint8).tobytes(), bitmap.tobytes(),
                  ranks.astype("<u4").tobytes()]
        rest = rest[more] >> 8
    return np.array(len(parts) // 4, "<u4").tobytes() + b"".join(parts)


@dataclass
class _Level:
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray


class TokenReader:
    """Random and sequential access to the ids of one block."""

    def __init__(self, block: bytes):
        self._levels: list[_Level] = []
        at = 4
        for _ in range(int(np.frombuffer(block, "<u4", 1)[0])):
            n = int(np.frombuffer(block, "<u4", 1, at)[0])
            marks, steps = -(-n // 8), -(-n // _RANK_STEP)
            self._levels.append(_Level(np.frombuffer(block, np.uint8, n, at + 4),
                                       np.frombuffer(block, np.uint8, marks, at + 4 + n),
                                       np.frombuffer(block, "<u4", steps, at + 4 + n + marks)))
            at += 4 + n + marks + 4 * steps

    def __len__(self) -> int:
        return len(self._levels[0].chunks) if self._levels else 0

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < len(self):
            raise IndexError(position)
        value = 0
        for depth, level in enumerate(self._levels):
            value |= int(level.chunks[position]) << 8 * depth
            if not level.bitmap[position >> 3] >> (position & 7) & 1:
                break
            step = position // _RANK_STEP
            before = level.bitmap[step * _RANK_STEP // 8:position // 8]
            partial = int(level.bitmap[position >> 3]) & (1 << (position & 7)) - 1
            position = int(level.ranks[step]) + int(np.bitwise_count(before).sum()) + partial.bit_count()
        return value

    def all(self) -> np.ndarray:
        ids = np.zeros(0, "<u4")
        for level in reversed(self._levels):
            more = np.unpackbits(level.bitmap, count=len(level.chunks), bitorder="little").view(bool)
            values = level.chunks.astype("<u4")
            values[more] |= ids << 8
            ids = values
        return ids


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, id_col: str = "doc_id",
                 text_col: str = "text", block_tokens: int = 1 << 20) -> None:
    """Write the ids of all documents, ``end_id`` after each, to ``folder`` in ascending id order.

    The files are Parquet, so that they lie on any storage Spark writes to and appear only when their
    task has committed.  A row is a block: ``part`` and ``block`` (its place), ``first_token`` (ids of the
    part before it), ``doc_ids``, ``doc_tokens`` and ``codes``.  A document lies in one block.  A null or
    empty text is its end id alone; null ids come first; repeated rows are written each.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()),
        T.StructField("first_token", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("doc_tokens", T.ArrayType(T.LongType())),
        T.StructField("codes", T.BinaryType())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        part, block, first = TaskContext.get().partitionId(), 0, 0
        keys, sizes, held, total, id_arrow = [], [], [], 0, None

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            row = [[part], [block], [first], [len(ids)], [keys], [sizes], [encode(ids)]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(id_arrow), pa.list_(pa.int64()),
                     pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names=schema.names)

        for batch in slices(batches, text_col):
            id_arrow = batch.schema.field(id_col).type
            for key, text in zip(batch.column(id_col).to_pylist(), batch.column(text_col).to_pylist()):
                held.append(encoder.encode(text) + end)
                keys.append(key)
                sizes.append(len(held[-1]) // 4)
                total += sizes[-1]
                if total >= block_tokens:
                    yield flush()
                    block, first, total, keys, sizes, held = block + 1, first + total, 0, [], [], []
        if keys:
            yield flush()

    ordered = (docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
               .repartitionByRange(F.col(f"`{id_col}`")).sortWithinPartitions(F.col(f"`{id_col}`")))
    ordered.mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(folder)


def read_tokens(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Read a folder of ``write_tokens``: per document its id, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    blocks = spark.read.parquet(folder)
    # One row per written part, so the running total over them is small.
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before")))
    id_type = blocks.schema["doc_ids"].dataType.elementType
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, sizes, codes, start = (batch.column(c)[row] for c in ("doc_ids", "doc_tokens", "codes", "start"))
                lengths = sizes.values.to_numpy(zero_copy_only=False)
                ends = np.cumsum(lengths)
                ids = TokenReader(codes.as_py()).all()
                offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths),
                     pa.Array.from_buffers(pa.binary(), len(lengths),
                                           [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())])],
                    names=schema.names)

    placed = blocks.join(F.broadcast(parts), "part").select(
        "doc_ids", "doc_tokens", "codes", (F.col("before") + F.col("first_token")).alias("start"))
    return placed.mapInArrow(documents, schema)


def stored_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token ids and read them back: place, length and checksum of each."""
    tokenizer_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = new_run_dir(spark, name="tokens")
    write_tokens(table(spark, folder, "documents"), tokenizer_file, end_id=0, folder=files)
    return read_tokens(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
