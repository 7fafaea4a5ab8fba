"""Pack documents into training sequences of equal length and similar attention cost."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costline.llm.frames import slices, table
from costline.llm.tokens import shared_encoder

# Attention work per token pair relative to the other work per token: about 1 / (6 * model width).
PAIR_COST = 1 / 6144


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text", sequence_tokens: int = 4096,
                   pool_tokens: int = 1 << 22) -> DataFrame:
    """Tokenise every document and place its ids in sequences of at most ``sequence_tokens``.

    Returns one row per piece of a document: the id column, ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and ``sequence_length``.  Every id, with ``end_id`` after each document,
    lies in one piece.  All sequences are full, except that what remains of a pool fills a few whose
    lengths are powers of two, so no padding is needed.

    Long documents fill sequences of their own.  The rest gathers in pools of ``pool_tokens`` per task;
    each pool is packed on its own, so there is no shuffle and memory is bounded.  A null or empty text
    is its end id alone.  Repeated rows are packed each for itself; other columns are not read.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField(id_col, id_type), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()), T.StructField("sequence_length", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        out = _Pieces(sequence_tokens, TaskContext.get().partitionId())
        for batch in slices(batches, text_col):
            for key, text in zip(batch.column(id_col).to_pylist(), batch.column(text_col).to_pylist()):
                out.add(key, encoder.encode(text) + end)
                if out.pooled >= pool_tokens:
                    out.pack_pool()
                if out.size >= pool_tokens:
                    yield out.take(batch.schema.field(id_col).type, id_col)
        out.pack_pool()
        if out.size:
            yield out.take(batch.schema.field(id_col).type, id_col)

    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(pack, schema)


class _Pieces:
    """Collects documents of one task and turns them into pieces."""

    def __init__(self, width: int, partition: int):
        self.width, self.next_sequence = width, partition << 36
        self.pool: list[tuple] = []
        self.rows: list[tuple] = []
        self.pooled = self.size = 0

    def add(self, key, ids: bytes) -> None:
        n = len(ids) // 4
        whole = n - n % self.width
        for start in range(0, whole, self.width):
            self._emit(key, start, ids[4 * start:4 * (start + self.width)], n, self.next_sequence, 0, self.width)
            self.next_sequence += 1
        if whole < n:
            self.pool.append((key, whole, ids[4 * whole:], n))
            self.pooled += n - whole

    def pack_pool(self) -> None:
        rooms = sequence_lengths(self.pooled, self.width)
        used = np.zeros(len(rooms), np.int64)
        for document, start, length, sequence in balance([len(p[2]) // 4 for p in self.pool], rooms):
            key, first, ids, n = self.pool[document]
            self._emit(key, first + start, ids[4 * start:4 * (start + length)], n,
                       self.next_sequence + sequence, int(used[sequence]), int(rooms[sequence]))
            used[sequence] += length
        self.next_sequence += len(rooms)
        self.pool, self.pooled = [], 0

    def _emit(self, key, start: int, ids: bytes, n: int, sequence: int, offset: int, room: int) -> None:
        self.rows.append((key, start, len(ids) // 4, ids, n, sequence, offset, room))
        self.size += len(ids) // 4

    def take(self, id_type: pa.DataType, id_col: str) -> pa.RecordBatch:
        names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_length"]
        types = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
        batch = pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*self.rows), types)], names=names)
        self.rows, self.size = [], 0
        return batch


def sequence_lengths(tokens: int, width: int) -> np.ndarray:
    """Lengths that add up to ``tokens``: full sequences, then the powers of two of the remainder."""
    rest = tokens % width
    return np.array([width] * (tokens // width) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1],
                    np.int64)


def balance(lengths: list[int], rooms: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Assign documents to sequences; returns (document, start, length, sequence) pieces.

    Documents go in descending length to the sequence of lowest cost that has room for them whole.
    Those that fit nowhere whole are cut to fill the largest gaps, which leaves every sequence full.
    """
    lengths_ = np.asarray(lengths, np.int64)
    free, cost = rooms.copy(), np.zeros(len(rooms))
    pieces, uncut = [], []
    for document in np.argsort(-lengths_, kind="stable").tolist():
        n = int(lengths_[document])
        sequence = int(np.argmin(np.where(free >= n, cost, np.inf))) if len(rooms) else 0
        if free[sequence] < n:
            uncut.append(document)
            continue
        pieces.append((document, 0, n, sequence))
        free[sequence] -= n
        cost[sequence] += n + PAIR_COST * n * n
    gaps = iter(np.argsort(-free, kind="stable").tolist())
    sequence = next(gaps, 0)
    for document in uncut:
        start, n = 0, int(lengths_[document])
        while start < n:
            while not free[sequence]:
                sequence = next(gaps)
            length = min(n - start, int(free[sequence]))
            pieces.append((document, start, length, sequence))
            free[sequence] -= length
            start += length
    return pieces


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    tokenizer_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_length")
