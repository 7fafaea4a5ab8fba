"""Hard negatives for contrastive training: rows of another label that are nearly as close as a positive.

Vectors become whole numbers, so scores are exact.  Anchors and rows are dealt into tiles of bounded size;
a tile's scores are one matrix product by Strassen's recursion.  Each tile keeps the few best partners of
every anchor, and the partners of several tiles merge into the few best of all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from costline.llm.frames import stored
from costline.operators.lookup import small_side

# Rows and anchors of a tile, rows scored at a time, and the side below which a product is not split.
TILE_ROWS, TILE_ANCHORS, _CHUNK, _LEAF = 1 << 14, 1 << 11, 1 << 11, 32
# Larger components could make a score, times one hundred, exceed 64 bits.
MAX_COMPONENT = 1 << 20
_NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices, with seven products of half the size instead of eight."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= _LEAF:
        # Doubles hold these sums exactly, and their product is much faster.
        if k * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) < 1 << 53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector`` of whole numbers, one row per id.

    Rows without an id, a label or a vector take no part, nor do those with a component that is null, not
    finite or beyond ``MAX_COMPONENT`` after scaling.  Of rows that share an id the one with the smallest label
    and vector counts.
    """
    scaled = F.transform(f"`{vector_col}`", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(f"`{vector_col}`", lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= MAX_COMPONENT, F.lit(False)))
    rows = rows.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"),
                       F.when(usable, scaled.cast("array<int>")).alias("vector"))
    return rows.dropna().groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def _tiles(anchors: DataFrame, rows: DataFrame, compute, schema: str) -> DataFrame:
    """``compute(anchors, rows)`` for every tile of the anchors and rows of a ``block``."""
    sizes = rows.groupBy("block").agg(F.ceil(F.count("*") / TILE_ROWS).alias("across")).join(
        anchors.groupBy("block").agg(F.ceil(F.count("*") / TILE_ANCHORS).alias("down")), "block")
    sizes = small_side(stored(sizes, "tiles"))

    def deal(frame: DataFrame, own: str, other: str) -> DataFrame:
        dealt = frame.join(sizes, "block").withColumns({
            f"{own}_tile": F.pmod(F.xxhash64("id"), own),
            f"{other}_tile": F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))}).drop("across", "down")
        return dealt.toDF(*dealt.columns)  # anchors are rows too: the new columns tell both sides apart

    tile = ["block", "across_tile", "down_tile"]
    return deal(anchors, "down", "across").groupBy(*tile).cogroup(
        deal(rows, "across", "down").groupBy(*tile)).applyInArrow(compute, schema)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A row for each vector; the components that shorter vectors lack are zero."""
    vectors = column.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _scored(anchors: pa.Table, rows: pa.Table):
    """Scores of all anchors with a chunk of rows after the other, as (scores, the chunk's rows)."""
    if anchors.num_rows and rows.num_rows:
        width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (anchors, rows))
        ours = _matrix(anchors["vector"], width)
        for start in range(0, rows.num_rows, _CHUNK):
            chunk = rows.slice(start, _CHUNK)
            yield strassen(ours, np.ascontiguousarray(_matrix(chunk["vector"], width).T)), chunk


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest scores of each line and their ids; of equal scores the first in ``ids`` counts."""
    line = np.arange(len(scores))
    found, owners = np.full((len(scores), n), _NONE), np.zeros((len(scores), n), ids.dtype)
    for k in range(min(n, scores.shape[1])):
        at = scores.argmax(1)
        found[:, k], owners[:, k] = scores[line, at], ids[at]
        scores[line, at] = _NONE
    return found, owners


def _merged(heaps: list, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``n`` of the best of several chunks, whose ids ascend from chunk to chunk."""
    scores, ids = (np.concatenate(x, axis=1) for x in zip(*heaps))
    order = np.argsort(-np.maximum(scores, _NONE + 1), axis=1, kind="stable")[:, :n]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _positives(n: int):
    def compute(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, heaps = anchors["id"].to_numpy(), []
        for scores, chunk in _scored(anchors, rows.sort_by("id")):
            ids = chunk["id"].to_numpy()
            scores[own[:, None] == ids] = _NONE
            heaps.append(_best(scores, ids, n))
        scores, ids = _merged(heaps, n) if heaps else (np.empty((0, n), np.int64),) * 2
        line, place = np.nonzero(scores != _NONE)
        return pa.table({"anchor_id": own[line], "positive_id": ids[line, place], "positive_score": scores[line, place]})

    return compute


def _negatives(n: int, low: int, high: int):
    def compute(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        positives = anchors["positives"].combine_chunks()
        sizes = np.diff(positives.offsets.to_numpy())
        ids, limits = (positives.flatten().field(f).to_numpy() for f in ("id", "score"))
        first, heaps = np.cumsum(sizes) - sizes, [[] for _ in range(max(sizes, default=0))]
        for scores, chunk in _scored(anchors, rows.sort_by("id")):
            scores[labels[:, None] == chunk["label"].to_numpy()] = _NONE
            for k, heap in enumerate(heaps):
                has = sizes > k
                limit = np.where(has, limits[np.minimum(first + k, len(limits) - 1)], 0)[:, None]
                # The least and greatest whole scores within the window.
                fits = (scores >= -(-low * limit // 100)) & (scores <= high * limit // 100) & has[:, None]
                heap.append(_best(np.where(fits, scores, _NONE), chunk["id"].to_numpy(), n))
        out = []
        for k, heap in enumerate(heaps if anchors.num_rows and rows.num_rows else []):
            scores, found = _merged(heap, n)
            line, place = np.nonzero(scores != _NONE)
            at = first[line] + k
            out.append((own[line], ids[at], limits[at], found[line, place], scores[line, place]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.empty(0, np.int64)] * 5
        return pa.table(columns, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return compute


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95) -> DataFrame:
    """For each anchor and each of its closest positives, the closest rows of other labels within a window.

    ``vectors`` holds ``id`` (long), ``label`` and ``vector`` (whole numbers), one row per id, as
    ``whole_vectors`` returns them; ``is_anchor`` says which rows are anchors.  An anchor's positives are the
    ``positives`` other rows of its label with the highest inner products.  Negatives have a score between
    ``low`` and ``high`` percent of the positive's.  Ties go to the smaller id.  Anchors without positives and
    positives without negatives give no row.  Missing components of shorter vectors count as zero.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    # Labels only need to be told apart.
    rows = stored(vectors.select("id", F.xxhash64("label").alias("label"), "vector"), "vectors")
    anchors = rows.where(is_anchor)
    by_label = F.col("label").alias("block")
    near = _tiles(anchors.select("id", "vector", by_label), rows.select("id", "vector", by_label), _positives(positives),
                  "anchor_id long, positive_id long, positive_score long")
    near = _top(near, ["anchor_id"], "positive", positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("positive_score").alias("score"), F.col("positive_id").alias("id"))))
        .alias("positives"))
    anchors = anchors.join(stored(near, "positives"), F.col("id") == F.col("anchor_id")).drop("anchor_id")
    one = F.lit(0).alias("block")
    found = _tiles(anchors.select("*", one), rows.select("*", one), _negatives(negatives, low, high),
                   "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _top(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _top(found: DataFrame, keys: list[str], kind: str, n: int) -> DataFrame:
    """The best ``n`` of all tiles; Spark keeps only the best of each task before the shuffle."""
    order = W.partitionBy(*keys).orderBy(F.col(f"{kind}_score").desc(), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

