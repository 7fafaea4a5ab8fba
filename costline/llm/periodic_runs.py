"""Find stretches of words that repeat with a fixed period, and keep each period once.

Words become numbers, and recompression turns their sequence into a grammar: equal neighbours join to
blocks, then neighbours join to pairs, over and over until one symbol is left.  The grammar tells how far
two places agree, in a number of steps that grows with the logarithm of the length, so each candidate for
a run is extended exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costline.llm.frames import slices
from costline.llm.words import Words, find_words, mix, positions, text_bytes

# A run has at least this many words and this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
# Candidates looked at together.
_CHUNK = 1 << 20


@dataclass
class _Level:
    """A sequence of symbols and how it is cut into groups, which are the symbols of the next level."""

    symbols: np.ndarray
    begins: np.ndarray  # where each group begins, and the end of the last
    group: np.ndarray  # the group of each symbol
    is_pairs: bool

    def mirrored(self) -> _Level:
        return _Level(self.symbols[::-1], len(self.symbols) - self.begins[::-1],
                      self.group[-1:] - self.group[::-1], self.is_pairs)


def recompress(symbols: np.ndarray) -> list[_Level]:
    """The levels of a run-length grammar of ``symbols``, which are small numbers from 0."""
    levels: list[_Level] = []
    while len(symbols) > 1:
        same = symbols[1:] == symbols[:-1]
        pairs = not same.any()
        if pairs:
            # Symbols are dealt to two sides; one of the first side joins a following one of the second.
            side = (mix(symbols.astype(np.uint64) + np.uint64(len(levels))) & np.uint64(1)).astype(bool)
            ahead, behind = ~side[:-1] & side[1:], side[:-1] & ~side[1:]
            same = ahead if ahead.sum() >= behind.sum() else behind
        begins = np.concatenate([[0], np.flatnonzero(~same) + 1, [len(symbols)]]).astype(np.int32)
        sizes = np.diff(begins)
        group = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        levels.append(_Level(symbols, begins, group, pairs))
        first = symbols[begins[:-1]].astype(np.int64)
        # A block is named by its symbol and size, a pair by both symbols; singles have 0 there.
        rest = np.where(sizes == 2, symbols[begins[1:] - 1] + 1, 0) if pairs else sizes
        symbols = pd.factorize(first * (int(rest.max()) + 1) + rest)[0].astype(np.int32)
    return levels


def common_length(levels: list[_Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols are equal from the different places ``a`` and ``b`` on.

    The last symbol of the sequence must occur once, so that the common part ends before it.
    """
    start, a, b = a, a.copy(), b.copy()
    waiting, active = [], np.arange(len(a))
    # Upwards: skip equal symbols up to the next border of groups, until two symbols differ.
    for level in levels:
        x, y = a[active], b[active]
        left, right = level.begins[level.group[x] + 1] - x, level.begins[level.group[y] + 1] - y
        equal = level.symbols[x] == level.symbols[y]
        inside = equal & ((level.begins[level.group[x]] != x) | (level.begins[level.group[y]] != y))
        step = np.where(inside, np.minimum(left, right), 0)
        a[active], b[active] = x + step, y + step
        ends = ~equal | (inside & (left != right))
        waiting.append(active[ends])
        active = active[~ends]
        a[active], b[active] = level.group[a[active]], level.group[b[active]]
        if not len(active):
            break
    # Downwards: the groups differ, but may begin alike.
    active = waiting.pop()
    for level, more in zip(reversed(levels[:len(waiting)]), reversed(waiting)):
        x, y = level.begins[a[active]], level.begins[b[active]]
        shared = 1 if level.is_pairs else np.minimum(level.begins[a[active] + 1] - x, level.begins[b[active] + 1] - y)
        step = np.where(level.symbols[x] == level.symbols[y], shared, 0)
        a[active], b[active] = x + step, y + step
        active = np.concatenate([active, more])
    return a - start


def _candidates(symbols: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where runs may be: at least one place within every run, with its period.

    A run of period p that is long enough has ``need`` places in a row that equal the one p later, so it is
    enough to look at every ``need``-th place; one of its neighbours must equal the one p later as well.
    """
    n, low, top = len(symbols), 1, longest // MIN_PERIODS
    while low <= top:
        # As many periods as fit into a chunk, one at least.
        periods = np.arange(low, min(top, low + max(1, _CHUNK * low // n)) + 1)
        need = np.maximum(MIN_WORDS, MIN_PERIODS * periods) - periods
        counts = np.maximum(n - periods - 1, 0) // need
        low = int(periods[-1]) + 1
        at = (positions(np.zeros(len(counts), np.int64), counts) + 1) * np.repeat(need, counts)
        period = np.repeat(periods, counts)
        equal = symbols[at] == symbols[at + period]
        at, period = at[equal], period[equal]
        near = (symbols[at - 1] == symbols[at - 1 + period]) | (symbols[at + 1] == symbols[at + 1 + period])
        if near.any():
            yield at[near], period[near]


def find_runs(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs as lines of (start, length, period), by start and then by period.

    ``symbols`` are the numbers of the words of several texts, and ``first`` says where each text begins,
    with the end of the last.  A run is a stretch with a smallest period that no neighbouring word extends,
    of at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods.
    """
    sizes = np.diff(first)
    # A symbol of its own before every text and after the last keeps runs within texts.
    own = symbols.max(initial=-1) + 1 + np.arange(len(first))
    symbols = np.insert(symbols, first, own).astype(np.int32)
    begins = first + np.arange(len(first)) + 1
    longest = int(sizes.max(initial=0))
    # Few texts have candidates; only these need a grammar.
    chosen = np.zeros(len(sizes), bool)
    for at, _ in _candidates(symbols, longest):
        chosen[np.searchsorted(begins, at, side="right") - 1] = True
    chosen = np.flatnonzero(chosen)
    if not len(chosen):
        return np.empty((0, 3), np.int64)
    kept = np.concatenate([positions(begins[chosen] - 1, sizes[chosen] + 1), [len(symbols) - 1]])
    levels = recompress(pd.factorize(symbols[kept])[0].astype(np.int32))
    mirrored = [level.mirrored() for level in levels]
    some, last, found = levels[0].symbols, len(kept) - 1, np.empty((0, 3), np.int64)
    for at, period in _candidates(some, int(sizes[chosen].max())):
        after = common_length(levels, at, at + period)
        before = common_length(mirrored, last - at + 1, last - at - period + 1)
        length = before + period + after
        long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        runs = np.stack([(at - before)[long], length[long], period[long]], axis=1)
        found = np.concatenate([found, runs])
        # A stretch is also found with multiples of its period; the smallest counts.
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        found = found[np.insert((np.diff(found[:, :2], axis=0) != 0).any(1), 0, True)[:len(found)]]
    place = kept[found[:, 0]]
    found[:, 0] = place - np.searchsorted(begins, place, side="right")
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _numbers(words: Words) -> np.ndarray:
    """The same number for equal words: Arrow's dictionary of all words."""
    sizes = words.ends - words.starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = words.data[positions(words.starts, sizes)]
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return column.dictionary_encode().indices.to_numpy()


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    chosen = np.flatnonzero(kept)
    sizes = words.ends[chosen] - words.starts[chosen] + 1
    bounds = np.cumsum(sizes)
    data = np.append(words.data, np.uint8(32))[positions(words.starts[chosen], sizes)]
    data[bounds - 1] = 32
    per_text = np.searchsorted(chosen, words.first)
    ends = np.concatenate([[0], bounds])[per_text]
    # Each text's last space goes.
    filled = np.flatnonzero(np.diff(per_text))
    data = np.delete(data, ends[filled + 1] - 1)
    offsets = ends - np.concatenate([[0], np.cumsum(np.diff(per_text) > 0)])
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def collapse_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the first period of every run of words and drop the rest of it.

    Returns the id column, ``runs`` (start, length and period in words, by start and then by period) and
    ``collapsed``, the words left, joined by one space.  Words are runs of anything but ASCII white space, and
    differ if any byte does.  Null and empty texts have no runs and an empty result.  Every row is judged on
    its own, so repeated rows and null ids change nothing; other columns are not read.
    """
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("runs", T.ArrayType(run)),
                           T.StructField("collapsed", T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, 2 << 20):
            words = find_words(*text_bytes(batch.column(text_col)))
            runs = find_runs(_numbers(words), words.first)
            starts, lengths, periods = runs.T
            borders = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(borders, starts + periods, 1)
            np.add.at(borders, starts + lengths, -1)
            kept = np.cumsum(borders[:-1]) == 0
            owner = np.searchsorted(words.first, starts, side="right") - 1
            fields = [pa.array(x) for x in (starts - words.first[owner], lengths, periods)]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, words.first).astype(np.int32)),
                                             pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), lists, _joined(words, kept)], names=schema.names)

    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(collapse, schema)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per row of ``collapse_periodic_runs`` its strongest run, and digests of all runs and of the text left.

    The strongest run has the most periods; of equal ones the first counts, then the one of smallest period.
    """
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapsed.withColumn("best", best).select(
        *[c for c in collapsed.columns if c not in ("runs", "collapsed")], F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
