"""Find benchmark questions in documents, also where numbers, names or units were exchanged.

Both sides are turned into templates: numbers, units after numbers, capitalised words within a sentence
and capitalised words that open one become typed placeholders.  Windows of template words are joined by
hash, and what stands in the placeholders must be exchanged consistently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costline.llm.frames import slices, stored, table
from costline.llm.words import find_words, positions, shingles, text_bytes

# Units that are placeholders when they follow a number.
UNITS = ("mm cm m km mg g kg t ml cl l s min h day days week weeks month months year years hour hours minute minutes "
         "second seconds meter meters metre metres mile miles foot feet inch inches pound pounds dollar dollars euro "
         "euros cent cents percent liter liters litre litres gram grams").split()

# A word that opens a sentence is capitalised in any case, so it may be a name or not.
_NUMBER, _NAME, _UNIT, _OPENING = 1, 2, 3, 4
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?:\n|"]] = True


def _template(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words and what they stand for, as hashes, and the offsets of the texts in them."""
    data, offsets = text_bytes(texts)
    digit = _DIGIT[data]
    inner = np.zeros(len(data), bool)  # a point or comma between digits is part of a number
    inner[1:-1] = np.isin(data[1:-1], (44, 46)) & digit[:-2] & digit[2:]
    capital = (data >= 65) & (data <= 90)
    accented = np.zeros(len(data), bool)  # À to Þ, after their common first byte
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    words = find_words(data + 32 * (capital | accented).astype(np.uint8), offsets, _LETTER[data] | digit | inner)
    meant = words.hashes()
    starts, first = words.starts, words.first
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    opens = np.ones(len(starts), bool)  # the first word of a sentence or text
    opens[1:] = stops[starts[1:]] > stops[words.ends[:-1]]
    opens[first[:-1][first[:-1] < len(starts)]] = True
    number = digit[starts]
    capitalised = capital[starts] | accented[np.minimum(starts + 1, max(len(data) - 1, 0))]
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & ~opens[1:] & np.isin(meant[1:], _unit_hashes())
    kinds = np.select([number, unit, capitalised & opens, capitalised], [_NUMBER, _UNIT, _OPENING, _NAME], 0).astype(np.uint64)
    return np.where(kinds > 0, kinds, meant), meant, first


def _unit_hashes() -> np.ndarray:
    return find_words(*text_bytes(pa.array([" ".join(UNITS)]))).hashes()


def _telling(windows: np.ndarray) -> np.ndarray:
    """Which windows are not mostly placeholders; opening words do not count, but two plain words are needed."""
    return ((windows <= _UNIT).sum(axis=1) * 2 <= windows.shape[1]) & ((windows > _OPENING).sum(axis=1) >= 2)


def _item_windows(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """The windows to look for: ``id``, ``window`` (hash), ``position``, ``slots``, ``size``, ``whole``, ``n_windows``.

    Each telling window is there as it stands, without slots, and as a template if it has placeholders.
    Items without telling windows are ``whole``: all their windows are there as they stand.  An item of
    fewer than ``width`` words is one window of its own ``size``.
    """
    fields = [("window", T.LongType()), ("position", T.LongType()), ("slots", T.ArrayType(T.LongType())),
              ("size", T.IntegerType()), ("whole", T.BooleanType()), ("n_windows", T.LongType())]
    schema = T.StructType([T.StructField("id", items.schema[id_col].dataType), *[T.StructField(*f) for f in fields]])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            words, meant, first = _template(batch.column(text_col))
            counts = np.diff(first)
            for size in range(1, width + 1):
                plain, bounds = shingles(meant, first, size)
                owner = np.repeat(np.arange(len(counts)), np.diff(bounds))
                place = np.arange(len(plain)) - bounds[owner]
                if size < width:
                    telling = np.zeros(len(plain), bool)
                    used = counts[owner] == size
                else:
                    span = positions(first[owner] + place, np.full(len(plain), size)).reshape(-1, size)
                    telling = _telling(words[span])
                    used = telling | (np.bincount(owner[telling], minlength=len(counts)) == 0)[owner]
                n_windows = np.bincount(owner[used], minlength=len(counts))
                whole = np.bincount(owner[telling], minlength=len(counts)) == 0
                chosen = [(plain, np.flatnonzero(used), pa.array([[]] * int(used.sum()), pa.list_(pa.int64())))]
                if size == width:
                    slot = words[span] <= _OPENING
                    at = np.flatnonzero(telling & slot.any(axis=1))
                    chosen.append((shingles(words, first, size)[0], at, _slots(meant[span[at]], slot[at])))
                for hashes, at, slots in chosen:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(id_col).take(pa.array(owner[at])), pa.array(hashes[at].view(np.int64)), pa.array(place[at]),
                         slots, pa.array(np.full(len(at), size, np.int32)), pa.array(whole[owner[at]]),
                         pa.array(n_windows[owner[at]])], names=schema.names)

    return items.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(find, schema)


def _slots(meant: np.ndarray, slot: np.ndarray) -> pa.Array:
    """What fills the placeholders of each window."""
    ends = np.concatenate([[0], np.cumsum(slot.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(meant[slot].view(np.int64)))


def _document_windows(docs: DataFrame, id_col: str, text_col: str, width: int, sizes: list[int],
                      wanted: np.ndarray) -> DataFrame:
    """``id``, ``window``, ``position`` and ``slots`` of the windows whose hashes are in ``wanted`` (sorted).

    Windows of the ``sizes`` are taken as they stand, those of ``width`` also as templates.  One of fewer
    than ``width`` words is a whole item, so it is reported once a text, at position 0.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("window", T.LongType()),
                           T.StructField("position", T.LongType()), T.StructField("slots", T.ArrayType(T.LongType()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            words, meant, first = _template(batch.column(text_col))
            for source, size in [(words, width), *[(meant, n) for n in sizes]]:
                hashes, bounds = shingles(source, first, size)
                if not len(hashes):
                    continue
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                chosen = np.flatnonzero(wanted[at] == hashes)
                owner = np.searchsorted(bounds, chosen, side="right") - 1
                if size < width:
                    once = np.unique(np.stack([owner.astype(np.uint64), hashes[chosen]]), axis=1, return_index=True)[1]
                    chosen, owner = chosen[once], owner[once]
                place = chosen - bounds[owner]
                span = positions(first[owner] + place, np.full(len(chosen), size)).reshape(-1, size)
                slot = source[span] <= _OPENING
                if source is words:
                    filled = slot.any(axis=1)
                    chosen, owner, place, span, slot = (x[filled] for x in (chosen, owner, place, span, slot))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col).take(pa.array(owner)), pa.array(hashes[chosen].view(np.int64)),
                     pa.array(place if size == width else np.zeros_like(place)), _slots(meant[span], slot)], names=schema.names)

    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(find, schema)


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", width: int = 5,
                         min_share: float = 0.5, block_windows: int = 1 << 21, short_words: int = 4) -> DataFrame:
    """Documents that hold a benchmark item: the id column, the item column, ``share``, ``exact`` and ``short``.

    ``share`` is the part of the item's windows of ``width`` words found in the document, as they stand or
    with exchanged values; it is at least ``min_share``.  Where one value was exchanged for several, only
    windows with its most frequent replacement count, besides those without exchanged values.
    ``exact`` says that no value was exchanged.  ``short`` marks items of fewer than ``short_words`` words: ordinary
    texts hold answers such as "yes" too, so these are no sign of a leak.  Windows that are mostly placeholders say nothing and do
    not count; an item that has no others, or fewer than ``width`` words, is found where all its words
    stand in a row.  Texts without words are never found.  Repeated rows are found once.  Null ids are
    reported as null.

    The benchmark is searched in blocks of ``block_windows`` hashes, so its size does not bound memory.
    """
    items = stored(_item_windows(benchmark, item_col, item_text_col, width).distinct(), "items")
    sizes = [r["size"] for r in items.select("size").distinct().collect()]
    distinct = items.select("window").distinct()
    blocks = -(-distinct.count() // block_windows)
    found = None
    for block in range(max(blocks, 1)):
        part = distinct.where(F.pmod(F.xxhash64("window"), F.lit(max(blocks, 1))) == block).toPandas()["window"]
        wanted = np.sort(part.to_numpy(np.int64).view(np.uint64)) if len(part) else np.zeros(1, np.uint64)
        hits = _document_windows(docs, id_col, text_col, width, sizes, wanted)
        found = hits if found is None else found.union(hits)
    pairs = stored(found, "hits").alias("d").join(items.alias("i"), "window").select(
        F.col("d.id").alias("doc"), F.col("i.id").alias("item"), "whole", "n_windows", "size", F.col("i.position").alias("position"),
        (F.col("d.position") - F.col("i.position")).alias("shift"),
        F.arrays_zip(F.col("i.slots").alias("theirs"), F.col("d.slots").alias("ours")).alias("slots"))
    # Windows as they stand are there without slots, so templates matter only where a value differs.
    pairs = pairs.where(F.size("slots") == 0).union(pairs.where(F.exists("slots", lambda s: s["theirs"] != s["ours"])))
    plain = F.size("slots") == 0
    places = pairs.groupBy("doc", "item", "whole", "n_windows", "size", "shift").agg(
        F.collect_set(F.when(plain, F.col("position"))).alias("same"),
        F.collect_set(F.when(~plain, F.struct("position", "slots"))).alias("changed")).where(
        "not whole or size(same) = n_windows")
    return (
        places.select("doc", "item", "n_windows", "size", "same", F.col("changed.position").alias("exchanged"),
                      _consistent("changed").alias("kept"))
        .groupBy("doc", "item")
        .agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("same", "exchanged", "kept")],
             F.max("n_windows").alias("n_windows"), F.max("size").alias("size"))
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_col),
                (F.size(F.array_union("same", "kept")) / F.col("n_windows")).alias("share"),
                (F.size(F.array_except("exchanged", "same")) == 0).alias("exact"),
                (F.col("size") < min(short_words, width)).alias("short"))
        .where(F.col("share") >= min_share)
    )


def _consistent(changed: str) -> Column:
    """Positions of the windows in which every value has its most frequent replacement at this place."""
    place = lambda w: w["position"]
    every = F.flatten(F.transform(changed, lambda w: w["slots"]))
    swaps = F.array_distinct(every)
    counted = _with(every, lambda all_: F.transform(swaps, lambda s: F.struct(
        F.size(F.filter(all_, lambda e: e == s)).alias("n"), s["ours"].alias("ours"), s["theirs"].alias("theirs"))))
    usual = _with(counted, lambda found: F.filter(found, lambda c: ~F.exists(
        found, lambda o: (o["theirs"] == c["theirs"]) & (o > c))))
    follows = lambda s, u: (u["theirs"] == s["theirs"]) & (u["ours"] == s["ours"])
    kept = _with(usual, lambda known: F.filter(changed, lambda w: F.forall(
        w["slots"], lambda s: F.exists(known, lambda u: follows(s, u)))))
    clear = F.size(swaps) == F.size(F.array_distinct(F.transform(swaps, lambda s: s["theirs"])))
    return F.when(clear, F.transform(changed, place)).otherwise(F.transform(kept, place))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, except items too short to tell."""
    found = find_benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.where("not short").drop("short")
