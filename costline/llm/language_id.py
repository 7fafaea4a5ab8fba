"""Tell the language of documents from their text and from what is known about where they come from.

Four kinds of evidence are joined by Bayes' rule: how well the text's letters fit each language, which
language the document declares, and how languages are spread over its host and its address suffix.
A text that fits none of them is more likely in an unknown language, or none at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costline.llm.frames import slices, stored, table
from costline.llm.words import text_bytes

# Sequences of three bytes are counted in this many buckets.
_BUCKETS = 1 << 15
# Neighbouring sequences overlap and repeat, so a text counts as at most this many independent ones.
_TEXT_WEIGHT = 60
# Rows that a host's or suffix's prior borrows from the level above it.
_BORROWED = 20.0
# The share of texts expected to be in no language of the model.
_UNKNOWN = 0.01
# Pairs of bytes, which tell any text of a language from noise even if its words were never seen.
_PAIRS = 1 << 16

# Languages, the log likelihood of each bucket and of each pair in each, and a pair's mean in no language.
Model = tuple[list[str], np.ndarray, np.ndarray, float]


def _buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of the byte sequence and the pair that end at each byte, white space and A-Z levelled, and offsets.

    The first two bytes of a text end no sequence and have bucket 0; the first has pair 0.
    """
    data, offsets = text_bytes(batch.column("text"))
    data = np.where((data >= 65) & (data <= 90), data + 32, np.where(data < 65, 32, data)).astype(np.uint32)
    codes = np.zeros(len(data) + 1, np.uint32)
    codes[2:-1] = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(17)
    codes[offsets[:-1]] = codes[np.minimum(offsets[:-1] + 1, len(data))] = 0
    pairs = np.zeros(len(data) + 1, np.uint32)
    pairs[1:-1] = data[:-1] << 8 | data[1:]
    pairs[offsets[:-1]] = 0
    return codes, pairs, offsets


def train(labelled: DataFrame, max_rows: int = 20_000) -> Model:
    """The model of the languages in ``language``, from their ``text``.

    Counts come from a sample of about ``max_rows`` rows; only they go to the driver.
    """
    labelled = labelled.where("language is not null and text is not null").select("text", "language")
    n = labelled.count()
    sample = labelled.sample(min(1.0, max_rows / n), seed=1) if n > max_rows else labelled

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            codes, pairs, offsets = _buckets(batch)
            for i, language in enumerate(batch.column("language").to_pylist()):
                own = slice(offsets[i], offsets[i + 1])
                seen = totals.setdefault(language, np.zeros(_BUCKETS + _PAIRS, np.int64))
                seen[:_BUCKETS] += np.bincount(codes[own], minlength=_BUCKETS)
                seen[_BUCKETS:] += np.bincount(pairs[own], minlength=_PAIRS)
        for language, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(seen[used])],
                                             names=["language", "bucket", "n"])

    counts = sample.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["language"].unique())
    seen = np.zeros((_BUCKETS + _PAIRS, len(languages)))
    seen[counts["bucket"], counts["language"].map({x: i for i, x in enumerate(languages)})] = counts["n"]
    model = seen[:_BUCKETS] + 0.5
    pairs, shuffled = np.zeros((_PAIRS, len(languages)), np.float32), []
    for k in range(len(languages)):
        found = seen[_BUCKETS:, k].reshape(256, 256).copy()
        found[0, 0] = 0
        # A byte after another is as likely as it was there, or else as it is anywhere in the language.
        alone, kinds = (found.sum(axis=0) + 0.5) / (found.sum() + 128), (found > 0).sum(axis=1, keepdims=True) + 1
        after = np.log((found + kinds * alone) / (found.sum(axis=1, keepdims=True) + kinds))
        shuffled.append(alone @ after @ alone / alone.sum() ** 2)
        after[0, 0] = 0
        pairs[:, k] = after.ravel()
    # In no language, pairs are as unlikely as in a text of the most regular language with its letters shuffled.
    return languages, np.log(model / model.sum(axis=0)).astype(np.float32), pairs, min(shuffled, default=0.0)


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id",
                       text: Column | str = "text", declared: Column | None = None, host: Column | None = None,
                       suffix: Column | None = None, min_confidence: float = 0.5) -> DataFrame:
    """The id column, ``language``, ``confidence`` (its posterior probability) and ``accepted``.

    Evidence that is null or not given counts for nothing.  A row is accepted if its text has letters and
    ``confidence`` is at least ``min_confidence``.  A text whose letters follow each other as in no language of the
    model has little; unseen words cost it nothing.  Null and empty texts are judged by the other evidence and never accepted.  Without any language in the model, nothing is known and nothing accepted.
    Repeated rows are judged each; other columns are not read.
    """
    languages, weights, pair_weights, background = model
    given = lambda column: F.lit(None).cast("string") if column is None else column.cast("string")
    text = F.col(text) if isinstance(text, str) else text
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), given(declared).alias("declared"),
                       given(host).alias("host"), given(suffix).alias("suffix"))
    if not languages:
        return rows.select(F.col("id").alias(id_col), F.lit(None).cast("string").alias("language"),
                           F.lit(None).cast("double").alias("confidence"), F.lit(False).alias("accepted"))
    names = ["id", "declared", "host", "suffix"]
    schema = T.StructType([*[rows.schema[n] for n in names], T.StructField("letters", T.BooleanType()),
                           T.StructField("scores", T.ArrayType(T.DoubleType())),
                           T.StructField("unknown", T.DoubleType()), T.StructField("best", T.IntegerType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            codes, pairs, offsets = _buckets(batch)
            sums = np.zeros((batch.num_rows, len(languages)))
            for k in range(len(languages)):
                sums[:, k] = np.add.reduceat(np.append(weights[codes[:-1], k], 0), offsets[:-1], dtype=np.float64)
            sizes = np.diff(offsets)
            sums /= np.maximum(sizes, 1)[:, None]
            closest = sums.argmax(axis=1)
            sums *= np.minimum(sizes, _TEXT_WEIGHT)[:, None]
            fits = np.add.reduceat(np.append(pair_weights[pairs[:-1], np.repeat(closest, sizes)], 0), offsets[:-1], dtype=np.float64)
            fits /= np.maximum(sizes - 1, 1)
            unknown = sums.max(axis=1) + (background - fits) * np.clip(sizes - 2, 0, _TEXT_WEIGHT)
            letters = np.add.reduceat(np.append(text_bytes(batch.column("text"))[0] >= 65, False), offsets[:-1], dtype=np.int64)
            letters = (letters > 0) & (sizes > 0)
            best = np.where(letters & (fits >= background), closest, -1).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * sums.shape[1]),
                                             pa.array(sums.ravel()))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(letters), lists, pa.array(unknown),
                                              pa.array(best)],
                                             names=schema.names)

    scored = stored(rows.mapInArrow(score, schema), "scores")
    counts = [F.count(F.when(F.col("best") == i, 1)).alias(f"n{i}") for i in range(len(languages))]

    # Host priors lean on their suffix's prior, which leans on that of all documents.
    overall = _shares(scored.agg(*counts), languages)
    by_suffix = _shares(scored.groupBy("suffix").agg(*counts).crossJoin(F.broadcast(overall)), languages, "suffix")
    by_host = _shares(scored.groupBy("host", "suffix").agg(*counts).join(by_suffix, F.expr("suffix <=> suffix_of")),
                      languages, "host", "suffix")
    by_declared = scored.where("declared is not null").groupBy("declared").agg(*counts, F.count("*").alias("n")).select(
        F.col("declared").alias("declared_as"), "n", F.array(*[F.col(c) + 0.5 for c in _names(languages)]).alias("uses"))
    totals = [F.count(F.when(F.col("best") == i, 1)) + 1.0 for i in range(len(languages))]
    every = scored.where("declared is not null").agg(F.array(*totals).alias("totals"), F.count("*").alias("n_declared"))

    joined = (scored.join(by_host, F.expr("host <=> host_of and suffix <=> suffix_of"), "left")
              .join(by_declared, F.col("declared") == F.col("declared_as"), "left").crossJoin(F.broadcast(every)))
    logs = [F.col("scores")[i] + F.log(F.col("prior")[i])
            + F.coalesce(F.log(F.col("uses")[i] / F.col("totals")[i]), F.lit(0.0)) for i in range(len(languages))]
    # In an unknown language, any declaration is as frequent as among all documents.
    unknown = F.col("unknown") + math.log(_UNKNOWN) + F.coalesce(F.log(F.col("n") / F.col("n_declared")), F.lit(0.0))
    known = joined.select("id", "letters", F.array(*logs).alias("logs"), F.array_max(F.array(*logs)).alias("top"),
                          unknown.alias("unknown"))
    total = reduce(lambda a, b: a + b, [F.exp(F.col("logs")[i] - F.col("top")) for i in range(len(languages))],
                   F.exp(F.col("unknown") - F.col("top")))
    language = F.array(*map(F.lit, languages))[(F.array_position("logs", F.col("top")) - 1).cast("int")]
    return known.select(F.col("id").alias(id_col), language.alias("language"), (1 / total).alias("confidence"),
                        (F.col("letters") & (1 / total >= min_confidence)).alias("accepted"))


def _names(languages: list[str]) -> list[str]:
    return [f"n{i}" for i in range(len(languages))]


def _shares(counts: DataFrame, languages: list[str], *keys: str) -> DataFrame:
    """Smoothed shares of the languages: ``prior``, with the keys as ``<key>_of``."""
    above = [F.col("prior")[i] for i in range(len(languages))] if "prior" in counts.columns else [
        F.lit(1.0 / len(languages))] * len(languages)
    n = reduce(lambda a, b: a + b, [F.col(c) for c in _names(languages)], F.lit(_BORROWED))
    prior = F.array(*[(F.col(c) + _BORROWED * p) / n for c, p in zip(_names(languages), above)])
    return counts.select(*[F.col(k).alias(f"{k}_of") for k in keys], prior.alias("prior"))


def language_model(docs: DataFrame) -> Model:
    """A model of the languages that ``docs`` are labelled with."""
    return train(docs.select("text", F.col("lang").alias("language")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text, its label and its source."""
    docs = table(spark, folder, "documents")
    return identify_languages(docs, language_model(docs), declared=F.col("lang"), host=F.col("source"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, its markup, its host and its address suffix."""
    host = F.lower(F.regexp_extract("url", "(?s)^.*?://([^/?#]*)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    markup = F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1)), F.lit(""))
    return identify_languages(table(spark, folder, "pages"), language_model(table(spark, folder, "documents")), "page_id",
                              text, markup, F.nullif(host, F.lit("")), F.nullif(F.substring_index(host, ".", -1), F.lit("")))
