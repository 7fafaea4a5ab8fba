import re

import numpy as np

from costline.llm.substring_dedup import remove_repeated_passages


def expected(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < i for j in range(window)}
        out[i] = (" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    return out


def test_matches_plain_python(spark, odd_texts):
    rng = np.random.default_rng(5)
    some = lambda n, of=400: " ".join(f"w{x}" for x in rng.integers(0, of, n))
    shared = [some(k) for k in (12, 13, 14, 60)]
    texts = [*odd_texts, *shared]
    texts += [f"{some(9)}\n{shared[rng.integers(4)]} {some(20)}  {shared[rng.integers(4)]}" for _ in range(25)]
    texts += [texts[-1], texts[-1] + " end", some(300, 2), some(300, 2), "a " * 40, "a " * 41]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, version int").repartition(5)
    got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    assert got == expected(rows, 13)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_frequent_passage_over_many_batches(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(i, f"a{i} {passage} b{i} {passage if i % 3 else ''}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == expected(rows, 13)


def test_passages_name_their_source(spark):
    words = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "a b " + words), (2, "x " + words + " y"), (None, words), (2, "x " + words + " y")],
                                 "doc_id int, text string")
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert [tuple(p) for p in rows[2].passages] == [(1, 30, 1, 2)]
    assert (rows[2].kept, rows[1].n_removed, rows[None].n_removed) == ("x y", 0, 0)
