import numpy as np

from costline.llm.minhash import fingerprint, likeness, near_duplicate_groups


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_estimates_jaccard(spark, odd_texts):
    rng = np.random.default_rng(6)
    pairs = [(t, t) for t in odd_texts]
    for cut in (0, 20, 100, 200, 400):
        words = [f"w{x}" for x in rng.integers(0, 10_000, 400)]
        pairs.append((" ".join(words), " ".join(words[:400 - cut] + ["new"] * bool(cut))))
    frame = spark.createDataFrame(pairs, "a string, b string")
    prints = frame.select("a", "b", fingerprint("a").alias("x"), fingerprint("b").alias("y"))
    rows = prints.select("a", "b", likeness("x", "y").alias("near")).collect()
    for a, b, near in rows:
        a, b = shingle_set(a), shingle_set(b)
        assert abs(near - len(a & b) / len(a | b)) < 0.15 and (a != b or near == 1)


def test_groups_of_near_duplicates(spark):
    rng = np.random.default_rng(7)
    texts = []
    for group in range(8):
        words = [f"w{x}" for x in rng.integers(0, 10_000, 300)]
        texts += [" ".join(words[:k] + ["x"] + words[k + 1:]) for k in rng.integers(0, 300, group + 1)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[-1], "alone", None, ""])],
                                 "doc_id long, text string, id string")
    found = {r.node: r.component for r in near_duplicate_groups(docs).collect()}
    starts = [g * (g + 1) // 2 for g in range(9)]
    want = {i: s for s, e in zip(starts, starts[1:]) for i in range(s, e) if e - s > 1} | {36: 28, 38: 38, 39: 38}
    assert found == want
    assert near_duplicate_groups(docs.limit(0)).count() == 0
