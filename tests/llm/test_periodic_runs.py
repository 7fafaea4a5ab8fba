import re

import numpy as np
import pytest

from costline.llm import periodic_runs as P


def plain_runs(words):
    """All runs by comparing all words with those one period later, for each period."""
    names = {w: i for i, w in enumerate(dict.fromkeys(words))}
    words, found = np.array([names[w] for w in words], np.int32), {}
    for q in range(1, len(words) // 4 + 1):
        differ = np.concatenate([[-1], np.flatnonzero(words[q:] != words[:-q]), [len(words) - q]])
        for i in np.flatnonzero(np.diff(differ) - 1 + q >= max(6, 4 * q)):
            start = int(differ[i]) + 1
            found.setdefault((start, int(differ[i + 1]) - start + q), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up(rng):
    """Words with planted repeats, also within each other and side by side."""
    words = [f"w{x}" for x in rng.integers(0, rng.choice([2, 3, 30, 3000]), rng.integers(0, 80))]
    for _ in range(rng.integers(0, 5)):
        unit = words[-int(rng.integers(1, 9)):] or ["é"]
        at = int(rng.integers(0, len(words) + 1))
        words[at:at] = unit * int(rng.integers(1, 9)) + unit[:int(rng.integers(0, len(unit) + 1))]
    return words


@pytest.mark.parametrize("chunk", [1 << 20, 50])
def test_runs_match_plain_search(monkeypatch, chunk):
    monkeypatch.setattr(P, "_CHUNK", chunk)
    rng = np.random.default_rng(4)
    for _ in range(150):
        texts = [made_up(rng) for _ in range(rng.integers(0, 12))]
        names = {w: i for i, w in enumerate({w for t in texts for w in t})}
        first = np.cumsum([0, *map(len, texts)])
        got = P.find_runs(np.array([names[w] for t in texts for w in t], np.int32), first)
        want = [(s + f, n, q) for t, f in zip(texts, first) for s, n, q in plain_runs(t)]
        assert [tuple(r) for r in got.tolist()] == want


def test_common_length_matches_plain_comparison():
    rng = np.random.default_rng(8)
    for letters in (1, 2, 5):
        text = np.append(rng.integers(0, letters, 300), letters)
        a, b = rng.integers(0, 300, (2, 2000))
        a, b = a[a != b], b[a != b]
        want = [next(k for k in range(301) if text[i + k] != text[j + k]) for i, j in zip(a, b)]
        assert P.common_length(P.recompress(text.astype(np.int32)), a, b).tolist() == want


def test_collapsed_texts(spark, odd_texts):
    rng = np.random.default_rng(9)
    texts = [*odd_texts, "a " * 100, "a b " * 3 + "a b", "a b " * 3 + "a", "no no no no no no end", "a\x0bb c " * 20]
    texts += [" ".join(made_up(rng)) for _ in range(60)]
    rows = [(None if i == 3 else i % 70, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(5)

    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        return runs, " ".join(w for i, w in enumerate(words) if i not in gone)

    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in P.collapse_periodic_runs(docs).collect()), key=str)
    assert got == sorted(((i, *expected(t)) for i, t, _ in rows), key=str)
    assert P.collapse_periodic_runs(docs.limit(0)).count() == 0


def test_strongest_run(spark):
    docs = spark.createDataFrame([(1, "x " * 7 + "a b " * 7 + "c " * 9), (2, "a b c"), (3, "d " * 6 + "e " * 6)], "doc_id long, text string")
    got = {r.doc_id: r for r in P.run_digests(P.collapse_periodic_runs(docs)).collect()}
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for _, r in sorted(got.items())] == [
        (3, 21, 9, 1, 9000), (0, None, None, None, None), (2, 0, 6, 1, 6000)]
