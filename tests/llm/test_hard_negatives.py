import numpy as np
import pytest
from pyspark.sql import functions as F

from costline.llm import hard_negatives as H


def expected(rows, positives=5, negatives=3):
    """Plain loops over all pairs; ``rows`` maps an id to its label and whole numbers."""
    out = []
    for a, (label, va) in rows.items():
        if a % 5:
            continue
        dot = {i: sum(x * y for x, y in zip(va, v)) for i, (_, v) in rows.items()}
        by_score = sorted(rows, key=lambda i: (-dot[i], i))
        for p in [i for i in by_score if i != a and rows[i][0] == label][:positives]:
            fits = [i for i in by_score if rows[i][0] != label and 50 * dot[p] <= 100 * dot[i] <= 95 * dot[p]]
            out += [(a, p, k + 1, n, dot[p], dot[n]) for k, n in enumerate(fits[:negatives])]
    return sorted(out)


def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for shape in ((1, 1, 1), (33, 70, 41), (100, 64, 300), (65, 129, 66)):
        for top in (200, 1 << 30):
            a, b = rng.integers(-top, top, shape[:2]), rng.integers(-top, top, shape[1:])
            assert (H.strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("small_tiles", [False, True])
def test_matches_plain_loops(spark, monkeypatch, small_tiles):
    if small_tiles:  # many tiles and chunks, so that partners have to merge
        for name, value in (("TILE_ROWS", 40), ("TILE_ANCHORS", 8), ("_CHUNK", 7), ("_LEAF", 2)):
            monkeypatch.setattr(H, name, value)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(3, 6))
    rows = [(i, (centres[i % 3] + rng.normal(size=6) * 0.7).tolist(), int(i % 7 == 0) or i % 3) for i in range(230)]
    rows += [(300 + i, [1.0, 0.5, 0.25], i % 2) for i in range(20)]  # ties, and shorter vectors
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows}
    odd = [(None, [1.0], 1), (1000, None, 1), (1005, [1.0, None], 1), (1010, [float("nan")], 1), (1015, [float("inf")], 1),
           (1020, [1.0], None), (1025, [1e30], 1), rows[0], rows[3]]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "id long, v array<double>, l int, label string").repartition(4)
    vectors = H.whole_vectors(frame, "id", "v", "l")
    got = H.hard_negatives(vectors, F.col("id") % 5 == 0).collect()
    assert sorted(tuple(r) for r in got) == expected(whole)
    assert H.hard_negatives(vectors.limit(0), F.col("id") % 5 == 0).count() == 0
