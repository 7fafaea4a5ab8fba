import numpy as np
import xxhash

from costline.llm import simhash
from costline.llm.components import connected_components


def plain_fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """Smallest index reachable, by comparing all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def test_groups_match_all_pairs(spark, odd_texts):
    rng = np.random.default_rng(3)
    base = [" ".join(f"W{x}" for x in rng.integers(0, 5000, 400)) for _ in range(12)]
    near = [t.replace(t.split()[k], "new", 1) for t in base[:6] for k in (5, 50, 390)]
    texts = [*odd_texts, *base, *near]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint long")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(prints, 4)
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, groups))}
    assert len(set(groups)) < len(texts) - 5


def test_large_groups_are_split_without_losing_links(spark):
    rng = np.random.default_rng(4)
    prints = [int(x) for x in rng.integers(0, 2**62, 40)]
    for start in prints[:4]:  # chains of steps of at most four bits
        for _ in range(30):
            for bit in rng.integers(0, 64, 3):
                start ^= 1 << int(bit)
            prints.append(start)
    prints = sorted(set(prints))
    frame = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fingerprint long")
    links = simhash.fingerprint_links(frame, 4, group_rows=5)
    found = {r.node % 2**64: r.component for r in connected_components(links).collect()}
    want = plain_groups(prints, 4)
    mine = [found.get(p, p) for p in prints]
    assert all((mine[i] == mine[j]) == (want[i] == want[j]) for i in range(len(prints)) for j in range(i))


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "a b"), (None, "z")], "doc_id int, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()), key=repr)
    assert got == [(4, 4), (None, 4), (None, 4), (None, None)]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
