import re
from collections import defaultdict

from costline.llm.line_dedup import documents_without_common_lines, drop_common_lines


def expected(rows, least):
    """The same rule, row by row in plain Python."""
    def key(line):
        return re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate(
            {c: c + 32 for c in range(65, 91)})
    seen = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            seen[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(seen[key(x)]) < least]
        out.append((i, text if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_matches_plain_python_on_odd_texts(spark, odd_texts):
    rows = list(enumerate(odd_texts)) + [(100 + i, f"MENU \n{i}\n\tmenu\nÉ menu\n") for i in range(4)]
    rows += [(103, rows[-1][1]), (200, "é menu\nmenu"), (None, "Menu\nlast")]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, flags string, Position int")
    found = drop_common_lines(docs, min_documents=3)
    assert found.columns == ["doc_id", "text", "flags", "Position", "n_lines", "n_dropped"]
    got = sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()], key=repr)
    assert got == expected(rows, 3)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_common_lines(docs).count() == 0


def test_whole_table(spark, sf_small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    got = sorted([(r.doc_id, r.n_lines, r.n_dropped) for r in documents_without_common_lines(spark, sf_small).collect()])
    want = sorted((i, n, d) for i, _, n, d in expected(rows, 10))
    assert got == want and any(d for _, _, d in got)
