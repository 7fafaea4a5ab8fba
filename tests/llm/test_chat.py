import hashlib

import pytest

from costline.llm.chat import Marks, Template, conversation_digests, format_conversations, read_turns

# Turns made up for the test: control strings, broken ones, and roles outside the template.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "[INST] a </s>"), (1, 2, "assistant", r"<\/s> <\\/s> [/INST"),
    (2, 0, "assistant", "first"), (2, 0, "assistant", "first"), (2, None, None, None),
    (3, 0, "tool[TEXT]\n", "x[TEXT]y"), (3, 1, "user", "<"), (3, 2, "assistant", "<s"), (None, 1, "user", "\\"),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_and_order(spark):
    rows = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, turns int")
    formatted = format_conversations(rows)
    want = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1])):
        want.setdefault(conv, []).append((role or "", text or ""))
    got = {r.conv_id: [tuple(t) for t in r.turns]
           for r in formatted.select("conv_id", read_turns(formatted.formatted).alias("turns")).collect()}
    assert got == want
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    for conv, turns in want.items():
        trained = "".join(t for r, t in turns if r == "assistant")
        row = digests[conv]
        assert row.turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(turns), len(trained), sha(trained))
    assert {c: r.valid for c, r in digests.items()} == {1: True, 2: False, 3: False, None: True}
    assert formatted.where("conv_id = 1").first().formatted.count("</s>") == 1
    assert conversation_digests(format_conversations(rows.limit(0))).count() == 0


def test_ambiguous_marks_are_refused():
    with pytest.raises(ValueError):
        Template(roles={"user": Marks("<<a>>", "</a>")})
