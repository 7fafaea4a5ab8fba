"""Judge web addresses against many wildcard rules at once.

All rules are compiled into one bit-parallel automaton: every position in every rule is a bit, and one
shift, two ANDs and an OR per character advance all of them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.llm.frames import table
from costline.llm.words import text_bytes


class WildcardSet:
    """Glob patterns over whole strings: ``*`` stands for any run without ``/``, ``**`` for any run."""

    def __init__(self, patterns: Sequence[str]):
        size = sum(len(p.replace("*", "").encode()) + 1 for p in patterns)
        self.words = -(-size // 64) or 1
        step, stay = np.zeros((256, size), bool), np.zeros((256, size), bool)
        self._starts, self._ends, bit = [], [], 0
        for pattern in patterns:
            self._starts.append(bit)
            parts = pattern.replace("**", "\0").encode()
            for c in parts:
                if c in b"\0*":
                    stay[:, bit] = True
                    if c == ord("*"):
                        stay[ord("/"), bit] = False
                else:
                    bit += 1
                    step[c, bit] = True
            self._ends.append(bit)
            bit += 1
        self._step, self._stay = self._pack(step), self._pack(stay)

    def _pack(self, flags: np.ndarray) -> np.ndarray:
        packed = np.zeros((len(flags), self.words * 8), np.uint8)
        bits = np.packbits(flags, axis=1, bitorder="little")
        packed[:, :bits.shape[1]] = bits
        return packed.view("<u8")

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row per string and a column per pattern, true where the pattern fits the whole string."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = offsets[:-1][order], lengths[order]
        begin = np.zeros((1, self.words * 64), bool)
        begin[0, self._starts] = True
        states = np.repeat(self._pack(begin), len(order), axis=0)
        one, top = np.uint64(1), np.uint64(63)
        for i in range(int(lengths[0]) if len(lengths) else 0):
            live = int(np.searchsorted(-lengths, -i, side="left"))
            c, now = data[starts[:live] + i], states[:live]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            states[:live] = (moved & self._step[c]) | (now & self._stay[c])
        found = np.zeros((len(order), len(self._ends)), bool)
        ends = np.array(self._ends, np.int64)
        found[order] = (states[:, ends // 64] >> (ends % 64).astype(np.uint64)) & one
        return found


@dataclass(frozen=True)
class Rule:
    """``verdict`` for addresses on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def patterns(self) -> list[str]:
        return [f"{self.name}**", f"*.{self.name}**"]


SITE_RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
              Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))

# Where no rule fits, addresses on hosts whose names say spam are blocked.
BLOCKED_HOSTS = ("*spam*", "*spam*/**")


def judge_urls(pages: DataFrame, url_col: str = "url", rules: Sequence[Rule] = SITE_RULES,
               blocked: Sequence[str] = BLOCKED_HOSTS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    The host is what stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    lower case; the path follows up to ``?`` or ``#``.  The longest fitting rule decides, the earlier one
    among equals.  Without a rule, addresses that fit a ``blocked`` pattern and those without a host are
    blocked.  A null or malformed url has an empty host and path.  Columns of the new names are replaced;
    repeated rows are judged each.
    """
    globs = [g for r in rules for g in r.patterns()] + list(blocked)
    best_first = sorted(range(len(rules)), key=lambda i: -len(rules[i].name))
    names, verdicts = [r.name for r in rules], [r.verdict for r in rules]

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = WildcardSet(globs)
        for urls in batches:
            fits = automaton.matches(*text_bytes(pa.array(urls, pa.string())))
            own = fits[:, :2 * len(rules)].reshape(len(urls), len(rules), 2).any(axis=2)
            refused = fits[:, 2 * len(rules):].any(axis=1) | (urls == "").to_numpy()
            rule = np.full(len(urls), None, object)
            verdict = np.where(refused, "block", "allow").astype(object)
            for i in reversed(best_first):
                rule[own[:, i]], verdict[own[:, i]] = names[i], verdicts[i]
            yield pd.DataFrame({"rule": rule, "verdict": verdict})

    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    new = ["host", "path", "rule", "verdict"]
    parts = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"),
                         host.alias("host"), F.regexp_extract(url, pattern, 2).alias("path"))
    judged = parts.select("row", "host", "path", judge(F.concat("host", "path")).alias("judged"))
    return judged.select(*[F.col("row").getField(c).alias(c) for c in pages.columns if c.lower() not in new],
                         "host", "path", "judged.rule", "judged.verdict")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address and the rule behind it."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url")).drop("url")
