import re

from costline.llm.url_filter import SITE_RULES, WildcardSet, judge_urls, judged_pages
from costline.llm.words import text_bytes

import pyarrow as pa

URLS = [None, "", "no scheme", "http://", "http://A.Example.ORG/es/x?y", "http://example.org/en/17", "http://badexample.org/es/",
        "https://x.com/fr/a#b", "x://com/de/", "http://a.com/x.org/", "http://org", "http://org/", "ftp://u@h:80?q=/fr/",
        "http://spam-farm.net/de", "a://b://c/d", "http://É.com/fr/é", "http://h.com/" + "p" * 5000]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate({c: c + 32 for c in range(65, 91)}), found[2]) if found else ("", "")
    fits = [r for r in SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    verdict = best.verdict if best else "block" if "spam" in host or not host + path else "allow"
    return host, path, best and best.name, verdict


def test_verdicts_match_plain_rules(spark, sf_small):
    urls = URLS + [r.url for r in spark.read.parquet(f"{sf_small}/pages.parquet").select("url").collect()]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, Rule string")
    rows = judge_urls(pages).collect()
    assert rows[0].asDict().keys() == {"page_id", "url", "host", "path", "rule", "verdict"}
    assert {r.page_id: tuple(r)[2:] for r in rows} == {i: plain(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0)).count() == 0
    assert judged_pages(spark, sf_small).columns == ["page_id", "host", "path", "rule", "verdict"]


def test_wildcards_over_many_words():
    globs = ["a*c", "a**c", "*", "**", "", "x" * 70 + "*", *[f"n{i}*" for i in range(40)]]
    texts = ["ac", "a/c", "abcabc", "", "x" * 75, "n7", "n39/", "n39z", "é"]
    found = WildcardSet(globs).matches(*text_bytes(pa.array(texts)))
    as_regex = [re.escape(g).replace(r"\*\*", "(?s:.*)").replace(r"\*", "[^/]*") for g in globs]
    assert found.tolist() == [[re.fullmatch(p, t) is not None for p in as_regex] for t in texts]
