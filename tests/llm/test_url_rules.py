"""URL rules against a plain Python reading of every rule."""

from __future__ import annotations

import re
from collections import Counter

from visionframe.llm.url_rules import RULES, judge_urls, rule_table, run_url_rules

MORE_RULES = (
    *RULES,
    ("block", "example.net", "/en/a/"),
    ("allow", "example.net", "/en/a/b"),
    ("block", "shop.example.org", "/"),
    ("allow", "org", "/fr/z"),
)


def expected(url, rules):
    m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [
        (len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_odd_urls_follow_the_longest_rule(spark):
    urls = [
        None, "", "no scheme", "http://", "https://Example.NET", "https://example.net/", "https://example.net/en/",
        "https://x.y.example.net/en/a/q?b#c", "https://x.example.net/en/a/bb", "https://notexample.net/en/x",
        "http://a.org/fr/zz", "http://shop.example.org/fr/", "ftp://h.com://x/de/", "http://example.com/de/é",
        "http://example.com/de", "https://example.net/en/a/b", "https://example.net/en/a/b", "http://..net/x",
        "https://m.example.net/" + "x/" * 5000,
    ]
    rows = [(i // 2, u, "extra") for i, u in enumerate(urls)] + [(None, "http://a.net/x", "extra")]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    got = Counter(tuple(r) for r in judge_urls(pages, rule_table(spark, MORE_RULES), sweep_rows=3).collect())
    assert got == Counter((i, u, *expected(u, MORE_RULES)) for i, u, _ in rows)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rule_table(spark, RULES)).count() == 0
    assert [r["verdict"] for r in judge_urls(pages, rule_table(spark, ())).collect()] == ["allow"]


def test_whole_table(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url").collect()
    got = Counter(tuple(r) for r in run_url_rules(spark, odd_dir).collect())
    assert got == Counter((i, *expected(u, RULES)) for i, u in pages)
