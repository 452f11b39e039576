"""WARC archives: round trip, and revisits against a plain grouping by payload."""

from __future__ import annotations

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from visionframe.llm.web_archives import deduplicate_archive, read_archive, run_archived_pages, write_archive


def expected(pages):
    first = {}
    for page, html in pages:
        if page is not None:
            first[html] = min(page, first.get(html, page))
    out = []
    for page, html in pages:
        data = (html or "").encode()
        revisit = len(data) >= 100 and first.get(html) is not None and page != first[html]
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first[html] if revisit else None))
    return Counter(out)


def test_odd_pages_round_trip(spark, tmp_path):
    long = "é<p>" * 50
    pages = [
        (5, "http://a.net/x y\r\nInjected: 1", long), (3, None, long), (4, "u", long), (9, "u", "short"), (8, "u", "short"),
        (1, "u", ""), (2, "u", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "b" * 100), (3, None, long), (None, "u", long),
        (7, "u", "z" * 300000 + "\r\n\r\n"),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, payload string").selectExpr(
        "*", "sha2(payload, 256) AS digest", "CAST(NULL AS LONG) AS refers_to"
    )
    write_archive(df, f"{tmp_path}/a")
    back = Counter((r["page_id"], r["payload"]) for r in read_archive(spark, f"{tmp_path}/a").collect())
    assert back == Counter((p, h) for p, _, h in pages)
    deduplicate_archive(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    got = Counter((r["page_id"], r["digest"], r["record_type"], r["refers_to"]) for r in read_archive(spark, f"{tmp_path}/b").collect())
    assert got == Counter((r[0], *r[2:]) for r in expected([(p, h) for p, _, h in pages]).elements())
    write_archive(df.limit(0), f"{tmp_path}/c")
    assert read_archive(spark, f"{tmp_path}/c").where(F.col("page_id") > 0).count() == 0


def test_whole_table(spark, odd_dir):
    pages = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "html").collect()]
    pages = [(p, h or "") for p, h in pages]
    assert Counter(map(tuple, run_archived_pages(spark, odd_dir).collect())) == expected(pages)
