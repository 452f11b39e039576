"""Main text of pages that the tests build, and of whole tables by a plain pattern."""

from __future__ import annotations

import html
import re

from visionframe.llm.site_text import extract_text, run_page_texts

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="no-sidebar">
<header><h2>My site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav><div id="cookie-notice">We use cookies</div>
<article><header><h1>Title &amp; more</h1></header><p class=lead>First <b>bold</b>
text &#8212; {0}<br>same&nbsp;block<p>Second{0}<aside>Buy</aside><script>var a="<p>no</p>";</script><ul><li>one<li>two</ul>
<div class="note-box">Written by our staff.</div><form><input>Mail</form></article>
<section class="comments"><article class="comment"><p>Nice!</p></article></section><footer>&copy; me</footer></body></html>"""


def test_article_without_what_is_beside_it(spark):
    pages = [(i, f"http://A.example/{i}", PAGE.format(i)) for i in range(30)]
    pages += [(100 + i, "http://b.example/", PAGE.format("x")) for i in range(30)]  # copies are no evidence
    pages += [(200, "u", None), (201, None, ""), (202, "u", "just text &lt; here"), (203, "u", "<p>cut <b"), (204, "u", "<div>" * 3000 + "deep")]
    df = spark.createDataFrame([(*p, "e") for p in pages], "page_id long, url string, html string, text string")
    got = {r["row"]["page_id"]: r["text"] for r in extract_text(df).collect()}
    # The article stays whole, also where it is alike on all pages of the host.
    for i, told in ((7, "7"), (100, "x")):
        assert got[i] == f"Title & more\nFirst bold text — {told} same block\nSecond{told}\none\ntwo\nWritten by our staff."
    assert [got[i] for i in range(200, 205)] == ["", "", "just text < here", "cut", "deep"]
    assert extract_text(df.limit(0)).count() == 0


def test_names_do_not_drop_the_article(spark):
    story = "<h2>Tides</h2><p>The sea rose {0} times.</p><p>Then it fell again.</p>"
    bodies = [
        f"<article class='post category-social'>{story}</article><div class='related'>More</div>",
        f"<div class='content with-sidebar'><article>{story}</article></div><div class='sidebar'>More</div>",
        f"<div id='page' class='no-sidebar'>{story}<div class='share'>More</div></div>",
    ]
    pages = [(i, f"http://{i}.example/", body.format(i)) for i, body in enumerate(bodies)]
    # On a host with many pages, what differs from page to page stays whatever its name.
    varied = "<article><h1>Day {0}</h1><p class='social'>Met {0} friends.</p><p class='promo'>Buy now</p></article>"
    pages += [(100 + i, f"http://many.example/{i}", varied.format(i)) for i in range(30)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["row"]["page_id"]: r["text"] for r in extract_text(df).collect()}
    assert [got[i] for i in range(3)] == [f"Tides\nThe sea rose {i} times.\nThen it fell again." for i in range(3)]
    assert got[107] == "Day 7\nMet 7 friends."


def test_shapes_of_pages(spark):
    story = "<p>The sea rose {0} times in a long and windy night.</p><p>Then it fell again, and all was calm.</p>"
    told = "The sea rose {0} times in a long and windy night.\nThen it fell again, and all was calm."
    shapes = [
        (f"<form><h1>Tides</h1>{story}<input name=x></form>", "Tides\n" + told),
        (f"<h1>Tides</h1><article>{story}</article><p>Hello {{0}}</p>", "Tides\n" + told),
        (f"<div>{story}</div><article>Read more</article>", told + "\nRead more"),
        ("<div class=ad>Buy {0} of these while they last, and they will not last for long</div><article><h1>Day {0}</h1></article>", "Day {0}"),
        (f"<article>{story}</article><ul class='commentlist'><li>I saw {{0}} of them!</ul>", told),
        (f"{story}<ol class='comment-list'><li>I saw {{0}} of them!</ol><form>Your {{0}} words</form><div class=ad>Buy {{0}}</div>", told),
    ]
    pages = [(100 * s + i, f"http://{s}.example/{i}", page.format(i)) for s, (page, _) in enumerate(shapes) for i in range(25)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["row"]["page_id"]: r["text"] for r in extract_text(df, min_importance=0.0).collect()}
    for s, (_, text) in enumerate(shapes):
        assert [got[100 * s + i] for i in range(25)] == [text.format(i) for i in range(25)], s


def test_whole_table(spark, odd_dir):
    pages = {}
    for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect():
        article = (re.search("(?s)<article>(.*?)</article>", r["html"] or "") or [""] * 2)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        pages.setdefault(r["page_id"], set()).add("\n".join(filter(None, blocks)))
    got = run_page_texts(spark, odd_dir).collect()
    assert all(r["text"] in pages[r["page_id"]] and r["n_chars"] == len(r["text"]) for r in got)
