"""Main text of web pages, with what a site repeats on its pages taken out.

All pages of a host are merged into one style tree, whose nodes are the chains
of tags and classes that lead to a text.  A node's importance is the entropy of
its content over the host's pages: near 1 where every page says something else,
near 0 where all say the same.  A class, id or role that names a menu, footer,
banner and the like lowers a node's importance, unless the element holds the
page's article.  Nodes of low importance are left out of every page.

What a page itself marks as its article stays whole, however often the site says the
same.  Forms, adverts and reader comments go, however much they differ, unless such
an element holds the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visionframe.llm.rows import boxed, stored, table
from visionframe.llm.url_rules import host_of
from visionframe.session import ship_package

#: Elements that are never part of an article.
ASIDE_TAGS = frozenset(
    "head script style noscript template nav aside footer button select textarea iframe object svg canvas dialog menu".split()
)
#: Words in a class, id or role that mostly name something beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent notice gdpr popup modal overlay comment comments "
    "disqus share sharing social related recommended newsletter subscribe subscription login signup search pagination "
    "complementary contentinfo dialog alert".split()
)
#: Of these, words that name what never belongs to an article, whatever it says.
OUTSIDE_WORDS = frozenset("ad ads advert adverts advertisement advertisements sponsor sponsored promo disqus".split())
SITE_HEADER = frozenset(["header", "site-header", "page-header", "top-header", "global-header"])
HEADING = re.compile(r"/h1\.[^/]*$")
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
NAMED = 0.25  # share of its importance that is left to a node with such a name
SMALL_TABLE = 100_000  # hosts up to which their judged nodes are broadcast


class PageText(HTMLParser):
    """Blocks of a page outside menus, forms and the like: (style path, text, inside an article, elements around it named as asides)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool, tuple[int, ...]]] = []  # tag, path, aside, article, named
        self.blocks: list[tuple[str, str, bool, tuple[int, ...]]] = []
        self.n_named = 0
        self.outside: set[int] = set()  # named elements that go unless they hold the article: forms, adverts and comments
        self.titled: set[int] = set()  # named elements with a main heading
        self.words: list[str] = []
        self.at = ("", False, False, ())
        self.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html))  # a page may end inside a tag
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        path, aside, article, named = self.at
        if text and not aside:
            self.blocks.append((path, text, article, named))
        self.words = []
        self.at = self.open[-1][1:] if self.open else ("", False, False, ())

    def _close(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag == "p" and self.open[i][0] not in INLINE_TAGS:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self.words.append(" ")
            if tag not in INLINE_TAGS:
                self._end_block()
            return
        if tag not in INLINE_TAGS:
            self._close("p")
        told = {name: value or "" for name, value in attrs if name in ("class", "id", "role", "hidden")}
        names = " ".join(told.values()).lower()
        path, aside, article, named = self.open[-1][1:] if self.open else ("", False, False, ())
        aside = aside or tag in ASIDE_TAGS or "hidden" in told or (tag == "header" and not article)
        words = re.findall("[a-z]+", names) if tag not in ("html", "body", "main") else []
        outside = tag == "form" or not OUTSIDE_WORDS.isdisjoint(words) or any(word.startswith("comment") for word in words)
        if outside or words and tag != "article" and not (ASIDE_WORDS.isdisjoint(words) and SITE_HEADER.isdisjoint(names.split())):
            self.n_named += 1
            named = (*named, self.n_named)
            if outside:
                self.outside.add(self.n_named)
        if tag == "h1" and not aside:
            self.titled.update(named)
        article = article or tag in ("article", "main")
        if tag not in INLINE_TAGS:
            path = f"{path}/{tag}.{told.get('class', '')}"
        self.open.append((tag, path, aside, article, named))
        if tag not in INLINE_TAGS or (aside, named) != self.at[1::2]:
            self._end_block()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if tag not in INLINE_TAGS or (self.open[-1][2::2] if self.open else (False, ())) != self.at[1::2]:
            self._end_block()

    def handle_data(self, data: str) -> None:
        self.words.append(data)


def article_blocks(html: str) -> list[tuple[str, str, bool | None]]:
    """(style path, text, named as an aside) of the page's article, or of the whole body where nothing is marked as one.

    The last is None where the page marks a text as its article, which then stays.
    A main heading beside the article belongs to it.  An article element with less
    text than there is beside it is a teaser and marks nothing.  Names do not count
    on elements that hold the article: those with the main heading or with half of
    the text.
    """
    page = PageText(html)
    sizes = Counter()
    for _, text, _, named in page.blocks:
        sizes.update(dict.fromkeys(named, len(text)))
    half = sum(len(text) for _, text, _, _ in page.blocks) / 2
    holders = page.titled
    if not any(article and page.outside.isdisjoint(named) for _, _, article, named in page.blocks):
        holders = holders | {element for element in page.outside if sizes[element] > half}
    gone = page.outside - holders
    found = [block for block in page.blocks if gone.isdisjoint(block[3])]
    if not any(article and holders.issuperset(named) for _, _, article, named in found):
        holders = holders | {element for element, size in sizes.items() if size >= half}
    blocks = [(path, text, article, not holders.issuperset(named)) for path, text, article, named in found]
    within, beside = (sum(len(text) for _, text, article, aside in blocks if article == side and not aside) for side in (True, False))
    if not within or within < beside:
        return [(f"{path} aside" if aside else path, text, aside) for path, text, _, aside in blocks]
    headed = any(article and HEADING.search(path) for path, _, article, _ in blocks)
    return [
        (f"{path} aside", text, True) if aside else (path, text, None)
        for path, text, article, aside in blocks
        if article or not headed and not aside and HEADING.search(path)
    ]


def judged_nodes(pages: DataFrame, min_pages: int, min_importance: float) -> DataFrame:
    """Per ``host``, the hashes of style paths (``nodes``) that its pages judge otherwise than their names do.

    These are nodes without an aside's name whose content hardly differs
    between the pages, and nodes with such a name whose content differs so much
    that their lowered importance is still enough.
    Copies of a page count as one page, so a page that is repeated as a whole is no evidence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                nodes: dict[str, xxhash.xxh64] = {}
                for path, text, aside in article_blocks(html.as_py() or ""):
                    nodes.setdefault((path, aside), xxhash.xxh64()).update(text)
                told = [(xxhash.xxh64_intdigest(path) >> 1, aside, content.intdigest() >> 1) for (path, aside), content in nodes.items()]
                page = xxhash.xxh64_intdigest(repr(sorted(told, key=str))) >> 1
                rows += [(host, *node, page) for node in told if node[1] is not None]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "node", "aside", "content", "page"]
            )

    schema = "host string, node long, aside boolean, content long, page long"
    nodes = pages.select("host", "html").mapInArrow(run, schema).distinct()
    counts = nodes.groupBy("host", "node", "aside", "content").agg(F.count(F.lit(1)).cast("double").alias("n"))
    # With N pages and n_i of them alike: entropy = log N - sum(n_i log n_i) / N, as a share of log N.
    merged = counts.groupBy("host", "node", "aside").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("alike"))
    importance = 1 - F.col("alike") / F.col("pages") / F.log("pages")
    return (
        merged.where(F.col("pages") >= min_pages)
        .where(F.when(F.col("aside"), importance * NAMED >= min_importance).otherwise(importance < min_importance))
        .groupBy("host")
        .agg(F.collect_list("node").alias("nodes"))
    )


def extract_text(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", *, min_pages: int = 20, min_importance: float = 0.2
) -> DataFrame:
    """Every page row with its main text: ``row`` (the input columns) and ``text``.

    Blocks are joined by line breaks, white space inside a block is one space,
    and character references are decoded.  A null or empty page has the text "".
    Nodes are judged by their content where at least ``min_pages`` different
    pages of the host have them, and by their names alone elsewhere.  Pages
    without a host form one site.
    """
    ship_package(pages.sparkSession)
    told = boxed(pages, host=host_of(F.col(url_col)), html=F.col(html_col))
    judged = stored(judged_nodes(told, min_pages, min_importance))
    small = judged.count() <= SMALL_TABLE
    joined = told.join(F.broadcast(judged) if small else judged, "host", "left").select("row", "html", "nodes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            texts = []
            for html, nodes in zip(batch["html"], batch["nodes"], strict=True):
                judged = set(nodes.as_py() or ())
                texts.append(
                    "\n".join(
                        text
                        for path, text, aside in article_blocks(html.as_py() or "")
                        if aside is None or aside == (bool(judged) and xxhash.xxh64_intdigest(path) >> 1 in judged)
                    )
                )
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    return joined.mapInArrow(run, T.StructType([joined.schema["row"], T.StructField("text", T.StringType())]))


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_text(table(spark, data_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
