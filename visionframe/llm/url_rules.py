"""Allow and block rules for URLs, matched by one sorted sweep over canonical keys.

A rule names a host and the start of a path and fits the host, its subdomains
and every path with that start.  Keys are hosts with their labels reversed
(``com.example.``) and then the path, so everything a rule covers lies in one
interval of the key order.  A URL is looked up once per enclosing domain that
has rules; rules and look-ups are sorted together, and at any place the active
rules form a stack, each nested in the one below.  All of it is Spark windows
and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visionframe.llm.rows import marked_small, stored, table

#: Default rules: verdict, host, start of the path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """A short list of rules as a table with columns ``verdict``, ``host`` and ``path``."""
    names = ("verdict", "host", "path")
    rows = [F.struct(*[F.lit(value).alias(name) for name, value in zip(names, rule, strict=True)]) for rule in rules]
    if not rows:
        return spark.createDataFrame([], "verdict string, host string, path string")
    return spark.range(1).select(F.inline(F.array(*rows)))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's interval start and the rules active there, the innermost first.

    A rule that is given twice with different verdicts blocks.  The stack of a
    rule holds rules whose path starts its own, so it is no longer than that path.
    """
    own = rules.groupBy(reversed_host(F.translate("host", UPPER, LOWER)).alias("domain"), F.col("path").alias("start")).agg(
        F.max_by(F.struct("verdict", F.concat("host", "path").alias("rule")), "verdict").alias("says")
    )
    cut = own.select("domain", "start", F.explode(F.sequence(F.lit(0), F.length("start"))).alias("n")).select(
        "domain", "start", F.expr("left(start, n)").alias("outer")
    )
    outer = own.select(F.col("domain"), F.col("start").alias("outer"), "says")
    active = F.struct(F.length("outer").alias("n"), F.col("outer").alias("start"), F.col("says"))
    return (
        cut.join(outer, ["domain", "outer"])
        .groupBy("domain", "start")
        .agg(F.sort_array(F.collect_list(active), asc=False).alias("stack"))
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", *, sweep_rows: int = 200_000
) -> DataFrame:
    """One row per page: id, url, ``host``, ``path``, the fitting ``rule`` and the ``verdict``.

    Of several fitting rules the longest wins (host and path together).  URLs
    that no rule fits are allowed and have a null ``rule``; so are nulls and
    texts without ``://``, whose host and path are empty.  Repeated rows are
    judged alike and all returned; other columns of ``pages`` are not read.
    A domain's look-ups are spread over sweeps of about ``sweep_rows`` each, all
    with every rule of the domain, so a domain with most of the pages is no
    single task.
    """
    labels = F.split("host", r"\.")
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select(
        "id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    )
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(F.reverse(labels), 1, n), "."), F.lit("."))
    )
    page = F.struct("id", "url", "host", "path").alias("page")
    looked_up = urls.select(page, F.explode(domains).alias("domain"), F.col("path").alias("place"))
    stacks = stored(rule_stacks(rules))
    ruled = marked_small(stacks.select("domain").distinct())
    sizes = looked_up.select("domain").join(ruled, "domain").groupBy("domain").count()
    sweeps = marked_small(stored(sizes.select("domain", F.ceil(F.col("count") / sweep_rows).cast("int").alias("sweeps"))))
    starts = stacks.join(sweeps, "domain").select(
        "domain", F.col("start").alias("place"), F.explode(F.sequence(F.lit(0), F.col("sweeps") - 1)).alias("sweep"), "stack"
    )
    dealt = looked_up.join(sweeps, "domain").select(
        "page", "domain", "place", F.pmod(F.xxhash64("page.id", "page.url"), F.col("sweeps")).cast("int").alias("sweep")
    )
    order = Window.partitionBy("domain", "sweep").orderBy("place", F.col("page").isNotNull())
    swept = dealt.unionByName(starts, allowMissingColumns=True).withColumn(
        "stack", F.last("stack", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    top = F.get(F.filter("stack", lambda rule: F.startswith(F.col("place"), rule["start"])), F.lit(0))["says"]
    found = swept.where(F.col("page").isNotNull()).select("page", top.alias("says"), F.lit(0).alias("copy"))
    found = found.where("says IS NOT NULL").unionByName(urls.select(page, F.lit(1).alias("copy")), allowMissingColumns=True)
    longest = F.max(F.when(F.col("says").isNotNull(), F.struct(F.length("says.rule"), F.col("says.rule"), F.col("says.verdict"))))
    judged = found.groupBy("page").agg(longest.alias("best"), F.sum("copy").cast("int").alias("copies"))
    return judged.select(
        F.col("page.id").alias(id_col),
        F.col("page.url").alias(url_col),
        "page.host",
        "page.path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"),
    ).drop("copy")


def run_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every page's URL."""
    judged = judge_urls(table(spark, data_dir, "pages"), rule_table(spark, RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")
