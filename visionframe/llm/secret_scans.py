"""Scanning every version of every document for secrets, each text only once per rule.

A ledger remembers what was scanned: texts are known by their content's SHA-256
digest (their blob) and rules by a digest of their pattern.  A scan adds up which
blobs lack which rules, reads only these texts, each of them once however many
versions or paths have it, and appends what it found.  Findings are then joined
back to every path that has the blob.  So a second scan of a corpus reads only
texts that are new, and a new or changed rule is the only one that runs again.

The ledger is an append-only Parquet table.  An entry depends on nothing but its
blob and rules, so a scan that was stopped or ran twice leaves nothing wrong.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.llm.rows import stored, table
from visionframe.session import fresh_work_dir, ship_package

FEW_BLOBS = 100_000  # so many unseen blobs (a few MB) are sent to the texts, instead of the texts to them
LEDGER = "blob string, rules array<string>, spans array<struct<rule: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (ASCII letters only, where case is ignored) whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    @property
    def version(self) -> str:
        return f"{self.kind}:{hashlib.sha256(repr(self).encode()).hexdigest()[:16]}"


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _packed(texts: DataFrame) -> DataFrame:
    """``blob`` and compressed ``text``, without those that the task has had before, so that copies are not sent about."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        had, pack = set(), zstandard.ZstdCompressor(level=3)
        for batch in batches:
            batch = batch.filter(pa.array([b not in had and not had.add(b) for b in batch["blob"].to_pylist()], pa.bool_()))
            packed = pa.array([pack.compress(text) for text in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["blob"], packed], ["blob", "text"])

    return texts.select("blob", F.col("text").cast("binary")).mapInArrow(run, "blob string, text binary")


def _scanned(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger entries of packed texts with the ``rules`` they lack."""
    by_version = {rule.version: rule for rule in rules}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor()
        patterns = {v: re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)) for v, r in by_version.items()}
        for batch in batches:
            found = []
            for packed, lacking in zip(batch["text"].to_pylist(), batch["rules"].to_pylist(), strict=True):
                text = unpack.decompress(packed).decode("utf-8", "replace")
                found.append(
                    [
                        {"rule": version, "start": match.start(), "end": match.end()}
                        for version in lacking
                        for match in patterns[version].finditer(text)
                        if len(match[by_version[version].group]) >= by_version[version].least
                    ]
                )
            kinds = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["blob"], batch["rules"], pa.array(found, kinds)], ["blob", "rules", "spans"])

    return texts.select("blob", "text", "rules").mapInArrow(run, LEDGER)


def scan_unseen(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> int:
    """Scan each ``text`` with the rules that the ledger lacks for its ``blob``; returns how many blobs were scanned."""
    spark = texts.sparkSession
    ship_package(spark)
    # An empty entry makes a new ledger readable.
    spark.createDataFrame([], LEDGER).coalesce(1).write.mode("append").parquet(ledger)
    known = spark.read.parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("had"))
    wanted = F.array(*[F.lit(rule.version) for rule in rules])
    lacking = F.array_except(wanted, F.coalesce("had", F.array().cast("array<string>")))
    unseen = texts.select("blob").distinct().join(known, "blob", "left").select("blob", lacking.alias("rules"))
    unseen = stored(unseen.where(F.size("rules") > 0))
    n = unseen.count()
    if n <= FEW_BLOBS:
        new = _packed(texts.join(F.broadcast(unseen), "blob", "left_semi")).join(F.broadcast(unseen), "blob")
    else:
        new = _packed(texts).join(unseen, "blob")
    once = new.groupBy("blob").agg(F.first("text").alias("text"), F.first("rules").alias("rules"))
    _scanned(once, rules).write.mode("append").parquet(ledger)
    return n


def find_secrets(
    versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``versions``: its id and the ``spans`` of secrets in its text.

    Spans have ``kind``, ``start`` and ``end`` (code points, end exclusive), in
    order of start, then of the rules.  Within a kind they do not overlap.
    ``ledger`` is a folder on shared storage, new or left by earlier scans.  A
    null text counts as empty and has no spans.  Repeated rows are told alike;
    other columns are not read.  An empty table gives no rows.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = versions.select(F.struct(id_col).alias("id"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    scan_unseen(rows.select("blob", "text"), ledger, rules)
    names = F.array(*[F.lit(rule.version) for rule in rules])
    entries = versions.sparkSession.read.parquet(ledger).where(F.size("spans") > 0)
    spans = F.array_distinct(F.flatten(F.collect_list("spans")))
    placed = F.transform(
        F.filter(spans, lambda s: F.array_contains(names, s["rule"])),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(names, s["rule"]).alias("place"), s["end"].alias("end")),
    )
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    told = F.transform(
        F.array_sort("placed"),
        lambda s: F.struct(F.get(kinds, (s["place"] - 1).cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    found = entries.groupBy("blob").agg(placed.alias("placed")).select("blob", told.alias("spans"))
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return rows.select("id", "blob").join(found, "blob", "left").select("id.*", F.coalesce("spans", none).alias("spans"))


BASE_KINDS = ("assign", "access", "hex")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(table(spark, data_dir, "documents"), fresh_work_dir(spark, "secret_scan"))

    def of(kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def line(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of([kind])).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(line(of(BASE_KINDS)), 256).alias("base_sha256"),
        line("spans").alias("spans"),
    )
