"""Secret scans: spans against plain searches, and what a second scan reads.  All secrets here are made up for the tests."""

from __future__ import annotations

import re
import uuid
from collections import Counter

import pytest

from visionframe.llm.secret_scans import BASE_KINDS, RULES, Rule, find_secrets, run_secret_scan, scan_unseen
from visionframe.session import checkpoint_root

TOKEN = "0123456789abcdef0123456789abcdef01234567"


@pytest.fixture
def ledger(spark):
    return f"{checkpoint_root(spark)}/ledger-{uuid.uuid4().hex}"


def expected(text):
    text, found = text or "", []
    plain = [
        (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18), ("[0-9a-f]+", 0, 16),
    ]
    for place, (pattern, group, least) in enumerate(plain):
        found += [(m.start(), place, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(BASE_KINDS[place], start, end) for start, place, end in sorted(found)]


def test_odd_texts(spark, ledger):
    texts = [
        None, "", "nothing", f'tóken token = "{TOKEN}" end', f"API_KEY:{TOKEN[:11]} apikey='{TOKEN[:12]}'", "AKIA" + "Q" * 14, "AKIA" + "Q" * 13,
        f"toKen: password: {TOKEN}", f"toKen = {TOKEN}", f"ü😀 {TOKEN} {TOKEN}", TOKEN[:15], "a" * 300000, f"secret=password={TOKEN}",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, blob string")
    got = Counter((r["doc_id"], tuple(map(tuple, r["spans"]))) for r in find_secrets(docs, ledger).collect())
    assert got == Counter((i, tuple(expected(t))) for i, t in rows)
    assert find_secrets(docs.limit(0), ledger).count() == 0


def test_further_kinds(spark, ledger):
    key = "-----BEGIN RSA PRIVATE KEY-----\nMIIB\n"
    docs = spark.createDataFrame([(1, f"see {key}-----END"), (2, "eyJhbGciOi01.eyJzdWIiOi01.c2lnbmF0dXJl")], "doc_id long, text string")
    assert {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(docs, ledger).collect()} == {
        1: [("private_key", 4, 4 + len(key))],
        2: [("web_token", 0, 38)],
    }


def test_only_unseen_texts_and_rules_are_scanned(spark, ledger):
    def versions(*texts):
        return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").selectExpr("sha2(text, 256) blob", "text")

    hex_rule = RULES[2]
    assert scan_unseen(versions("a", "b", "b", "b"), ledger, (hex_rule,)) == 2
    assert scan_unseen(versions("a", "b", "c"), ledger, (hex_rule,)) == 1
    assert scan_unseen(versions("a", "b", "c"), ledger, (hex_rule,)) == 0
    longer = Rule("hex", hex_rule.pattern, 32)
    assert scan_unseen(versions("a", "c"), ledger, (hex_rule, longer)) == 2
    entries = spark.read.parquet(ledger).where("array_size(rules) > 0").collect()
    assert Counter(len(e["rules"]) for e in entries) == {1: 5}  # never a pair of blob and rule twice


def test_a_changed_rule_replaces_its_old_findings(spark, ledger):
    docs = spark.createDataFrame([(1, TOKEN), (2, TOKEN[:20])], "doc_id long, text string")
    assert [len(r["spans"]) for r in find_secrets(docs, ledger, (RULES[2],)).orderBy("doc_id").collect()] == [1, 1]
    assert [len(r["spans"]) for r in find_secrets(docs, ledger, (Rule("hex", "[0-9a-f]+", 32),)).orderBy("doc_id").collect()] == [1, 0]


def test_many_texts_and_few_give_the_same(spark, small_dir, monkeypatch):
    few = sorted(map(tuple, run_secret_scan(spark, small_dir).collect()))
    monkeypatch.setattr("visionframe.llm.secret_scans.FEW_BLOBS", 0)
    assert sorted(map(tuple, run_secret_scan(spark, small_dir).collect())) == few
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert {r[0]: r[5] for r in few} == {i: ",".join(f"{k}:{s}:{e}" for k, s, e in expected(t)) for i, t in texts.items()}
