"""Spans against the plain patterns, and what the trees add.  All personal data here is made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from tributary.llm import boosting, personal_data as pd

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str | None) -> list[tuple]:
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if fits:
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


def test_proven_spans_match_the_plain_patterns(spark, sf_small):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "a@b.c_d@e.f", "a@b@c.de", "é 1.2.3.4.5.6.7.8 256.1.1.1 007.0.0.1", "1" * 60_000, "a@" * 20_000, "1.2 " * 20_000,
             "+1 (555) 010-0199 4111 1111-1111 1111", "x@y.z " * 3000, "++12345678901+1", "\U0001f600 a@b.co"]
    texts += ["".join(rng.choice("01259.+-@ ab(é") for _ in range(rng.randrange(200))) for _ in range(400)]
    texts += ["4111111111111111"[:12] + f"{rng.randrange(10000):04d}" for _ in range(100)]
    texts += [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    docs = documents(spark, texts).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.select("doc_id", pd.SpanModel().accepted(pd.proposals(F.col("text"))).alias("spans")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.spans] == plain_spans(texts[r.doc_id]), repr(texts[r.doc_id])[:99]


def test_proposals_that_look_like_proven_ones_are_added(spark):
    rng = random.Random(4)
    good = [f"call +1 (555) 010-{n:04d} now" for n in range(300)]
    local = [f"call 555 010 {n:04d} now" for n in range(5)]
    noise = [f"sum {rng.randrange(10**15, 10**16)} items" for _ in range(300)]
    texts = [*good, *local, *noise, "mail: jürgen@exämple.org", *[f"mail: u{n}@example.org" for n in range(400)]]
    proposed = documents(spark, texts).select("doc_id", pd.proposals(F.col("text")).alias("proposed"))
    model = pd.fit(proposed)
    found = {r.doc_id: r.spans for r in proposed.select("doc_id", model.accepted(F.col("proposed")).alias("spans")).collect()}
    assert all(any(s.kind == "phone" for s in found[i]) for i in range(300))
    assert "email" in model.least and [s.kind for s in found[605]] == ["email"]
    added = sum(len(found[i]) - len(plain_spans(texts[i])) for i in range(305, 605))
    assert added < 15  # long numbers seldom pass their checksum, so they stay
    assert pd.fit(proposed.where("false")).least == {}


def test_phone_numbers_without_country_code(spark):
    told = [f"call 555-010-{n:04d} now" for n in range(200)]
    bare = [f"ask for Ann, 555-010-{n:04d}" for n in range(1000, 1400)]
    abroad = [f"+1 555-010-{n:04d}" for n in range(2000, 2020)]
    orders = [f"invoice {n:03d} 010 {n:04d} is paid" for n in range(200, 500)]
    for texts in (told + bare, told + bare + abroad + orders):
        found = [r.text for r in pd.redact(documents(spark, texts)).orderBy("doc_id").collect()]
        assert found[:200] == ["call [PHONE] now"] * 200 and found[200:600] == ["ask for Ann, [PHONE]"] * 400
        assert found[600:620] == ["[PHONE]"] * len(texts[600:620])


def test_redaction(spark):
    docs = documents(spark, ["é a@b.co, +1 555 010 0199; 4111111111111111!", "clean", "x@y.zz"])
    text = F.col("text")
    rows = docs.select(pd.redacted(text, pd.SpanModel().accepted(pd.proposals(text))).alias("t")).collect()
    assert [r.t for r in rows] == ["é [EMAIL], [PHONE]; [CARD]!", "clean", "[EMAIL]"]
    spans = F.from_json(F.lit('[{"start":1,"end":4,"kind":"ip"},{"start":3,"end":6,"kind":"card"},{"start":2,"end":3,"kind":"ip"}]'),
                        "array<struct<start:int,end:int,kind:string>>")
    assert docs.select(pd.redacted(F.lit("0123456789"), spans)).first()[0] == "0[IP]6789"


def test_trees_learn_an_interaction():
    cells = [boosting.Cell((a, b), 100 + 50 * a, (100 + 50 * a) * (0.95 if a == b else 0.05)) for a in (0, 1) for b in (0, 1)]
    cells.append(boosting.Cell((0, 2), 1, 0))
    trees = boosting.boosted_trees(cells, rounds=40)
    assert boosting.probability(trees, (1, 1)) > 0.9 > 0.1 > boosting.probability(trees, (1, 0))
