"""Leaks against a search of every text for every item's shingles."""

from __future__ import annotations

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents
from tributary.llm import decontamination as d


def test_every_copied_item_is_found_and_nothing_else(spark, sf_small):
    items = spark.read.parquet(f"{sf_small}/benchmark.parquet")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    parts = {r.item_id: d.shingles(d.words_of(r.text)) for r in items.collect()}
    want = set()
    for r in docs.select("doc_id", "text").collect():
        here = d.shingles(d.words_of(r.text))
        want |= {(r.doc_id, i) for i, part in parts.items() if len(part & here) >= 0.9 * len(part)}
    found = {(r.doc_id, r.item_id) for r in d.find_leaks(docs, items).collect()}
    assert want and found == want
    left = {r.doc_id for r in d.without_leaks(docs, items).select("doc_id").collect()}
    assert left == {r.doc_id for r in docs.select("doc_id").collect()} - {i for i, _ in want}


def test_bounds_lose_no_passage():
    rng = np.random.default_rng(3)
    names = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choice(names[:250], 12)), " ".join(rng.choice(names, 6))) for i in range(100)]
    search = d.Search(items)
    tried = 0
    for _ in range(300):
        i, q, a = items[rng.integers(100)]
        noise = list(rng.choice(names, rng.integers(1, 90)))
        at = rng.integers(len(noise))
        text = " ".join([*noise[:at], f"({q.upper()})", a + "!", *noise[at:]])
        found = [x for x in search.leaks(text) if x[0] == i]
        assert found and found[0][1:] == (1.0, 1.0, 1.0) or found[0][1] > 0.99
        tried += 1
        assert not [x for x in search.leaks(" ".join([*noise, q])) if x[0] == i] or a in " ".join(noise)
    assert tried == 300


def test_items_with_signs_between_words_are_found_at_every_offset():
    rng = np.random.default_rng(6)
    terms = [f"x{i}" for i in rng.integers(0, 900, 80)]
    long_item = " ".join(f"{a} {sign}" for a, sign in zip(terms, rng.choice(["-", "=", "+", "->"], 80)))  # looks like arithmetic or code
    search = d.Search([(1, long_item, "x7 = x8"), *((i, f"who is p{i} of r{i}", f"s{i}") for i in range(2, 40))])
    for offset in range(0, 170, 3):
        text = " ".join([*(f"n{i} ==" for i in range(offset)), long_item, "x7 = x8", *("- m" for _ in range(90))])
        assert [x[0] for x in search.leaks(text)] == [1], offset
    assert search.leaks("- = - ...") == []


def plain_leaks(items: list[tuple[int, str, str]], text: str) -> set[int]:
    """Items that some stretch of the text, two item lengths long, scores by BM25 and holds both parts of."""
    words = {i: (d.words_of(q), d.words_of(a)) for i, q, a in items}
    lengths = {i: len(q) + len(a) for i, (q, a) in words.items()}
    mean, longest = sum(lengths.values()) / len(items), max(lengths.values())
    spread = {w: sum(w in q + a for q, a in words.values()) for q, a in words.values() for w in q + a}
    found, tokens = set(), d.words_of(text)
    for start in range(0, max(len(tokens) - longest, 1), longest):
        here = tokens[start:start + 2 * longest]
        for i, parts in words.items():
            whole = parts[0] + parts[1]
            own = {w: np.log(1 + (len(items) - spread[w] + 0.5) / (spread[w] + 0.5)) * whole.count(w) * (d.K1 + 1)
                   / (whole.count(w) + d.K1 * (1 - d.B + d.B * lengths[i] / mean)) for w in whole}
            shares = [len(d.shingles(p) & d.shingles(here)) / len(d.shingles(p)) for p in parts]
            if sum(own[w] for w in own if w in here) >= d.THRESHOLD * sum(own.values()) and min(shares) >= d.OVERLAP:
                found.add(i)
    return found


def test_equals_scoring_every_passage():
    rng = np.random.default_rng(12)
    names = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choice(names, rng.integers(8, 30))), " ".join(rng.choice(names, rng.integers(6, 12)))) for i in range(60)]
    search, hits = d.Search(items), 0
    for _ in range(120):
        parts = " - ".join(f"{q} {a}" for _, q, a in (items[i] for i in rng.integers(0, 60, 3))).split()
        for at in rng.integers(0, len(parts), rng.integers(0, 9)):
            parts[at] = str(rng.choice(names))
        text = " ".join([*rng.choice(names, rng.integers(0, 70)), *parts])
        want = plain_leaks(items, text)
        assert {x[0] for x in search.leaks(text)} == want
        hits += len(want)
    assert hits > 50


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "who wrote it", "a"), (None, "x", "y"), (2, None, None), (3, "one two three", None)],
                                  "item_id long, q string, a string")
    docs = documents(spark, [*ODD_TEXTS, "so: who wrote it? A.", "who wrote it b", "one two three"])
    rows = d.find_leaks(docs, items, question_col="q", answer_col="a").collect()
    assert sorted((r.doc_id - len(ODD_TEXTS), r.item_id) for r in rows) == [(0, 1), (2, 3)]
    assert d.find_leaks(docs, items.where("false"), question_col="q").count() == 0
    assert d.without_leaks(docs, items.where("false"), question_col="q").count() == docs.count()
    assert d.find_leaks(docs.where("false"), items, question_col="q").count() == 0
