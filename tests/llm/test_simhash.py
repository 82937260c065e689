"""SimHash groups against brute force over all pairs."""

from __future__ import annotations

import random
import re

from xxhash import xxh64_intdigest

from tests.llm.rows import ODD_TEXTS, documents
from tributary.llm import components, simhash


def plain_fingerprint(text: str | None) -> int:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: list, linked) -> dict:
    """Smallest member of each node's component."""
    left, out = set(nodes), {}
    while left:
        found = todo = {min(left)}
        while todo:
            todo = {b for a in todo for b in left - found if linked(a, b)}
            found = found | todo
        out |= dict.fromkeys(found, min(found))
        left -= found
    return out


def unsigned(n: int) -> int:
    return n % (1 << 64)


def test_documents_match_brute_force(spark, sf_small):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *(r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect())]
    long = max(texts[14:], key=len).split()
    for _ in range(40):  # near copies, exact copies and repeated words
        words = list(long)
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), " ".join(words).upper(), "again " * rng.randrange(1, 9)]
    prints = [plain_fingerprint(t) for t in texts]
    want = groups(list(range(len(texts))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = simhash.near_duplicates(documents(spark, texts), 4, 4).collect()
    assert {r.doc_id: (unsigned(r.fingerprint), r.component_id) for r in rows} == {i: (p, want[i]) for i, p in enumerate(prints)}
    assert len(rows) == len(texts) and len(set(want.values())) < len(texts) - 80


def test_chains_of_fingerprints_are_followed(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(25):
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            prints.add(simhash.signed(at))
            for bit in rng.sample(range(64), rng.randrange(3, 7)):
                at ^= 1 << bit
    want = groups(sorted(prints), lambda a, b: unsigned(a ^ b).bit_count() <= 4)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    near = simhash.with_possible_partner(table, 4)
    found = {r.node: r.component for r in components.connected_components(simhash.links_within(near, 4)).collect()}
    assert {p: found.get(p, p) for p in prints} == want


def test_missing_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (9, None), (None, "one more")],
                                 "doc_id long, text string")
    clash = docs.selectExpr("*", "1 AS fingerprint", "2 AS component_id", "3 AS node")
    rows = simhash.near_duplicates(clash, 4, 4).collect()
    assert sorted(((r.doc_id, r.component_id) for r in rows), key=str) == [(7, 7), (7, 7), (9, 9), (None, 7), (None, None)]
    assert simhash.near_duplicates(docs.where("false"), 4, 4).count() == 0


def test_a_different_text_under_a_repeated_id_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i * 7}" for i in range(60))
    rows = [(1, long), (1, other), (1, other), (2, long), (3, other + " z"), (4, None), (4, ""), (None, long)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = simhash.without_near_duplicates(docs, shingle=4, distance=4)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), (r.text or "")[:2]) for r in kept.collect() if r.doc_id != 3) == [("1", "v0"), ("1", "w0"), ("4", ""), ("None", "w0")]
