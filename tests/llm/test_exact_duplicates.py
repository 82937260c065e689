"""Owners of equal texts against a plain grouping, with tries large and very small."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.rows import ODD_TEXTS, SCHEMA, documents
from tributary.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from tributary.llm.radix_trie import RadixTrie, shared_length


def bare(text: str | None) -> bytes:
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r").encode()


def plain_owners(texts: list) -> dict[int, tuple]:
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[bare(text)].append((-len(text or ""), i))
    return {i: (min(group)[1], len(group), min(group)[1] == i, sha256(key).hexdigest()) for key, group in groups.items() for _, i in group}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abé", k=rng.randrange(1, 4))) for _ in range(6)]
    made = [rng.choice([" ", "\n", "  "]).join(rng.choices(words, k=rng.randrange(5))) for _ in range(1500)]
    return [*ODD_TEXTS, *made, *["one very common text"] * 700, *ODD_TEXTS, "x" * 29_999 + "y"]


@pytest.mark.parametrize("trie_bytes,share_bytes", [(10**8, 10**8), (60_000, 60_000)])
def test_owners_equal_a_plain_grouping(spark, texts, trie_bytes, share_bytes):
    docs = documents(spark, texts).repartition(7)
    found = exact_duplicates(docs, trie_bytes=trie_bytes, share_bytes=share_bytes).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain_owners(texts)


def test_repeated_rows_and_ids(spark):
    rows = [(1, "a b"), (1, "ab"), (1, "a b"), (None, "a  b"), (None, "c"), (None, "c"), (2, "c")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA).withColumnsRenamed({"lang": "place", "source": "owner"})
    found = exact_duplicates(docs)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found.collect()) == [
        ("1", "None", 4, False), ("1", "None", 4, False), ("1", "None", 4, False), ("2", "2", 3, True),
        ("None", "2", 3, False), ("None", "2", 3, False), ("None", "None", 4, True)]
    kept = without_exact_duplicates(docs.where("doc_id IS NOT NULL"))
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {"a b", "ab", "c"}
    assert exact_duplicates(docs.where("false")).count() == 0


def test_trie_keeps_every_string():
    rng = random.Random(9)
    keys = [bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(3000)]
    trie, given, refused = RadixTrie(lambda a, b: a + b, lambda _: 8), defaultdict(int), defaultdict(int)
    for n, key in enumerate(keys):
        if not trie.insert(key, 1):
            refused[key] += 1
        if n % 700 == 699:
            for found, count in trie.give_up_half(forget=False):
                given[found] += count
    kept = dict(trie.items())
    assert not set(kept) & (set(given) | set(refused))
    assert {k: kept.get(k, 0) + given[k] + refused[k] for k in set(keys)} == {k: keys.count(k) for k in set(keys)}
    early = trie.give_up_half(forget=True)
    assert early and not {k for k, _ in early} & set(dict(trie.items())) and trie.strings == len(list(trie.items()))
    assert trie.insert(early[0][0], 1) and dict(trie.items())[early[0][0]] == 1
    assert [shared_length(a, b) for a, b in ((b"", b"a"), (b"abc", b"abd"), (b"abc", b"abc"), (b"x", b"y"))] == [0, 2, 3, 0]
