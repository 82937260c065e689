"""Baseline scores against plain counting, and the model's gain on texts held out of training."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from tributary.llm import context_mixing as cm
from tributary.llm.language import remainder


def plain_tokens(text: str | None) -> list[str]:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), "</>"]


@pytest.mark.parametrize("share_bytes", [8_000_000, 20_000])
def test_baseline_and_held_out_gain(spark, sf_small, monkeypatch, share_bytes):
    monkeypatch.setattr(cm, "SHARE_BYTES", share_bytes)  # with few, the tables are cut into many shares
    texts = [*ODD_TEXTS, *(r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect())]
    docs = documents(spark, texts).selectExpr("*", "1 AS word", "2 AS row")
    held_out = {r.doc_id for r in docs.where(remainder("doc_id", 7) == 2).select("doc_id").collect()}
    seen = Counter(w for i, t in enumerate(texts) if i not in held_out for w in plain_tokens(t))
    n, v = sum(seen.values()), len(seen)
    rows = cm.score_texts(docs, docs.where(remainder("doc_id", 7) != 2)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = plain_tokens(texts[r.doc_id])
        want = sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), n)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0
    new = [r for r in rows if r.doc_id in held_out and r.n_tokens > 30]
    assert len(new) > 15 and np.median([r.bits_per_byte for r in new]) < 3


def opened(words: list[bytes], times: list[int]) -> tuple:
    """The letters of words, and the votes for them by their own counts."""
    letters = cm.Letters(np.frombuffer(b"".join(w + b" " for w in words), np.uint8), np.array(times))
    found = [cm.distinct(c) for c in letters.contexts()]
    return letters, [cm.votes_of(k, np.bincount(at, letters.byte_times, len(k))) for k, at in found], [at for _, at in found]


def costs(mixer: cm.Mixer, seen: dict[bytes, int], words: list[bytes]) -> list[float]:
    return mixer.bits(*opened([*seen, *words], [*seen.values(), *[0] * len(words)]))[len(seen):].tolist()


def test_a_word_costs_the_same_beside_any_other():
    seen = {b"ab": 5, b"abc": 2, b"": 9}
    mixer = cm.Mixer.new()
    mixer.learn(*opened(list(seen), list(seen.values())))
    words = [b"ab", b"zz", b"", b"ab\xff"]
    alone = [costs(mixer, seen, [w])[0] for w in words]
    assert np.allclose(costs(mixer, seen, words), alone)
    assert max(alone[0], alone[2]) < alone[1]


def test_probabilities_of_different_words_stay_below_one():
    seen = {b"a": 3, b"b": 1, b"\x80": 1}
    mixer = cm.Mixer.new()
    mixer.learn(*opened(list(seen), list(seen.values())))
    one_letter = [bytes([i]) for i in range(256) if i != 32]
    longer = sum(2.0 ** -b for b in costs(mixer, seen, [a + b for a in one_letter for b in one_letter]))
    assert 0 < sum(2.0 ** -b for b in costs(mixer, seen, [b"", *one_letter])) + longer < 1


def test_many_contexts_keep_their_own_counts():
    letters = [bytes([i]) for i in range(128, 256)]
    words = [a + b + c + letters[(i + j + k) % 128] for i, a in enumerate(letters) for j, b in enumerate(letters) for k, c in enumerate(letters)]
    words = words[::2]
    spelled, tables, places = opened(words, [1] * len(words))
    assert len(tables[2]) > 1 << 20
    seen = Counter((w[:3], w[3]) for w in words)
    for at in range(0, len(words), 20_011):
        last = tables[2][places[2][spelled.word_starts[at] + 3]][7]  # for the last bit of the fourth letter
        before, letter = words[at][:3], words[at][3]
        want = math.log((seen[before, letter] + cm.UNSEEN) / (seen[before, letter ^ 1] + cm.UNSEEN))
        assert abs(last * cm.VOTE_STEP - want) < 0.06


@pytest.mark.parametrize("kind", [np.uint8, np.int32, np.int64, np.float32])
def test_arrays_come_back_whole(kind):
    for values in (np.arange(1000).astype(kind), np.zeros(0, kind)):
        assert np.array_equal(cm.opened(cm.shut(values), kind), values)


@pytest.mark.parametrize("shares", [1, 2, 3, 64, 1000])
def test_pairs_stay_apart_within_their_share(shares):
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 64, 5000, np.uint64))
    found = [np.cumsum(cm.shortened(keys[at], i, shares), dtype=np.uint32) for i, at in enumerate(cm.slices(keys, shares))]
    assert sum(map(len, found)) == len(keys)
    assert all((part[1:] >= part[:-1]).all() for part in found) and sum(len(np.unique(part)) for part in found) > len(keys) - 5


def test_counts_of_pairs_match_plain_counting():
    rng = np.random.default_rng(6)
    pairs, trained = rng.integers(0, 50, 1000, np.uint64) * np.uint64(2), rng.random(1000) < 0.5
    keys, times = cm.counted_pairs(pairs, trained)
    want = Counter(pairs[trained].tolist())
    assert keys.tolist() == sorted(set(pairs.tolist())) and times.tolist() == [want[k] for k in keys.tolist()]


def test_weights_within_a_text_match_a_plain_version():
    rng = np.random.default_rng(7)
    lengths = [1, 40, 300]
    text, place = np.repeat(range(3), lengths), np.concatenate([np.arange(n) for n in lengths])
    spelling, others, before = rng.random(341) * 40, rng.random((341, 3)) / 10, rng.integers(0, 9000, 341) * rng.integers(0, 2, 341)
    got = cm.bits_in_place(spelling, others, np.column_stack((np.full(341, 9000), before, place)), text)
    kind = [min(math.ceil(math.log2(b + 1) / 3), 5) for b in before]
    for t in range(3):
        trust, rows, end = cm.START * cm.START_WORDS, np.flatnonzero(text == t).tolist(), cm.FIRST_WORDS
        while rows:
            now, rows = [r for r in rows if place[r] < end], [r for r in rows if place[r] >= end]
            settled, trust = trust, trust.copy()
            for r in now:
                weights = settled[kind[r]] * [1, 1, before[r] > 0, place[r] > 0]
                parts = weights / weights.sum() * [2.0 ** -spelling[r], *others[r]]
                assert math.isclose(got[r], -math.log2(parts.sum()), rel_tol=1e-9)
                trust[kind[r]] += parts / parts.sum()
            end *= 2


def test_shuffled_words_score_worse(spark, sf_small):
    texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect() if len((r.text or "").split()) > 50]
    rng = random.Random(3)
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts]
    docs = documents(spark, texts + mixed)
    new = docs.where(F.col("doc_id") % len(texts) % 5 == 0)
    score = {r.doc_id: r.score for r in cm.score_texts(new, docs.where(F.col("doc_id") < len(texts)).where("doc_id % 5 > 0")).collect()}
    pairs = [(score[i], score[i + len(texts)]) for i in range(0, len(texts), 5)]
    assert len(pairs) > 10 and sum(a > b for a, b in pairs) > 0.8 * len(pairs)


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = documents(spark, ["a b", None])
    rows = cm.score_texts(docs, docs.where("false")).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert rows[0].bits_per_byte == pytest.approx(8)
    assert cm.score_texts(docs.where("false"), docs).count() == 0
