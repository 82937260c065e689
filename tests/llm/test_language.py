"""The segmentation sum against brute force, and accuracy on texts held out of the fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from tributary.llm import language as lang
from tributary.llm.sentence_pieces import piece_model


def test_forward_pass_sums_all_segmentations():
    ids = {p: i for i, p in enumerate(["▁", "▁a", "a", "b", "ab", "▁ab", "ba"])}
    chance = np.random.default_rng(1).random((len(ids) + 2, 2))
    chance[-1] = 0

    def summed(word: str, k: int) -> float:
        if not word:
            return 1.0
        return sum(chance[ids.get(word[:n], len(ids) if n == 1 else -1), k] * summed(word[n:], k) for n in range(1, len(word) + 1))

    words = ["", "a", "ab", "aba", "abcab", "ccc"]
    lattice = lang.Lattice(words, ids)
    want = [[summed("▁" + w, k) for k in (0, 1)] for w in words]
    assert np.allclose(np.exp(lattice.log_likelihoods(chance)), want)
    used = lattice.expected(chance, np.ones((len(words), 2)))
    lengths = np.array([len(p) for p in [*ids, "?", ""]])
    assert np.allclose(lengths @ used, sum(len(w) + 1 for w in words))  # the pieces used cover every letter once


@pytest.fixture(scope="module")
def model(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    return lang.fit(docs.where(lang.remainder("doc_id", 4) != 2), piece_model())


def test_held_out_accuracy(spark, sf_small, model):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where(lang.remainder("doc_id", 4) == 2)
    rows = lang.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL").collect()
    assert len(rows) > 30 and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_odd_texts(spark, model):
    rows = {r.doc_id: r for r in lang.identify(documents(spark, ODD_TEXTS).withColumn("score", F.lit("clash")), model).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        assert (rows[i].lang_pred == "und") == (not any(map(str.isalpha, text or ""))) and 0 <= rows[i].score <= 1


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some words"], [None])
    empty = lang.fit(docs, piece_model())
    assert [tuple(r) for r in lang.identify(docs, empty).collect()] == [(0, "und", 0.0)]
    assert lang.identify(docs.where("false"), empty).count() == 0


def test_rare_languages_are_learnt_from_a_tiny_share(spark):
    common = [f"word{i} the of and to in is it {i}" for i in range(3000)] + ["the same again"] * 3000
    rare = [f"käyttöön yhä hyvää päivää {i}" for i in range(12)]
    docs = documents(spark, common + rare, ["en"] * len(common) + ["fi"] * len(rare))
    model = lang.fit(docs, piece_model(), sample_texts=10)
    assert model.languages == ["en", "fi"]
    found = lang.identify(documents(spark, ["hyvää yhä", "the and of"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["fi", "en"]
