"""The whole pipeline over a small corpus, and over odd rows."""

from __future__ import annotations

from array import array

import corpus_pipeline as cp
from sentencepiece import SentencePieceProcessor

from tests.llm.rows import ODD_TEXTS, documents
from tributary.llm.sentence_pieces import piece_model


def test_each_stage_does_its_part(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    prose = docs.orderBy("doc_id").first().text
    extra = documents(spark, [*ODD_TEXTS, prose, f"{prose} Mail to nobody@example.org or +1 (555) 010-0199."])  # made-up contacts
    extra = extra.selectExpr("doc_id + 1000000 AS doc_id", "text", "lang", "source", "n_chars")
    now = docs.unionByName(extra)
    seen = []
    for _, stage in cp.STAGES[:-1]:
        now = cp.stored(stage(spark, now, sf_small), f"{cp.scratch_dir(spark, 'stage')}/out")
        assert now.columns == docs.columns
        seen.append({r.doc_id: r for r in now.collect()})
    known, single, clean, redacted = seen
    assert 1000000 not in known and 1000007 in known
    assert 1000000 + len(ODD_TEXTS) in known and 1000000 + len(ODD_TEXTS) not in single
    assert 0 < len(clean) < len(single) and clean.keys() == redacted.keys()
    assert not any("example.org" in r.text for r in redacted.values()) and any("[EMAIL]" in r.text for r in redacted.values())
    assert all(r.n_chars == len(r.text) for r in redacted.values())
    library = SentencePieceProcessor(model_file=piece_model())
    for r in cp.STAGES[-1][1](spark, now, sf_small).collect():
        assert array("I", r.ids).tolist() == library.encode(redacted[r.doc_id].text, add_bos=True, add_eos=True)


def test_run(spark, sf_small):
    assert 0 < cp.run(spark, sf_small).count() < spark.read.parquet(f"{sf_small}/documents.parquet").count()


def test_no_rows(spark, sf_small):
    none = documents(spark, ["a"]).where("false")
    for _, stage in cp.STAGES:
        assert stage(spark, none, sf_small).count() == 0
