"""Tokenized documents against the tokenizer libraries themselves, and record files read back."""

from __future__ import annotations

import os
from array import array

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents
from tributary.llm import sentence_pieces, token_records

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts(spark, sf_small):
    some = spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()
    return [*ODD_TEXTS, *(r.text for r in some)]


def test_pieces_are_the_library_s_own(spark, texts):
    library = SentencePieceProcessor(model_file=sentence_pieces.piece_model())
    rows = sentence_pieces.encode_and_decode(documents(spark, texts), sentence_pieces.piece_model()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert array("I", row.ids).tolist() == ids, repr(texts[row.doc_id])[:80]
        assert row.decoded == library.decode(ids)


def test_records_hold_the_library_s_ids_in_id_order(spark, texts, tmp_path):
    library = Tokenizer.from_file(BPE)
    library.encode_special_tokens = True
    folder = str(tmp_path / "records")
    index = token_records.write_records(documents(spark, texts).orderBy(F.rand(7)), BPE, folder)
    rows = token_records.read_records(token_records.with_starts(index), folder).orderBy("start").collect()
    start = 0
    for i, row in enumerate(rows):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert array("I", row.ids).tolist() == ids, repr(texts[i])[:80]
        start += len(ids)
    assert len(rows) == len(texts)
    few = token_records.read_records(index.where("doc_id % 7 = 3"), folder).count()
    assert few == len(range(3, len(texts), 7))


def test_folders_on_s3_have_the_name_that_arrow_knows():
    same = ["s3://b/a", "hdfs://n/s3a://x", "file:///s3a", "/tmp/s3n"]
    assert [token_records.address(f) for f in ["s3a://b/a", "s3n://b/a", *same]] == ["s3://b/a", "s3://b/a", *same]


def test_a_damaged_record_is_noticed():
    record = token_records.frame(b"\x01\x00\x02\x00")
    assert token_records.unframe(record) == b"\x01\x00\x02\x00"
    for i in range(len(record)):
        with pytest.raises(ValueError):
            token_records.unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1:])


def test_repeated_and_missing_ids_and_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b"), (1, "c"), (1, "c"), (1, None)], "doc_id long, text string")
    index = token_records.write_records(docs.withColumn("file", F.lit("clash")), BPE, str(tmp_path / "few"))
    assert [r.doc_id for r in token_records.with_starts(index).orderBy("start").collect()] == [None, 1, 1, 1]
    assert sentence_pieces.encode_and_decode(docs, sentence_pieces.piece_model()).count() == 4
    none = docs.where("false")
    assert token_records.write_records(none, BPE, str(tmp_path / "none")).count() == 0
    assert sentence_pieces.encode_and_decode(none, sentence_pieces.piece_model()).count() == 0
