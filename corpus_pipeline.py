"""Preparing a corpus for training, stage by stage.

Every stage takes the documents that the one before it kept and returns
documents, with all their columns; the last returns their tokens.  ``run``
stores what each stage returns, so that a stage that fails can start again
from there and no stage computes an earlier one anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import decontamination, language, personal_data, sentence_pieces, simhash
from tributary.llm.components import stored
from tributary.session import scratch_dir
from tributary.sources.tables import read_table


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language can't be told: those without letters, and those that no language fits better than the rest together."""
    model = language.fit(docs, sentence_pieces.piece_model())
    return language.without_undetermined(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle=4, distance=4)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal data; ``n_chars`` follows the text."""
    text = personal_data.redact(docs)
    return text.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with begin and end ids, as little-endian unsigned 32-bit integers."""
    tokens = sentence_pieces.encode_and_decode(docs, sentence_pieces.piece_model())
    return tokens.select("doc_id", F.expr("CAST(octet_length(ids) DIV 4 AS BIGINT)").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", in_a_known_language),
    ("near-duplicates", one_of_each_group),
    ("decontamination", without_benchmark_items),
    ("personal data", without_personal_data),
    ("sentence pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
