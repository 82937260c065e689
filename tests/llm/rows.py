"""Small document tables for the tests, made up here, with the odd rows every operator must take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Null, empty and blank texts, one very long word, runs of spaces, text outside the vocabulary.
ODD_TEXTS = [None, "", " ", "\n", "  \n ", "x" * 30_000, "a  b   c \n\n d", "tab\tand\rreturn ", "naïve Δ 漢字 \U0001f600",
             "line\nbreak\n", "<s> </s> <|endoftext|>", "▁marked▁", "nul\x00byte", " no break 　 space"]


def documents(spark: SparkSession, texts: list, langs: list | None = None) -> DataFrame:
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, (t, lang) in enumerate(zip(texts, langs))], SCHEMA)
