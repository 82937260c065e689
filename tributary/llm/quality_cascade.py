"""Quality rules as a cascade that stops at the first rule a text fails.

Rules differ in cost by orders of magnitude and in how much they reject.  Both
are measured on a sample; the rules then run in order of rejections per
second, and a text that one of them rejects costs no later one anything.  The
order changes the time taken, never the verdict.

Null texts count as empty and have no words.  Repeated rows each get a
verdict; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.expressions import let, total
from tributary.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``fails`` is true for texts to reject, over the columns of the table that the cascade runs on."""

    name: str
    fails: Column


def words_of(text: Column) -> Column:
    """What lies between ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside windows that occur twice or more, the first occurrence included.

    Windows are compared by hash; most texts repeat none and end there.  For
    the others, positions sorted by hash show each repeated window's places,
    and the places in order show how many words they cover together.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    def places(sorted_hashes: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(sorted_hashes, i)["h"] == x["h"], F.lit(False))
        again = F.filter(sorted_hashes, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.array_sort(F.transform(again, lambda x: x["i"]))

    def covered(h: Column) -> Column:
        by_hash = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(let(by_hash, places), lambda p: total(F.transform(
            p, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - x, F.lit(window))).cast("long"))))

    of_hashes = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h))
    return let(words, lambda w: F.when(F.size(w) <= window, F.lit(0).cast("long")).otherwise(let(hashes(w), of_hashes)))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``body`` (the text, never null), ``words`` and the counts that rules build on."""
    body = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("body"))
    return body.select(id_col, "body", words_of(F.col("body")).alias("words")).select(
        id_col, "body",
        let(F.col("words"), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"))).alias("of_words"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(F.col("body")).cast("long").alias("n_dup_lines")).select(id_col, "body", "of_words.*", "n_symbols", "n_dup_lines")


def sampled(docs: DataFrame, rows: int = 2000) -> DataFrame:
    """About so many rows, to measure rules on."""
    return docs.sample(min(1.0, rows / max(docs.count(), 1)), seed=1)


def by_rejections_per_cost(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules in the order in which a cascade rejects most for its time, as measured on a sample.

    The sample only sets the order; the rules themselves run on every row.
    """
    sample = sample.persist()
    try:
        sample.count()

        def rejections_per_second(rule: Rule) -> float:
            start = time.perf_counter()
            found = sample.agg(F.count_if(rule.fails)).first()[0]
            return (found + 0.5) / (time.perf_counter() - start)

        return sorted(rules, key=rejections_per_second, reverse=True)
    finally:
        sample.unpersist()


def rejected(rules: list[Rule]) -> Column:
    """True if any rule fails; those after the first that does are not evaluated."""
    return reduce(lambda later, rule: F.when(F.coalesce(rule.fails, F.lit(False)), True).otherwise(later),
                  reversed(rules), F.lit(False))


def prose_rules() -> list[Rule]:
    """Rules that running prose passes in any language: few symbols, lines said once, words of usual length."""
    per_word = lambda column, most: F.col(column) > most * F.col("n_words")
    return [Rule("symbols", per_word("n_symbols", 0.3)),
            Rule("repeated lines", per_word("n_dup_lines", 0.1)),
            Rule("long words", per_word("word_chars", 15)),
            Rule("short words", F.col("word_chars") < 2 * F.col("n_words")),
            Rule("capitals", F.regexp_count("body", F.lit(r"\p{Lu}")) > 0.5 * F.col("word_chars")),
            Rule("no letters", F.regexp_count("body", F.lit(r"\p{L}")) < 0.5 * F.col("word_chars"))]


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept.

    Texts of under ten words and those with over a fifth of their words in
    repeated windows fail at once; the cascade judges the rest.
    """
    docs = read_table(spark, root, "documents")
    rules = by_rejections_per_cost(measures(sampled(docs)), prose_rules())
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measures(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                 failed.alias("base_failed"), F.when(failed, False).otherwise(~rejected(rules)).alias("kept"))
