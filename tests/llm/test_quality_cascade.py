"""Text counts against plain loops, and the cascade's order and verdicts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from tributary.llm import quality_cascade as q


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(covered), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_counts_match_plain_loops(spark, sf_small):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, "a " * 40, "a b c d e", "a b c d e a b c d e", "x\nx\n \n \nx y\nx"]
    texts += [" ".join(rng.choice("ab") for _ in range(n)) for n in range(1, 60)]
    texts += [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect() if len(r.text) < 9000]
    rows = q.measures(documents(spark, texts).withColumn("n_words", F.lit(0))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_repeat_words, r.n_symbols, r.n_dup_lines)
        assert got == plain(texts[r.doc_id]), repr(texts[r.doc_id])[:90]


def test_cheap_selective_rules_run_first_and_stop_the_rest(spark):
    table = spark.range(2000).withColumn("words", F.sequence(F.lit(0), F.lit(300)))
    slow = q.Rule("slow", F.aggregate("words", F.lit(0), lambda a, x: a + F.sqrt(x).cast("int")) + F.col("id") < 0)
    rules = [slow, q.Rule("half", F.col("id") % 2 == 0), q.Rule("null", F.lit(None).cast("boolean"))]
    assert q.by_rejections_per_cost(table, rules)[0].name == "half"
    never = q.Rule("raises", F.raise_error(F.lit("evaluated after a rejection")).cast("boolean"))
    assert table.where("id % 2 = 0").where(q.rejected([rules[1], never])).count() == 1000
    assert table.where(q.rejected(rules)).count() == 1000


def test_no_rows(spark):
    none = documents(spark, ["a"]).where("false")
    assert len(q.by_rejections_per_cost(q.measures(q.sampled(none)), q.prose_rules())) == 6
    assert q.measures(none).count() == 0
