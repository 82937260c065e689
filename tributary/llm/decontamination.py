"""Finding benchmark items in training texts.

The items form an inverted index with BM25 weights, each as a share of the
score that the item gives itself.  Every text is a series of overlapping
passages, long enough for any item to lie whole in one, and each passage is a
query for all items that reach the threshold.

Most passages end early, as in block-max WAND: the largest weight of each of
their words within a group of items, and then within a smaller block, bound
what any item there can score.  What passes is scored in full, and counts as a leak only if the
passage also holds both parts of the item, question and answer.

Texts without words match nothing.  Items without words or id, and null texts,
are left out.  Repeated rows are each searched.  Empty tables give no leaks.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.batches import filter_texts, map_texts
from tributary.sources.tables import read_table

K1, B = 1.2, 0.75
SHINGLE = 5
#: Least share of an item's own score, and of each part's shingles, that a leak has.
THRESHOLD, OVERLAP = 0.6, 0.8
BLOCK = 16
#: Groups of items whose largest weights bound all passages of a text at once.
GROUPS = 16
#: Smaller groups, to bound single passages.
FINE_GROUPS = 128
#: Part of the threshold that the most usual words may reach together, and are taken to.
GRANTED = 0.5
#: Items to an index; further items are searched by further indexes.
INDEX_ITEMS = 20_000
ODD_SIGNS = string.punctuation + "«»“”„’…–—¿¡"


def word(token: str) -> str:
    """A token as compared: lower case, without signs around it."""
    return token.lower().strip(ODD_SIGNS)


def words_of(text: str | None) -> list[str]:
    return [w for w in map(word, (text or "").split()) if w]


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def question_and_answer(text: str) -> tuple[str, str]:
    """A plain item's last sentence is its answer; an item of one sentence is split before its last third."""
    body = text.rstrip()
    cut = max(body.rfind(end, 0, len(body) - 1) for end in (". ", "? ", "! ", "\n"))
    if cut > 0:
        return body[:cut + 1], body[cut + 1:]
    tokens = body.split()
    return " ".join(tokens[:len(tokens) * 2 // 3]), " ".join(tokens[len(tokens) * 2 // 3:])


@dataclass
class ItemIndex:
    """Items as (id, question, answer)."""

    items: list[tuple[int, str, str]]

    @cached_property
    def search(self) -> Search:
        """The index itself; a Python worker keeps it from task to task."""
        return Search(self.items)


class Search:
    """Postings, sorted by word, and per word the largest weight in each block of items."""

    def __init__(self, items: list[tuple[int, str, str]]) -> None:
        kept = [(i, words_of(q), words_of(a)) for i, q, a in items]
        kept = [(i, q, a) for i, q, a in kept if q or a]
        self.ids = [i for i, _, _ in kept]
        self.parts = [(shingles(q), shingles(a)) for _, q, a in kept]
        counts = [Counter(q + a) for _, q, a in kept]
        lengths = [len(q) + len(a) for _, q, a in kept]
        self.longest = max(lengths, default=1)
        seen = Counter(w for c in counts for w in c)
        self.terms = {w: i for i, w in enumerate(sorted(seen))}
        mean, n = sum(lengths) / max(len(lengths), 1), len(kept)
        postings = []
        for item, (c, length) in enumerate(zip(counts, lengths, strict=True)):
            own = {w: math.log(1 + (n - seen[w] + 0.5) / (seen[w] + 0.5)) * f * (K1 + 1) / (f + K1 * (1 - B + B * length / mean))
                   for w, f in c.items()}
            whole = sum(own.values())
            postings += [(self.terms[w], item, weight / whole) for w, weight in own.items()]
        postings.sort()
        term, self.item, self.weight = (np.array(x) for x in zip(*postings, strict=True)) if postings else (np.array([], int),) * 3
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        block: dict[tuple[int, int], float] = {}
        for t, i, w in postings:
            block[t, i // BLOCK] = max(block.get((t, i // BLOCK), 0.0), w)
        ordered = sorted(block)
        self.block = np.array([b for _, b in ordered], int)
        self.block_most = np.array([block[k] for k in ordered])
        self.block_first = np.searchsorted([t for t, _ in ordered], np.arange(len(self.terms) + 1))
        self.most = np.zeros((len(self.terms) + 1, GROUPS))  # the last row for words of no item
        np.maximum.at(self.most, (term, self.item * GROUPS // max(n, 1)), self.weight)
        self.once = np.zeros((len(self.terms) + 1, FINE_GROUPS))
        np.maximum.at(self.once, (term, self.item * FINE_GROUPS // max(n, 1)), self.weight)
        # the words of most items may all be in a passage; their sum is granted to each, and only the others are counted
        usual = np.argsort([-seen[w] for w in self.terms], kind="stable")
        light = usual[:np.searchsorted(np.cumsum(self.most[usual], axis=0).max(1), GRANTED * THRESHOLD)]
        self.granted = self.most[light].sum(0)
        self.most[light] = 0
        self.known: dict[str, int] = {}

    def _numbers(self, tokens: list[str]) -> np.ndarray:
        """The number of each token's word; -1 for signs that stand alone, which no item's length counts."""
        if len(self.known) > 1_000_000:
            self.known = {}
        for t in set(tokens).difference(self.known):
            self.known[t] = self.terms.get(w, len(self.terms)) if (w := word(t)) else -1
        return np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))

    @staticmethod
    def _summed(terms: np.ndarray, first: np.ndarray, key: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
        lengths = first[terms + 1] - first[terms]
        rows = np.repeat(first[terms] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(key[rows], weight[rows], size)

    def _passages(self, terms: np.ndarray) -> Iterator[slice]:
        """Passages that may hold an item: two item lengths long, at every item length."""
        step = self.longest
        sums = np.concatenate((np.zeros((1, GROUPS)), np.cumsum(self.most[terms], axis=0)))
        starts = np.arange(0, max(len(terms) - step, 1), step)
        ends = np.minimum(starts + 2 * step, len(terms))
        for i in np.flatnonzero((sums[ends] - sums[starts] + self.granted).max(1) >= THRESHOLD - 1e-9):
            yield slice(starts[i], ends[i])

    def leaks(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """Items in the text: id, score, and the shares of the question and the answer found; the best passage of each."""
        tokens = (text or "").split()
        if not tokens or not self.terms:
            return []
        best: dict[int, tuple[float, float, float]] = {}
        numbers = self._numbers(tokens)
        if len(numbers) and numbers.min() < 0:
            tokens, numbers = list(compress(tokens, numbers >= 0)), numbers[numbers >= 0]
        if not tokens:
            return []
        for passage in self._passages(numbers):
            terms = np.unique(numbers[passage])
            terms = terms[terms < len(self.terms)]
            if self.once[terms].sum(0).max() < THRESHOLD - 1e-9:  # each word counted once
                continue
            blocks = self._summed(terms, self.block_first, self.block, self.block_most, len(self.ids) // BLOCK + 1)
            if blocks.max() < THRESHOLD - 1e-9:
                continue
            scores = self._summed(terms, self.first, self.item, self.weight, len(self.ids))
            found = np.flatnonzero(scores >= THRESHOLD)
            if len(found):
                here = shingles([w for w in map(word, tokens[passage]) if w])
                line = f" {' '.join(w for w in map(word, tokens[passage]) if w)} "
                for i in found.tolist():
                    shares = [self._share(part, here, line) for part in self.parts[i]]
                    if min(shares) >= OVERLAP:
                        best[i] = max(best.get(i, (0.0, 0.0, 0.0)), (min(float(scores[i]), 1.0), *shares))
        return [(self.ids[i], *shares) for i, shares in sorted(best.items())]

    @staticmethod
    def _share(part: set[tuple[str, ...]], here: set[tuple[str, ...]], line: str) -> float:
        if not part:
            return 1.0
        if len(part) == 1 and len(short := next(iter(part))) < SHINGLE:
            return float(f" {' '.join(short)} " in line)
        return len(part & here) / len(part)


def indexes(items: DataFrame, id_col: str, question_col: str, answer_col: str | None = None) -> Iterator[ItemIndex]:
    """Indexes of at most ``INDEX_ITEMS`` items each, read one after the other."""
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    rows = items.select(F.col(id_col).alias("id"), F.col(question_col).alias("q"), answer.alias("a")).where("id IS NOT NULL")
    held = []
    for r in rows.toLocalIterator():
        held.append((r.id, r.q or "", r.a or "") if answer_col else (r.id, *question_and_answer(r.q or "")))
        if len(held) == INDEX_ITEMS:
            yield ItemIndex(held)
            held = []
    if held:
        yield ItemIndex(held)


def find_leaks(docs: DataFrame, items: DataFrame, item_id: str = "item_id", question_col: str = "text",
               answer_col: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and item in it: ids, ``score``, ``question_overlap`` and ``answer_overlap``."""
    leak = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"
    kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))]))
    names = ("item_id", "score", "question_overlap", "answer_overlap")
    found = None
    for index in indexes(items, item_id, question_col, answer_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def work(shared=shared):
            leaks = shared.value.search.leaks
            return lambda texts: (([dict(zip(names, x, strict=True)) for x in leaks(t)],) for t in texts)

        some = map_texts(docs, id_col, text_col, work, [("leaks", leak, kind)]).select(id_col, F.inline("leaks"))
        found = some if found is None else found.union(some)
    if found is None:
        found = docs.where("false").select(id_col, F.inline(F.array().cast(leak)))
    return found


def without_leaks(docs: DataFrame, items: DataFrame, item_id: str = "item_id", question_col: str = "text",
                  answer_col: str | None = None, text_col: str = "text") -> DataFrame:
    """The documents that hold none of the items."""
    for index in indexes(items, item_id, question_col, answer_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def work(shared=shared):
            leaks = shared.value.search.leaks
            return lambda texts: [not leaks(t) for t in texts]

        docs = filter_texts(docs, text_col, work)
    return docs


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
