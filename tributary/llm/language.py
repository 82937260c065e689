"""Language identification by unigram pieces, summed over all ways to segment a word.

A language gives each piece of a fixed public vocabulary a probability.  A
word's likelihood is the sum over all its segmentations into pieces of the
product of their probabilities, which a forward pass over the letters
computes; a text's is the product over its words.  The piece probabilities are
fitted to labelled texts by expectation maximisation over the same sums.

Only letters count.  Null texts and texts without a letter are undetermined,
``und``, with score 0, and so is every text if no labelled one was given.
"""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tributary.llm.batches import filter_texts, map_texts
from tributary.sources.tables import read_table

UNDETERMINED = "und"
START = "▁"
#: Letters in the longest piece, and in the longest stretch of a word taken as one.
LONGEST_PIECE, LONGEST_WORD = 8, 40
#: Distinct texts that the probabilities are fitted to, about so many of each language at most.
SAMPLE_TEXTS = 650
#: Sampled texts are those whose hash, cut to this range, is small enough; fine enough for any number of texts.
HASH_RANGE = 2 ** 52
FLOOR = 1e-7


def vocabulary(model_file: str) -> list[str]:
    """The lower-case pieces of letters in a SentencePiece model, word starts marked."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i) for i in range(model.vocab_size())}
    return sorted({p.lower() for p in pieces if len(p) <= LONGEST_PIECE and p.removeprefix(START).isalpha()})


def letters(token: str) -> str:
    """The letters of a lower-case token."""
    return token if token.isalpha() else "".join(filter(str.isalpha, token))


class Lattice:
    """Every piece at every place of a list of words, for passes over all of them at once."""

    def __init__(self, words: list[str], ids: dict[str, int]) -> None:
        marked = [START + w for w in words]
        self.size = max(map(len, marked), default=0)
        other, none = len(ids), len(ids) + 1  # an unknown letter; not a piece
        self.lengths = np.fromiter(map(len, marked), np.int64, len(words))
        self.pieces: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        get = ids.get
        for start in range(self.size):
            there = np.flatnonzero(self.lengths > start)
            long = [marked[i] for i in there]
            for end in range(start + 1, min(start + LONGEST_PIECE, self.size) + 1):
                found = np.fromiter([get(w[start:end], none) if len(w) >= end else none for w in long], np.int32, len(long))
                if end == start + 1:
                    found[found == none] = other
                if (known := found != none).any():
                    self.pieces[start, end] = there[known], found[known]

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Per place, word and language the summed probability of all segmentations up to there."""
        sums = np.zeros((self.size + 1, len(self.lengths), chance.shape[1]))
        sums[0] = 1
        for (start, end), (word, piece) in self.pieces.items():  # by start, so that sums there are complete
            sums[end, word] += sums[start, word] * chance[piece]
        return sums

    def log_likelihoods(self, chance: np.ndarray) -> np.ndarray:
        return np.log(self.forward(chance)[self.lengths, np.arange(len(self.lengths))])

    def expected(self, chance: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used by each language, over all segmentations of words that occur ``weights`` times."""
        sums, after = self.forward(chance), np.zeros((self.size + 1, *weights.shape))
        rows = np.arange(len(self.lengths))
        after[self.lengths, rows] = weights / sums[self.lengths, rows]
        counts = np.zeros_like(chance)
        for (start, end), (word, piece) in reversed(self.pieces.items()):
            use = chance[piece] * after[end, word]
            np.add.at(counts, piece, sums[start, word] * use)
            after[start, word] += use
        return counts


@dataclass
class LanguageModel:
    """Piece probabilities by language; the last two rows are unknown letters and no piece at all."""

    languages: list[str]
    pieces: list[str]
    chance: np.ndarray
    prior: np.ndarray

    @cached_property
    def scorer(self) -> Scorer:
        """The scorer with its words; a Python worker keeps it from task to task."""
        return Scorer(self)


class Scorer:
    """Scores texts, each distinct word once as long as the table of words holds it."""

    #: Words held from one batch to the next; then the table starts anew, which costs time but changes no score.
    LIMIT = 250_000

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.ids = model, {p: i for i, p in enumerate(model.pieces)}
        self._clear()

    def _clear(self) -> None:
        self.row: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.model.languages) + 1))  # the last column counts words with a letter

    def _learn(self, tokens: list[str]) -> None:
        start = len(self.row)
        self.row |= {t: i for i, t in enumerate(tokens, start)}
        if len(self.row) > len(self.scores):
            self.scores = np.concatenate((self.scores, np.zeros((len(self.row), self.scores.shape[1]))))
        words = [(i, w[k:k + LONGEST_WORD]) for i, w in enumerate(map(letters, tokens), start) for k in range(0, len(w), LONGEST_WORD)]
        words.sort(key=lambda w: len(w[1]))
        for k in range(0, len(words), 4096):
            rows, parts = zip(*words[k:k + 4096], strict=True)
            likely = Lattice(list(parts), self.ids).log_likelihoods(self.model.chance)
            np.add.at(self.scores, np.array(rows), np.column_stack((likely, np.ones(len(rows)))))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its posterior probability of each text."""
        if len(self.row) > self.LIMIT:
            self._clear()
        cut = [(t or "").lower().split() for t in texts]
        self._learn(list(set().union(*cut).difference(self.row)))
        out = []
        for tokens in cut:
            total = self.scores[np.fromiter(map(self.row.__getitem__, tokens), np.int64, len(tokens))].sum(0)
            if not total[-1] or not self.model.languages:
                out.append((UNDETERMINED, 0.0))
                continue
            odds = total[:-1] + self.model.prior
            best = int(odds.argmax())
            out.append((self.model.languages[best], float(1 / np.exp(odds - odds[best]).sum())))
        return out


def fit(labelled: DataFrame, model_file: str, lang_col: str = "lang", text_col: str = "text", sample_texts: int = SAMPLE_TEXTS,
        rounds: int = 3) -> LanguageModel:
    """Fit piece probabilities to about ``sample_texts`` distinct texts of each language, drawn by a hash of the text.

    A rare language is thus learnt from all it has, however large the table.
    """
    known = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL")
    texts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # a row for each language
    most = F.coalesce(*[F.when(F.col("lang") == lang, int(min(1.0, sample_texts / n) * HASH_RANGE)) for lang, n in texts.items()], F.lit(0))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(HASH_RANGE)) < most).where("text IS NOT NULL").distinct()
    rows = (sample.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("token"))
            .groupBy("lang", "token").count().collect())  # words of a bounded sample
    languages = sorted({r.lang for r in rows})
    counts: dict[str, Counter] = {}
    for r in rows:
        word = letters(r.token)
        for k in range(0, len(word), LONGEST_WORD):
            counts.setdefault(word[k:k + LONGEST_WORD], Counter())[r.lang] += r["count"]
    pieces = vocabulary(model_file)
    ids = {p: i for i, p in enumerate(pieces)}
    words = sorted(counts, key=lambda w: (len(w), w))
    chance = np.full((len(pieces) + 2, len(languages)), 1 / len(pieces))
    chance[-1] = 0
    blocks = [(Lattice(words[k:k + 8192], ids), np.array([[counts[w][lang] for lang in languages] for w in words[k:k + 8192]], float))
              for k in range(0, len(words), 8192)]
    for _ in range(rounds if languages else 0):
        used = sum(lattice.expected(chance, weights) for lattice, weights in blocks)
        chance = (used + 0.01) / (used + 0.01).sum(0) + FLOOR
        chance[-1] = 0
    prior = np.array([sum(c[lang] for c in counts.values()) for lang in languages], float)
    return LanguageModel(languages, pieces, chance, np.log((prior + 1) / (prior + 1).sum()) if languages else prior)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``lang_pred`` and ``score``, the language's posterior probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work():
        return shared.value.scorer.predict

    return map_texts(docs, id_col, text_col, work, [("lang_pred", "string", pa.string()), ("score", "double", pa.float64())])


def without_undetermined(docs: DataFrame, model: LanguageModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents whose language is known with at least a probability of ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work():
        predict = shared.value.scorer.predict
        return lambda texts: [language != UNDETERMINED and score >= least for language, score in predict(texts)]

    return filter_texts(docs, text_col, work)


def remainder(id_col: str, folds: int) -> Column:
    """The fold of a document: the checksum of its id, written as text, modulo the number of folds."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def identified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, from a model that a quarter of them had no part in."""
    docs = read_table(spark, root, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = fit(docs.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
