"""Scoring texts with a language model that mixes the votes of several bit predictors.

A text is its words, A-Z in lower case, and an end.  Each word is spelled bit
by bit.  Several predictors vote on every bit, each from what it has seen after
one hashed context: the last one, two or three bytes, or the place in the word.
A logistic mixer weighs the votes, with a set of weights for each number of
contexts that say anything, learnt online; a last stage corrects the mixed
probability by how often such bits turned out to be set.

What stands before a word counts as well: its probability is a mixture of its
spelling's, its share of all words, its share of the words after the same word,
and its share of the text so far.  How much each of these weighs is learnt
online within each text, separately by how often the previous word was seen.

All counts grow with the training texts and fit into no one task:

1. Texts are packed into chunks.  Each chunk sends its distinct words, and
   hashes of its distinct pairs of neighbours, with how often training texts
   have them, to the shares of a table that is cut by their hashes.
2. Each share adds up what all chunks sent.  So every word is spelled once for
   the whole corpus, however many texts have it.  The shares exchange the counts
   of their words' contexts in the same way.
3. Each chunk gets back, for its words and pairs, the counts and the costs.

The number of shares follows the size of the texts.  Words are told apart by 64
bits of hash, pairs by 32 bits within their share: so at any size of the corpus
about one in a thousand new pairs looks like one that was seen.

Beside the model stands a plain baseline, the add-one unigram score.

Null texts count as empty: an end alone.  Without training texts every bit is
a coin toss.  Rows with repeated or missing ids are scored each for itself.
A very long text is a chunk of its own.  Other columns of the table are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import pieces
from tributary.llm.language import remainder
from tributary.session import scratch_dir
from tributary.sources.tables import read_table

#: Predictors by the last one to three bytes come first, then the one by the place in the word.
ORDERS = 3
PREDICTORS = 4
#: Bytes of text for each share of the tables.
SHARE_BYTES = 24_000_000
#: Added to both counts of a context, so that nothing is impossible.
UNSEEN = 0.4
#: Votes are sent in steps of this size.
VOTE_STEP = np.float32(0.1)
STEPS, REACH = 24, 12.0
#: Bytes that are mixed at once.
BLOCK = 1 << 14
SPACE = 32
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
#: A word's probabilities that are mixed: by spelling, by itself, after the previous word, and in this text.
SOURCES = 4
#: What each of them weighs at the start of a text, for previous words seen never, up to 8, up to 64, 512, 4096 times, and more.
START = np.array([[.30, .45, .00, .25], [.25, .40, .15, .20], [.15, .40, .30, .15], [.10, .35, .40, .15], [.05, .35, .45, .15], [.05, .35, .45, .15]])
#: The start counts as much as this many words of the text.
START_WORDS = 20
#: Words that are scored before the weights change for the first time; then they change whenever the text has doubled.
FIRST_WORDS = 16


def spelled(text: str | None) -> bytes:
    """The words of a text and its end, which is an empty word, each closed by a space."""
    words = (text or "").encode().lower().split()
    return b" ".join([*words, b"", b""]) if words else b" "


def shut(values: np.ndarray | bytes) -> bytes:
    """An array in few bytes: the first byte of every value, then the second of every value and so on, compressed."""
    data = values if isinstance(values, bytes) else values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def opened(data: bytes, kind: type = np.uint8) -> np.ndarray:
    """What ``shut`` made smaller."""
    size = int.from_bytes(data[:8], "little")
    flat = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def all_opened(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [opened(v, kind) for v in column.to_pylist() if v is not None]


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse."""
    both = np.full((2, size), [[MULTIPLIER], [INVERSE]], np.uint64)
    both[:, 0] = 1
    return tuple(np.multiply.accumulate(both, axis=1))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the place of each key among them."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    places = np.empty(len(keys), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - 1
    return ranked[new], places


def hashed(context: np.ndarray) -> np.ndarray:
    mixed = (context ^ context >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def slices(keys: np.ndarray, shares: int) -> list[slice]:
    """Where the keys of each share are among keys in order."""
    edges = [0, *np.searchsorted(keys, np.array([(i << 64) // shares for i in range(1, shares)], np.uint64)).tolist(), len(keys)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def shortened(keys: np.ndarray, share: int, shares: int) -> np.ndarray:
    """The first 32 bits that tell the keys of one share apart, as steps from key to key."""
    local = keys - np.uint64((share << 64) // shares) >> np.uint64(33 - shares.bit_length())
    return np.diff(local.astype(np.uint32), prepend=np.uint32(0))


class Words:
    """Spelled texts as words: where each starts and ends, and its hash."""

    def __init__(self, texts: np.ndarray) -> None:
        self.texts = texts
        forth, back = powers(1 << len(texts).bit_length())
        sums = np.zeros(len(texts) + 1, np.uint64)
        np.cumsum((texts + np.uint64(1)) * forth[:len(texts)], out=sums[1:])
        self.ends = np.flatnonzero(texts == SPACE) + 1
        self.starts = np.concatenate((np.zeros(min(1, len(self.ends)), np.int64), self.ends[:-1]))
        # A sum of bytes times powers; dividing by the first power makes it the same at any place.
        self.hashes = hashed((sums[self.ends] - sums[self.starts]) * back[self.starts])

    def pairs(self) -> np.ndarray:
        """Even hashes of each word with the one before it; the end of a text stands before the next one, and the last one's before the first."""
        return hashed(np.roll(self.hashes, 1) * np.uint64(3) + self.hashes) & ~np.uint64(1)

    def counts(self, lengths: np.ndarray) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(np.searchsorted(self.starts, np.cumsum(lengths)), prepend=0)

    def some(self, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """One word for each of ``n`` places, put one after another, and where each then starts."""
        one = np.empty(n, np.int64)
        one[places] = np.arange(len(places))
        sizes = (self.ends - self.starts)[one]
        starts = np.cumsum(sizes) - sizes
        return self.texts[np.arange(sizes.sum()) + np.repeat(self.starts[one] - starts, sizes)], starts


class Letters:
    """Distinct words, how often training texts have each, and the contexts of their letters."""

    def __init__(self, texts: np.ndarray, times: np.ndarray) -> None:
        self.bytes = texts
        ends = np.flatnonzero(texts == SPACE) + 1
        self.word_starts = np.concatenate((np.zeros(min(1, len(ends)), np.int64), ends[:-1]))
        self._sizes = ends - self.word_starts
        self.byte_times = np.repeat(times, self._sizes)

    def contexts(self) -> Iterator[np.ndarray]:
        """Per predictor, for each byte: the hash of its context, then the byte itself in the last 8 bits."""
        place = np.arange(len(self.bytes)) - np.repeat(self.word_starts, self._sizes)
        recent = np.zeros(len(place), np.uint64)
        for predictor in range(PREDICTORS):
            if predictor < ORDERS:
                byte = np.where(place > predictor, np.roll(self.bytes, predictor + 1) + np.uint64(1), np.uint64(0))
                recent = recent | byte << np.uint64(9 * predictor)
                context = recent
            else:
                context = np.minimum(place, 255).astype(np.uint64)
            yield hashed(context * np.uint64(PREDICTORS) + np.uint64(predictor)) & ~np.uint64(255) | self.bytes


def votes_of(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For distinct keys in order and how often each was seen: votes for the bits of its byte, as they were, highest first.

    The second half of each row has the votes without one sight of the key itself.
    """
    whole = np.concatenate((np.zeros(1), np.cumsum(times)))
    seen = []
    for k in range(9):
        part = keys >> np.uint64(8 - k)
        edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
        seen.append(np.repeat(np.diff(whole[edges]), np.diff(edges)))
    votes = np.empty((len(keys), 16), np.int8)
    for k in range(8):
        against = np.log(seen[k] - seen[k + 1] + UNSEEN)
        for left_out in (0, 1):
            vote = np.log(np.maximum(seen[k + 1] - left_out, 0) + UNSEEN) - against
            votes[:, 8 * left_out + k] = np.clip(np.rint(vote / VOTE_STEP), -127, 127)
    return votes


@dataclass
class Mixer:
    """Mixing ``weights`` by gate, and how often bits were set (``hits``) of those seen (``tries``), by gate and step of the mixed vote."""

    weights: np.ndarray
    hits: np.ndarray
    tries: np.ndarray

    @classmethod
    def new(cls) -> Mixer:
        return cls(np.full((PREDICTORS + 1, PREDICTORS), 0.3), *np.zeros((2, PREDICTORS + 1, STEPS + 1)))

    @cached_property
    def correction(self) -> np.ndarray:
        middle = 1 / (1 + np.exp(-(np.arange(STEPS + 1) - STEPS / 2) * 2 * REACH / STEPS))
        true = (self.hits + 20 * middle) / (self.tries + 20)
        return (np.log(true / (1 - true)) - np.log(middle / (1 - middle))).astype(np.float32)

    @staticmethod
    def _step(mixed: np.ndarray) -> np.ndarray:
        return np.rint((np.clip(mixed, -REACH, REACH) + REACH) * STEPS / (2 * REACH)).astype(np.int64)

    def _mixed(self, votes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        gate = sum((v != 0).astype(np.int64) for v in votes)
        return gate, sum(w[gate] * v for w, v in zip(self.weights.T.astype(np.float32), votes, strict=True))

    def learn(self, letters: Letters, tables: list[np.ndarray], places: list[np.ndarray], rate: float = 0.4) -> None:
        """Learn from all words of training texts, some at a time, each time with what was learnt before.

        What a word itself added to the counts is left out when it is predicted, once.
        """
        trained = np.flatnonzero(letters.byte_times)
        blocks = math.ceil(len(trained) / BLOCK)
        for i in range(blocks):
            some = trained[i::blocks]
            weight = np.sqrt(letters.byte_times[some]).astype(np.float32)
            rows = [t[at[some], 8:] * VOTE_STEP for t, at in zip(tables, places, strict=True)]
            for k in range(8):
                votes = [r[:, k] for r in rows]
                gate, mixed = self._mixed(votes)
                error = weight / (1 + np.exp(mixed))
                total = np.bincount(gate, weight, PREDICTORS + 1) + weight.mean() * 100
                for p, v in enumerate(votes):
                    self.weights[:, p] += rate / (1 + i / 50) * np.bincount(gate, error * v, PREDICTORS + 1) / total
                if 2 * i + 1 >= blocks:  # by now the weights have settled
                    bit = letters.bytes[some] >> (7 - k) & 1
                    cell = gate * (STEPS + 1) + self._step(np.where(bit, mixed, -mixed))
                    self.hits += np.bincount(cell, weight * bit, self.hits.size).reshape(self.hits.shape)
                    self.tries += np.bincount(cell, weight, self.tries.size).reshape(self.tries.shape)

    def bits(self, letters: Letters, tables: list[np.ndarray], places: list[np.ndarray]) -> np.ndarray:
        """What spelling each word costs, in bits."""
        unlikely = np.ones(len(letters.bytes))  # one over the probability of each byte
        for i in range(0, len(unlikely), BLOCK):
            part = slice(i, i + BLOCK)
            rows = [t[at[part], :8] * VOTE_STEP for t, at in zip(tables, places, strict=True)]
            for k in range(8):
                gate, mixed = self._mixed([r[:, k] for r in rows])
                sign = np.where(letters.bytes[part] >> (7 - k) & 1, np.float32(1), np.float32(-1))
                mixed += sign * self.correction[gate, self._step(sign * mixed)]
                unlikely[part] *= 1 + np.exp(-mixed)
        return np.add.reduceat(np.log2(unlikely), letters.word_starts) if len(unlikely) else unlikely


def repeated(word_of: np.ndarray, text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How often each word stands earlier in its text."""
    order = np.argsort(word_of, kind="stable")  # texts stay together, in order
    word, of = word_of[order], text[order]
    new = np.flatnonzero(np.concatenate(([True], (word[1:] != word[:-1]) | (of[1:] != of[:-1]))))
    earlier = np.empty(len(place), np.int64)
    earlier[order] = np.arange(len(place)) - np.repeat(new, np.diff(np.append(new, len(place))))
    return earlier


def bits_in_place(spelling: np.ndarray, others: np.ndarray, wholes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """What each word costs where it stands, in bits, by a mixture whose weights follow what predicted the text so far.

    ``others`` are the probabilities by every other source, and ``wholes`` the counts that these are shares of: of all words,
    of the previous one, and of words before in the text.  Where such a count is 0, its source has no say.
    """
    before, place = wholes[:, 1], wholes[:, 2]
    kinds = len(START)
    kind = np.minimum(np.ceil(np.log2(before + 1) / 3).astype(np.int64), kinds - 1)
    cell = text * kinds + kind
    size = (int(text[-1]) + 1) * kinds
    trust = np.tile(START * START_WORDS, (size // kinds, 1))
    bits = np.empty(len(place))
    stage = np.ceil(np.log2(np.maximum((place + 1) / FIRST_WORDS, 1))).astype(np.int64)
    for i in range(stage.max() + 1):
        at = np.flatnonzero(stage == i)
        weights = trust[cell[at]]
        weights[:, 1:] *= wholes[at] > 0
        weights /= weights.sum(1, keepdims=True)
        by_spelling = np.log2(weights[:, 0]) - spelling[at]
        each = weights[:, 1:] * others[at]
        with np.errstate(divide="ignore"):
            bits[at] = -np.logaddexp2(by_spelling, np.log2(each.sum(1)))
        trust[:, 0] += np.bincount(cell[at], np.exp2(by_spelling + bits[at]), size)
        whole = np.exp2(np.minimum(bits[at], 1000))
        for source in range(1, SOURCES):
            trust[:, source] += np.bincount(cell[at], each[:, source - 1] * whole, size)
    return bits


#: Rows are large, so tasks write them in small groups; their columns are compressed already.
WRITTEN = {"parquet.block.size": str(16 << 20), "parquet.enable.dictionary": "false", "compression": "uncompressed"}
SENT = "share int, words binary, word_times binary, pairs binary, pair_times binary"


def packed(docs: DataFrame, shares: int) -> DataFrame:
    """Rows of two kinds: each chunk with its texts, and what it sends to each share of the tables."""
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in pieces(texts):
                rows = batch.slice(part.start, part.stop - part.start)
                cut = [spelled(t) for t in texts[part]]
                lengths, trained = np.array([len(c) for c in cut]), rows.column("trained").to_numpy(zero_copy_only=False)
                whole = b"".join(cut)
                words = Words(np.frombuffer(whole, np.uint8))
                yield row(chunk=pa.array([number]), texts=pa.array([shut(whole)]), lengths=pa.array([shut(lengths)]),
                          scored=one(rows.column("scored")), ids=one(rows.column("id")))
                trained = np.repeat(trained, words.counts(lengths))
                keys, places = distinct(words.hashes)
                times = np.bincount(places, trained, len(keys)).astype(np.int64)
                letters, starts = words.some(places, len(keys))
                starts = np.append(starts, len(letters))
                pairs, pair_times = counted_pairs(words.pairs(), trained)
                for share, (at, near) in enumerate(zip(slices(keys, shares), slices(pairs, shares))):
                    if at.stop > at.start or near.stop > near.start:
                        sent = (letters[starts[at.start]:starts[at.stop]], times[at], shortened(pairs[near], share, shares), pair_times[near])
                        yield row(chunk=pa.array([number]), share=pa.array([share]), **{
                            name: pa.array([shut(values)]) for name, values in zip(("words", "word_times", "pairs", "pair_times"), sent)})
                number += 1

    schema = f"chunk long, texts binary, lengths binary, scored array<boolean>, ids array<{id_type}>, {SENT}"
    types = docs.sparkSession.createDataFrame([], schema).toArrow().schema

    def one(column: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)

    def row(**columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(1, f.type) for f in types], schema=types)

    return docs.mapInArrow(run, schema)


def counted_pairs(pairs: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct even hashes in order, and how many of each are trained on; the last bit carries that through a plain sort."""
    ranked = np.sort(pairs | trained)
    new = np.flatnonzero(np.concatenate(([True], ranked[1:] >> np.uint64(1) != ranked[:-1] >> np.uint64(1))))
    return ranked[new] & ~np.uint64(1), np.add.reduceat((ranked & np.uint64(1)).astype(np.int64), new)


def total_words(sent: DataFrame) -> DataFrame:
    """Per share a row with its distinct words and their counts, and a row for each chunk with the places of its words among them."""
    def run(table: pa.Table) -> pa.Table:
        blobs = all_opened(table["words"], np.uint8)
        words = Words(np.concatenate(blobs))
        keys, places = distinct(words.hashes)
        times = np.bincount(places, np.concatenate(all_opened(table["word_times"], np.int64)), len(keys)).astype(np.int64)
        edges = np.searchsorted(words.starts, np.cumsum([0, *map(len, blobs)]))
        steps = [shut(np.diff(places[a:b], prepend=np.int32(0))) for a, b in zip(edges, edges[1:])]
        rest = [None] * len(blobs)
        return pa.table({
            "share": pa.array([table["share"][0].as_py()] * (len(blobs) + 1), pa.int32()), "chunk": pa.array([None, *table["chunk"].to_pylist()], pa.int64()),
            "places": pa.array([None, *steps], pa.binary()), "words": pa.array([shut(words.some(places, len(keys))[0]), *rest], pa.binary()),
            "times": pa.array([shut(times), *rest], pa.binary()), "n_tokens": pa.array([int(times.sum()), *rest], pa.int64()),
            "n_words": pa.array([int((times > 0).sum()), *rest], pa.int64())})

    return sent.groupBy("share").applyInArrow(run, "share int, chunk long, places binary, words binary, times binary, n_tokens long, n_words long")


def total_pairs(sent: DataFrame) -> DataFrame:
    """Per share and chunk, how often training texts have each pair that the chunk sent, in their order."""
    def run(table: pa.Table) -> pa.Table:
        blobs = [np.cumsum(steps, dtype=np.uint32) for steps in all_opened(table["pairs"], np.uint32)]
        keys, places = distinct(np.concatenate(blobs))
        times = np.bincount(places, np.concatenate(all_opened(table["pair_times"], np.int64)), len(keys)).astype(np.int64)
        edges = np.cumsum([0, *map(len, blobs)])
        return pa.table({"chunk": table["chunk"], "share": table["share"],
                         "pairs": pa.array([shut(times[places[a:b]]) for a, b in zip(edges, edges[1:])], pa.binary())})

    return sent.groupBy("share").applyInArrow(run, "chunk long, share int, pairs binary")


def votes_for(words: DataFrame, shares: int) -> DataFrame:
    """The votes for all letters of each share's words, by predictor and part of its contexts."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for share, texts, times in zip(*(batch.column(c).to_pylist() for c in ("share", "words", "times"))):
                letters = Letters(opened(texts), opened(times, np.int64))
                for predictor, contexts in enumerate(letters.contexts()):
                    keys, places = distinct(contexts)
                    seen = np.bincount(places, letters.byte_times, len(keys)).astype(np.int64)
                    # A context's next bytes stay in one part, as only the last 8 bits of the keys differ.
                    for part, at in enumerate(slices(keys & ~np.uint64(255), shares)):
                        if at.stop > at.start:
                            yield pa.RecordBatch.from_pydict({
                                "share": pa.array([share], pa.int32()), "part": pa.array([predictor * shares + part], pa.int32()),
                                "keys": pa.array([shut(np.diff(keys[at], prepend=np.uint64(0)))], pa.binary()), "seen": pa.array([shut(seen[at])], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        blobs = [np.cumsum(steps, dtype=np.uint64) for steps in all_opened(table["keys"], np.uint64)]
        keys, places = distinct(np.concatenate(blobs))
        votes = votes_of(keys, np.bincount(places, np.concatenate(all_opened(table["seen"], np.int64)), len(keys)))
        edges = np.cumsum([0, *map(len, blobs)])
        return pa.table({"share": table["share"], "part": table["part"],
                         "votes": pa.array([shut(votes[places[a:b]].tobytes()) for a, b in zip(edges, edges[1:])], pa.binary())})

    asked = words.mapInArrow(ask, "share int, part int, keys binary, seen binary")
    return asked.groupBy("part").applyInArrow(answer, "share int, part int, votes binary")


def with_votes(words: pa.Table, votes: pa.Table) -> tuple[Letters, list[np.ndarray], list[np.ndarray]]:
    """The letters of a share's words, the votes of each predictor, and the place of each letter's votes among them."""
    texts, times = (next(v for v in words[c].to_pylist() if v is not None) for c in ("words", "times"))
    letters = Letters(opened(texts), opened(times, np.int64))
    votes = votes.sort_by("part")  # parts are in the order of predictors, then keys
    rows = np.concatenate([v.view(np.int8).reshape(-1, 16) for v in all_opened(votes["votes"], np.uint8)])
    tables, places, at = [], [], 0
    for contexts in letters.contexts():
        keys, place = distinct(contexts)
        tables.append(rows[at:at + len(keys)])
        places.append(place)
        at += len(keys)
    return letters, tables, places


def learnt(words: DataFrame, votes: DataFrame) -> Mixer:
    """Every share learns by itself from all its words; weights are averaged by how much each gate has seen."""
    def run(words: pa.Table, votes: pa.Table) -> pa.Table:
        mixer = Mixer.new()
        mixer.learn(*with_votes(words, votes))
        seen = mixer.tries.sum(1)
        values = np.concatenate([(mixer.weights * seen[:, None]).ravel(), mixer.hits.ravel(), mixer.tries.ravel()])
        return pa.table({"cell": np.arange(len(values), dtype=np.int32), "value": values})

    cells = words.groupBy("share").cogroup(votes.groupBy("share")).applyInArrow(run, "cell int, value double")
    mixer = Mixer.new()
    values = np.zeros(mixer.weights.size + 2 * mixer.hits.size)
    for r in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect():  # of fixed size
        values[r.cell] = r.value
    weights, hits, tries = np.split(values, np.cumsum([mixer.weights.size, mixer.hits.size]))
    mixer.hits, mixer.tries = hits.reshape(mixer.hits.shape), tries.reshape(mixer.tries.shape)
    seen = mixer.tries.sum(1)
    mixer.weights[seen > 0] = weights.reshape(mixer.weights.shape)[seen > 0] / seen[seen > 0, None]
    return mixer


def spelling_costs(words: DataFrame, votes: DataFrame, mixer: Mixer) -> DataFrame:
    """Per share and chunk, what spelling each of the chunk's words costs, and how often training texts have it."""
    def run(words: pa.Table, votes: pa.Table) -> pa.Table:
        bits = mixer.bits(*with_votes(words, votes)).astype(np.float32)
        times = all_opened(words["times"], np.int64)[0]
        words = words.filter(words["chunk"].is_valid())
        places = [np.cumsum(steps) for steps in all_opened(words["places"], np.int32)]
        return pa.table({"chunk": words["chunk"], "share": words["share"], "costs": pa.array([shut(bits[p]) for p in places], pa.binary()),
                         "times": pa.array([shut(times[p]) for p in places], pa.binary())})

    return words.groupBy("share").cogroup(votes.groupBy("share")).applyInArrow(run, "chunk long, share int, costs binary, times binary")


def score_marked(docs: DataFrame, trained: Column, scored: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score the documents that ``scored`` marks by a model of those that ``trained`` marks; see ``score_texts``."""
    spark = docs.sparkSession
    folder = scratch_dir(spark, "context-mixing")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"), scored.alias("scored"))
    shares = math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / SHARE_BYTES)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.options(**WRITTEN).parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(packed(docs, shares), "chunks")
    chunks, sent = rows.where("share IS NULL").select("chunk", "texts", "lengths", "scored", "ids"), rows.where("share IS NOT NULL")
    words = stored(total_words(sent.select("chunk", "share", "words", "word_times")), "words")
    n, v = words.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    lists = words.where("chunk IS NULL").select("share", "words", "times")
    votes = stored(votes_for(lists, shares), "votes")
    costs = spelling_costs(words.select("share", "chunk", "places", "words", "times"), votes, learnt(lists, votes))
    answers = costs.unionByName(total_pairs(sent.select("chunk", "share", "pairs", "pair_times")), allowMissingColumns=True)

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        lengths, answers = opened(texts["lengths"][0].as_py(), np.int64), answers.sort_by("share")
        words = Words(opened(texts["texts"][0].as_py()))
        tokens = words.counts(lengths)
        costs, times, pairs = (np.concatenate(all_opened(answers[c], kind)) for c, kind in (("costs", np.float32), ("times", np.int64), ("pairs", np.int64)))
        word_of = distinct(words.hashes)[1]
        known = times[word_of]
        text = np.repeat(np.arange(len(tokens)), tokens)
        place = np.arange(len(text)) - np.repeat(np.cumsum(tokens) - tokens, tokens)
        seen = np.column_stack((known, pairs[distinct(words.pairs())[1]], repeated(word_of, text, place)))
        wholes = np.column_stack((np.full(len(text), n), np.roll(known, 1), place if n else np.zeros_like(place)))
        bits = bits_in_place(costs[word_of].astype(float), seen / np.maximum(wholes, 1), wholes, text)
        firsts = np.cumsum(tokens) - tokens
        bits, logs, n_known = (np.add.reduceat(of_token, firsts) for of_token in (bits, np.log10(times + 1)[word_of], (known > 0).astype(np.int64)))
        out = pa.table({
            id_col: texts["ids"].combine_chunks().flatten(), "n_tokens": tokens, "n_known": n_known,
            "train_tokens": np.full(len(bits), n), "base_score": logs - tokens * math.log10(n + v + 1),
            "score": -bits * math.log10(2), "bits_per_byte": bits / lengths})
        return out.filter(texts["scored"].combine_chunks().flatten())

    id_type = docs.schema["id"].dataType.simpleString()
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        run, f"`{id_col}` {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by a model of the training texts and by the unigram baseline.

    Gives the id, ``n_tokens``, ``n_known`` (tokens that training texts have),
    ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities, and ``bits_per_byte``.
    """
    both = docs.select(id_col, text_col, F.lit(False).alias("trained")).union(training.select(id_col, text_col, F.lit(True)))
    return score_marked(both, F.col("trained"), ~F.col("trained"), id_col, text_col)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Model and baseline scores of every document; a seventh of them has no part in training."""
    docs = read_table(spark, root, "documents")
    held_out = remainder("doc_id", 7) == 2
    scores = score_marked(docs, ~held_out, F.lit(True))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
