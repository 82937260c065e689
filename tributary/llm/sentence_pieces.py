"""SentencePiece encoding and decoding by a table of distinct marked words.

The model writes a marker for every space, and its pieces hold markers only at
their start.  So no piece crosses from one marked word into the next, each
distinct marked word needs to be segmented once, and a text's ids are its
words' ids in a row.  The ids are the library's own, including those of runs
of spaces, line breaks and bytes outside the vocabulary.

Null texts count as empty.  Rows with equal ids, equal texts or null ids each
give a row of their own, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tributary.llm.batches import map_texts
from tributary.llm.chunks import ChunkTable
from tributary.sources.tables import read_table

MARKER = "▁"
MARKED_WORDS = re.compile(f"{MARKER}+[^{MARKER}\n]*|\n[^{MARKER}\n]*")


def marked_words(text: str) -> list[str]:
    """The text's words, each with the markers before it except one, which the library adds itself.

    A line break starts a word without a marker.  A single marker without a
    word is the empty string.
    """
    if text[:1] != " " and "  " not in text and MARKER not in text:
        return text.replace("\n", " \n").split(" ") if text else []
    found = MARKED_WORDS.findall(MARKER + text.replace(" ", MARKER))
    return [w if w[0] == "\n" else w[1:] for w in found]


class PieceCodec:
    """A SentencePiece model whose pieces cannot cross whitespace markers."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any(MARKER in p.lstrip(MARKER) or "\n" in p for p in pieces):
            raise ValueError("pieces of this model cross whitespace markers or line breaks")
        self.marker = array("I", [self.model.piece_to_id(MARKER)]).tobytes()
        self.begin, self.end = (array("I", [i]).tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        self.words = ChunkTable(marked_words, self._segment)

    def _segment(self, words: list[str]) -> list[bytes]:
        """Ids of each marked word; the marker that the library puts before a line break is taken off."""
        found = self.model.encode(words, num_threads=1)
        return [array("I", ids[1:] if w[:1] == "\n" else ids).tobytes() if w else self.marker
                for w, ids in zip(words, found, strict=True)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids with the begin and end ids, as little-endian unsigned 32-bit integers."""
        return [self.begin + ids + self.end for ids in self.words.pack([t or "" for t in texts])]

    def decode(self, packed: bytes) -> str:
        return self.model.decode(array("I", packed).tolist())


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model; a Python worker keeps it, with its words, from task to task."""
    return PieceCodec(model)


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded``, the text that they stand for."""
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def work():
        own = codec(model.value)
        return lambda texts: ((ids, own.decode(ids)) for ids in own.encode(texts))

    return map_texts(docs, id_col, text_col, work, [("ids", "binary", pa.binary()), ("decoded", "string", pa.string())])


def piece_model(folder: str | None = None) -> str:
    """Path of the 32,000-piece model in a folder of public tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_document_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and checksums of the ids and the decoded text of every document."""
    both = encode_and_decode(read_table(spark, root, "documents"), piece_model())
    return both.select("doc_id", F.expr("CAST(octet_length(ids) DIV 4 AS BIGINT)").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
