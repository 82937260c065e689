"""Token ids as length-delimited binary records with checksums and an offset index.

Documents are tokenized in ascending id order and written to files of framed
records; a separate Parquet index says where every record lies, so that a
training job can read them in any order without scanning.

A record is, all integers little-endian::

    length of the body (8 bytes) | masked CRC-32 of those 8 bytes (4)
    body: the tokens, 2 bytes each | masked CRC-32 of the body (4)

A checksum is masked, i.e. rotated right by 15 bits plus a constant, so that a
body that holds records itself does not pass for one.

Null texts count as empty and give a record of the end id alone.  Rows with
null ids come first, rows with equal ids next to each other in text order.  An
empty table gives an empty index.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm.batches import pieces
from tributary.llm.chunks import ChunkTable
from tributary.session import scratch_dir
from tributary.sources.tables import read_table

#: Added to a rotated checksum.
MASK_DELTA = 0xA282EAD8
END_ID = 0
#: What the tokenizer's split pattern takes for white space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITE_RUN = re.compile(f"[{WHITE}]{{2}}")
WORD_START = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
CUT = "\x00"


def spaced_words(text: str) -> list[str]:
    """The text cut before white space: no token crosses from a word into the space after it."""
    if CUT in text or WHITE_RUN.search(text):
        return WORD_START.split(text)
    return text.replace(" ", CUT + " ").replace("\n", CUT + "\n").split(CUT)


@lru_cache(maxsize=2)
def word_tokens(tokenizer: bytes) -> ChunkTable:
    """Token ids of distinct words; a Python worker keeps the table from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    model = Tokenizer.from_buffer(tokenizer)
    model.encode_special_tokens = True
    if model.get_vocab_size() > 1 << 16:
        raise ValueError("records hold two bytes a token; this vocabulary needs more")

    def encode(words: list[str]) -> list[bytes]:
        return [array("H", e.ids).tobytes() for e in model.encode_batch_fast(words, add_special_tokens=False)]

    return ChunkTable(spaced_words, encode)


def masked(data: bytes) -> int:
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    """A record's bytes."""
    length = struct.pack("<Q", len(body))
    return b"".join((length, struct.pack("<I", masked(length)), body, struct.pack("<I", masked(body))))


def unframe(record: bytes) -> bytes:
    """The body of a record; raises if a checksum does not fit."""
    length, check = struct.unpack_from("<QI", record)
    body = record[12:12 + length]
    if check != masked(record[:8]) or len(record) != length + 16 or struct.unpack_from("<I", record, 12 + length)[0] != masked(body):
        raise ValueError("damaged record")
    return body


def address(folder: str) -> str:
    """The folder as Arrow names it: Hadoop's names for S3, ``s3a`` and ``s3n``, are its ``s3``, with credentials from the environment."""
    return re.sub("^s3[an]://", "s3://", folder)


def write_records(docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Write every document's tokens and the end id below ``folder``; returns the stored index.

    Each task writes a file under a name of its own, and only files of tasks
    that ended well are in the index: a task that runs again leaves at most a
    file that nothing refers to.  ``folder`` is on storage that all executors
    share.  The index has the id, ``file_no`` (files in id order), ``file``,
    ``offset``, ``size`` in bytes and ``n_tokens``.
    """
    with open(tokenizer_file, "rb") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = narrow.schema["id"].dataType.simpleString()
    end = array("H", [END_ID]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number = word_tokens(tokenizer.value), TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(address(folder))
        name, out, offset = f"records-{number:06d}-{uuid.uuid4().hex[:12]}.bin", None, 0
        for batch in batches:
            if not out:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{name}")
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for part in pieces(texts):
                records = [frame(ids + end) for ids in words.pack(texts[part])]
                sizes = [len(r) for r in records]
                out.write(b"".join(records))
                offsets = [offset := offset + n for n in [0, *sizes]]
                yield pa.RecordBatch.from_pydict({
                    id_col: batch.column("id").slice(part.start, len(sizes)),
                    "file_no": pa.array([number] * len(sizes), pa.int32()), "file": [name] * len(sizes),
                    "offset": offsets[:-1], "size": sizes, "n_tokens": [(n - 16) // 2 for n in sizes]})
        if out:
            out.close()

    ordered = narrow.repartitionByRange("id").sortWithinPartitions("id", "text")
    index = ordered.mapInArrow(run, f"`{id_col}` {id_type}, file_no int, file string, offset long, size long, n_tokens long")
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of an index name: its columns and ``ids`` (binary, little-endian unsigned 32-bit).

    Any rows in any order will do; here they are dealt out by place, so that a task reads on in few files.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(address(folder))
        name = source = None
        for batch in batches:
            ids, held, start = [], 0, 0
            places = zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "size")), strict=True)
            for i, (file, offset, size) in enumerate(places, 1):
                if file != name:
                    name, source = file, store.open_input_file(f"{base}/{file}")
                source.seek(offset)
                ids.append(np.frombuffer(unframe(source.read(size)), "<u2").astype("<u4").tobytes())
                held += len(ids[-1])
                if held > 8_000_000 or i == batch.num_rows:
                    rows = batch.slice(start, i - start)
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())],
                                                     names=[*rows.schema.names, "ids"])
                    ids, held, start = [], 0, i

    return (index.repartitionByRange("file_no", "offset").sortWithinPartitions("file_no", "offset")
            .mapInArrow(run, f"{schema}, ids binary"))


def with_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``, the number of tokens in all records before each.

    Sums run within each file; only one total per file passes through a single task.
    """
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = index.groupBy(F.col("file_no").alias("_no")).agg(F.sum("n_tokens").alias("n_tokens"))
    files = files.select("_no", before(Window.orderBy("_no")).alias("_before"))
    inside = index.withColumn("_inside", before(Window.partitionBy("file_no").orderBy("offset")))
    return (inside.join(files, F.col("file_no") == F.col("_no"))
            .withColumn("start", F.col("_before") + F.col("_inside")).drop("_no", "_before", "_inside"))


def recorded_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, token count and checksum of every document's tokens, as read back from the record files."""
    folder = scratch_dir(spark, "token-records")
    index = write_records(read_table(spark, root, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_records(with_starts(index), folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
