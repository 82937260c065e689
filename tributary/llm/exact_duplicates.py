"""Exact duplicates by radix tries of whole texts.

Two texts are equal if they are the same byte for byte once ASCII white space
is deleted.  Each task first inserts the texts it reads into a compressed radix
trie, so that copies meet before anything is shuffled: however common a text,
every task passes it on once.  Texts are then dealt out by length and content
hash, and a second trie for each share finds the owner of every text: of equal
ones the row with the most characters, then the smallest id.

A trie holds a bounded amount of memory.  Beyond it, the reading tasks pass on
a large subtree early.  The sharing ones hand a subtree over to a further
round with smaller shares, and from then on everything that belongs to it.

Null texts count as empty, and all texts without a word are equal.  Of repeated
rows one stays.  A null id comes after all others.  An empty table gives no
rows.  Very long texts are read whole.  Only the two named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tributary.llm.batches import BATCH_BYTES
from tributary.llm.components import stored
from tributary.llm.radix_trie import RadixTrie
from tributary.session import scratch_dir
from tributary.sources.tables import read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Memory of a task's trie.
TRIE_BYTES = 100_000_000
#: Text that a share is meant to have.
SHARE_BYTES = 60_000_000


def preference(chars: int, doc_id: object, place: int = 0) -> tuple:
    """Sorts equal texts by who owns them; comparable though ids may be null."""
    return -chars, doc_id is None, doc_id, place


def in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows whose first column is a text, gathered into batches of bounded size."""
    out, held = [], 0
    for row in rows:
        out.append(row)
        held += len(row[0] or b"") + 100
        if held > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types, strict=True)], names=schema.names)
            out, held = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types, strict=True)], names=schema.names)


def met_in_reading(docs: DataFrame, trie_bytes: int) -> DataFrame:
    """The distinct texts of every reading task, without white space, each with all its ids, the owner's first."""
    schema = T.StructType([T.StructField("text", T.BinaryType()), T.StructField("chars", T.LongType()),
                           T.StructField("ids", T.ArrayType(docs.schema["id"].dataType))])
    arrow = to_arrow_schema(schema)

    def merge(old: list, new: list) -> list:
        """Values are (characters of the owner, ids), changed in place."""
        (chars, ids), (new_chars, (new_id,)) = old, new
        if preference(new_chars, new_id) < preference(chars, ids[0]):
            old[0] = new_chars
            ids.append(ids[0])
            ids[0] = new_id
        else:
            ids.append(new_id)
        return old

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trie = RadixTrie(merge, lambda value: 100 * len(value[1]))
        for batch in batches:
            for doc_id, chars, text in zip(*(batch.column(c).to_pylist() for c in ("id", "chars", "text")), strict=True):
                trie.insert(text.translate(None, WHITE_SPACE), [chars, [doc_id]])
                if trie.held > trie_bytes:
                    yield from ((key, *value) for key, value in trie.give_up_half(forget=True))
        yield from ((key, *value) for key, value in trie.items())

    return docs.mapInArrow(lambda batches: in_batches(rows(batches), arrow), schema)


def with_owners(texts: DataFrame, trie_bytes: int) -> DataFrame:
    """What the tries of one round find.

    Rows with a null ``text`` name the owner of the texts in ``places``; the
    others are for the next round.
    """
    arrow = to_arrow_schema(texts.schema)

    def merge(old: list, new: list) -> list:
        if preference(*new[:3]) < preference(*old[:3]):
            old[:3] = new[:3]
        old[3] += new[3]
        old[4].extend(new[4])
        return old

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trie = RadixTrie(merge, lambda value: 200 + 40 * len(value[4]))
        for batch in batches:
            for text, *value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not trie.insert(text, value):
                    yield text, *value
                elif trie.held > trie_bytes and trie.strings > 1:
                    yield from ((key, *value) for key, value in trie.give_up_half(forget=False))
        yield from ((None, *value) for _, value in trie.items())

    return texts.mapInArrow(lambda batches: in_batches(rows(batches), arrow), texts.schema)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trie_bytes: int = TRIE_BYTES,
                     share_bytes: int = SHARE_BYTES) -> DataFrame:
    """Per document: its id, ``keep_id`` of the row that stays, ``group_size``, ``kept`` and ``text_sha256`` without white space."""
    folder, turn = scratch_dir(docs.sparkSession, "exact_duplicates"), 0
    text = F.coalesce(text_col, F.lit(""))
    narrow = docs.select(F.col(id_col).alias("id"), F.char_length(text).cast("long").alias("chars"), text.cast("binary").alias("text"))
    met = met_in_reading(narrow, trie_bytes).select("*", F.monotonically_increasing_id().alias("place"), F.sha2("text", 256).alias("text_sha256"),
                                                    F.octet_length("text").cast("long").alias("size"))
    met = stored(met, f"{folder}/met")
    shares = 1 + (met.agg(F.sum("size")).first()[0] or 0) // share_bytes
    waiting = met.select("text", "chars", F.col("ids")[0].alias("owner"), F.col("place").alias("owner_place"),
                         F.size("ids").cast("long").alias("group_size"), F.array("place").alias("places"))
    owners = []
    while turn == 0 or not waiting.isEmpty():
        dealt = waiting.repartition(shares, F.octet_length("text"), F.xxhash64("text"))
        found = stored(with_owners(dealt, trie_bytes), f"{folder}/{turn}")
        owners.append(found.where("text IS NULL").drop("text"))
        waiting = found.where("text IS NOT NULL")
        turn, shares = turn + 1, 4 * shares
    owned = owners[0]
    for more in owners[1:]:
        owned = owned.union(more)
    owned = owned.select(F.explode("places").alias("place"), "owner", "owner_place", "group_size")
    rows = met.select("place", "text_sha256", "ids").join(owned, "place").select("*", F.posexplode("ids").alias("nth", "id"))
    return rows.select(F.col("id").alias(id_col), F.col("owner").alias("keep_id"), "group_size",
                       ((F.col("nth") == 0) & (F.col("place") == F.col("owner_place"))).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    Rows are told apart by id.  Where an id repeats, all rows with the id of one that stays do.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_id")).distinct()
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("_id")), "left_semi")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the row that stays of those with the same text."""
    return exact_duplicates(read_table(spark, root, "documents"))
