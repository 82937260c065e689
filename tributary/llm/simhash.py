"""Near-duplicates by SimHash: fingerprints a few bits apart meet in the variants between them.

If two fingerprints differ in at most ``2 r`` bits, some variant lies within
``r`` bits of both.  So every fingerprint emits all variants within half the
distance, and those that meet in a variant are linked.  To a distance of 4
these are 2,081 variants each, which nearly all lead nowhere.  The same
argument on parts of the fingerprint finds beforehand who can have a partner
at all: of three blocks of bits, two differ in no more than half the distance,
and their variants within half of that are only some 130.

Null and empty texts have fingerprint zero and are linked like any others.
Copies share a fingerprint, so they cost one row here however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tributary.llm.batches import map_texts
from tributary.llm.components import connected_components, stored
from tributary.session import scratch_dir
from tributary.sources.tables import read_table

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit integer.

    Words are what lies between ASCII white space, with A-Z in lower case; a
    text of fewer words than a shingle is one shingle, one without words gives
    zero.  Repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle, 0)
    spans = zip(starts[:last + 1].tolist(), ends[min(shingle, len(words)) - 1:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(line[i:j], SEED) for i, j in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):  # a byte for each bit, of a part at a time
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id and ``fingerprint`` (long)."""
    def work():
        return lambda texts: ((fingerprint(t, shingle),) for t in texts)

    return map_texts(docs, id_col, text_col, work, [("fingerprint", "long", pa.int64())])


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def flips(bits: Iterable[int], radius: int) -> list[int]:
    """All sets of at most ``radius`` of the given bits, as masks."""
    bits = list(bits)
    return [signed(sum(1 << b for b in some)) for n in range(radius + 1) for some in combinations(bits, n)]


def with_possible_partner(prints: DataFrame, distance: int) -> DataFrame:
    """The distinct fingerprints that can lie within ``distance`` of another, and by chance a few more."""
    blocks = [range(i * BITS // 3, (i + 1) * BITS // 3) for i in range(3)]
    pairs = [[*a, *b] for a, b in combinations(blocks, 2)]
    # the three distances between pairs of blocks add up to twice the whole one
    radius = (2 * distance // 3 + 1) // 2
    keep, flip = zip(*[(signed(sum(1 << b for b in pair)), m) for pair in pairs for m in flips(pair, radius)], strict=True)
    variants = prints.select("fingerprint", F.inline(F.arrays_zip(F.lit(list(keep)).alias("keep"), F.lit(list(flip)).alias("flip"))))
    variants = variants.select("fingerprint", F.col("fingerprint").bitwiseAND(F.col("keep")).bitwiseXOR(F.col("flip")).alias("variant"))
    met = variants.withColumn("met", F.count("*").over(Window.partitionBy("variant"))).where("met > 1")
    return met.select("fingerprint").distinct()


def links_within(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints at most ``distance`` bits apart.

    Those that meet in a variant are each linked to the smallest there rather
    than to one another: components are the same, and links grow with the
    number of fingerprints instead of its square.
    """
    variants = prints.select("fingerprint", F.explode(F.lit(flips(range(BITS), distance // 2))).alias("flip"))
    variants = variants.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
    met = variants.withColumn("least", F.min("fingerprint").over(Window.partitionBy("variant")))
    pairs = met.where("least < fingerprint").select(F.col("least").alias("a"), F.col("fingerprint").alias("b")).distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def near_duplicates(docs: DataFrame, shingle: int, distance: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document its id, ``fingerprint`` and ``component_id``.

    The latter is the smallest id of the documents that links of at most
    ``distance`` differing bits lead to, itself included; null if none of them has an id.
    """
    if distance % 2:
        raise ValueError("the distance must be even: variants lie half-way")
    folder = scratch_dir(docs.sparkSession, "simhash")
    prints = stored(fingerprints(docs, shingle, id_col, text_col), f"{folder}/fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    near = stored(with_possible_partner(first.select("fingerprint"), distance), f"{folder}/near")
    groups = connected_components(links_within(near, distance))
    ids = first.join(groups, F.col("fingerprint") == F.col("node"), "left")
    ids = ids.select(F.col("fingerprint").alias("_print"), "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = ids.join(smallest, "component").select("_print", "component_id")
    return prints.join(of_print, F.col("fingerprint") == F.col("_print")).select(id_col, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int, distance: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, that with the smallest id; of several texts with that id one, and of repeated rows one.

    Rows count as the same document if id and text are equal, so a different
    text under a repeated id stays.  Documents without an id can't be named as
    copies, and stay.
    """
    row = F.struct(F.col(id_col), F.xxhash64(text_col))
    found = near_duplicates(docs.where(F.col(id_col).isNotNull()).select(row.alias("_row"), F.col(text_col).alias("_text")), shingle, distance, "_row", "_text")
    more = found.where(F.col("_row") != F.col("component_id")).select("_row").distinct()
    marked = docs.where(F.col(id_col).isNotNull()).withColumn("_row", row)
    kept = marked.join(more, "_row", "left_anti").dropDuplicates(["_row"]).select(*docs.columns)
    return kept.unionByName(docs.where(F.col(id_col).isNull()))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: shingles of four words, at most 4 bits apart."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
