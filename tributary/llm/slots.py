"""Sharding by fixed virtual slots.

A record's key decides its slot for good, one of a few thousand.  A small
versioned map says which shard holds each slot.  Balancing moves slots, never
single records: bytes are summed per slot and the map is edited, so that
readers with an old version of the map still agree on every slot.

Records without a key are dealt out by their text.  Null texts have size 1,
the line end, as every text has one byte more than its UTF-8 length.  Repeated
rows each keep a place of their own; an empty table gives an empty result and
an evenly dealt map.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.components import stored
from tributary.session import scratch_dir
from tributary.sources.tables import read_table

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each slot, in one version."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    @classmethod
    def dealt(cls, shards: int, slots: int = SLOTS) -> SlotMap:
        """The first version: slots dealt out in turn."""
        return cls(0, shards, tuple(i % shards for i in range(slots)))

    def rebalanced(self, sizes: dict[int, int], shards: int | None = None, spare: float = 0.0) -> SlotMap:
        """The next version, for ``shards`` shards of near equal bytes.

        A shard keeps its slots, largest first, while they fit its share; the
        slots left over go, again largest first, to the shard with the least.
        Shards end within about the size of a small slot of each other.
        ``spare`` raises the share by that part: fewer moves, less even shards.
        """
        shards = shards or self.shards
        share = sum(sizes.values()) / shards * (1 + spare)
        held, placed, over = [0] * shards, list(self.shard_of), []
        for slot in sorted(range(len(placed)), key=lambda s: (-sizes.get(s, 0), s)):
            size, shard = sizes.get(slot, 0), placed[slot]
            if shard < shards and held[shard] + size <= share:
                held[shard] += size
            else:
                over.append(slot)
        least = [(n, shard) for shard, n in enumerate(held)]
        heapq.heapify(least)
        for slot in over:
            n, placed[slot] = heapq.heappop(least)
            heapq.heappush(least, (n + sizes.get(slot, 0), placed[slot]))
        return SlotMap(self.version + 1, shards, tuple(placed))

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.version, slot, shard) for slot, shard in enumerate(self.shard_of)],
                                     "version int, virtual_slot int, shard int")


def save_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Store a version beside the earlier ones; fails if it is there already."""
    slot_map.table(spark).drop("version").coalesce(1).write.parquet(f"{folder}/version={slot_map.version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """A stored version, by default the latest."""
    stored_maps = spark.read.parquet(folder)
    if version is None:
        version = stored_maps.agg(F.max("version")).first()[0]
    rows = stored_maps.where(F.col("version") == version).orderBy("virtual_slot").collect()  # one row a slot
    return SlotMap(version, max(r.shard for r in rows) + 1, tuple(r.shard for r in rows))


def with_slot(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, the text's ``size`` in bytes and ``text_crc32``, and the record's ``virtual_slot``."""
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    text = F.encode(F.coalesce(text_col, F.lit("")), "UTF-8")
    return docs.select(id_col, (F.octet_length(text_col).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
                       F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot")).fillna({"size": 1})


def slot_sizes(slotted: DataFrame) -> DataFrame:
    """Bytes and records per slot."""
    return slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))


def assign_shards(slotted: DataFrame, slot_map: SlotMap, id_col: str = "doc_id") -> DataFrame:
    """Every record with its ``shard`` and its place in it, ``slot``, from 0 without gaps.

    Places are counted within each virtual slot and start where the shard's
    earlier slots end, so no task has to order a whole shard.
    """
    spark = slotted.sparkSession
    sizes = slot_sizes(slotted).join(F.broadcast(slot_map.table(spark)), "virtual_slot")  # a row for each slot
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("virtual_slot", "shard", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32"))
    placed = slotted.withColumn("place", place)
    return (placed.join(F.broadcast(starts), "virtual_slot")
            .select(id_col, "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"), "virtual_slot"))


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str, files_per_shard: int = 1, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write whole records as one folder per shard, each of up to ``files_per_shard`` files of whole slots."""
    columns, slots = docs.columns, len(slot_map.shard_of)
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    slot_table = F.broadcast(slot_map.table(docs.sparkSession).select(F.col("virtual_slot").alias("_slot"), F.col("shard").alias("_shard")))
    out = docs.withColumn("_slot", F.pmod(key, F.lit(slots)).cast("int")).join(slot_table, "_slot")
    (out.repartition(slot_map.shards * files_per_shard, "_shard", F.col("_slot") % files_per_shard)
     .select(*columns, "_shard").write.partitionBy("_shard").parquet(folder))


def balanced_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """All documents in 16 shards of near equal bytes, through a stored map of 4,096 slots."""
    folder = scratch_dir(spark, "slots")
    slotted = stored(with_slot(read_table(spark, root, "documents")), f"{folder}/records")
    first = SlotMap.dealt(shards)
    save_map(spark, first, f"{folder}/map")
    sizes = {r.virtual_slot: r.bytes for r in slot_sizes(slotted).collect()}  # one row a slot, 4,096 at most
    save_map(spark, first.rebalanced(sizes), f"{folder}/map")
    placed = assign_shards(slotted, load_map(spark, f"{folder}/map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
