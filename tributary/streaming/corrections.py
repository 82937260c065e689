"""Taking events back out of stored tables: a faulty delivery, or everything about a deleted person."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.model import Feed
from tributary.operators import changes
from tributary.sources.small_files import exists, read_settings, remove, write_settings
from tributary.sources.tables import store
from tributary.streaming.merge import KeyedMerge


def changed_keys(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose rows differ, each taken as a set: ``change`` is ``removed``, ``restored`` or ``changed``.

    All columns are compared, null-safe and as exact text.
    """
    columns = before.columns
    sides = (before.select(*columns, F.lit(True).alias("_before"), F.lit(False).alias("_after"))
             .union(after.select(*columns, F.lit(False), F.lit(True))))
    rows = sides.groupBy(*columns).agg(F.max("_before").alias("_before"), F.max("_after").alias("_after"))
    found = rows.groupBy(*keys).agg(F.max("_before").alias("_before"), F.max("_after").alias("_after"),
                                    F.max(F.col("_before") != F.col("_after")).alias("_differs"))
    change = F.when(~F.col("_after"), "removed").when(~F.col("_before"), "restored").otherwise("changed")
    return found.where("_differs").select(*keys, change.alias("change"))


def withdraw(merge: KeyedMerge, raw: DataFrame, withdrawn: Column, work: str) -> DataFrame:
    """Repair a stored table as if the ``withdrawn`` rows of its raw events had never landed.

    Only keys that those rows hold are folded again, from the raw rows that
    remain, so a copy that came another way counts.  Applying the rows anew
    brings the table back.  Returns the keys whose rows changed (see
    :func:`changed_keys`); ``work`` is a new folder for what that compares.
    """
    withdrawn = F.coalesce(withdrawn, F.lit(False))
    keys = list(merge.keys)
    touched = store(changes.valid_events(raw.where(withdrawn), keys, merge.seq).select(*keys).distinct(), f"{work}/keys")
    before = store(merge.read().join(touched, keys, "left_semi"), f"{work}/before")
    merge.replace_events(touched, raw.where(~withdrawn))
    return changed_keys(before, merge.read().join(touched, keys, "left_semi"), keys)


@dataclass
class ErasableFeed:
    """Raw events and history of one feed, from which the keys that were deleted can be erased for good.

    An erasure leaves a receipt per key: when it was deleted and what was
    erased.  Events dated up to then that arrive later, resent or late, are
    kept out, and so are a key's events without a date; a later event starts
    the key afresh.  Receipts are stored first, so an erasure that is stopped
    lets nothing back in and can be run again.
    """

    merge: KeyedMerge
    feed: Feed
    root: str
    made: list = field(default_factory=list)

    def _raw_folder(self) -> str:
        saved = read_settings(self.merge.spark, f"{self.root}/raw")
        return saved["folder"] if saved else self._new_raw()

    def _new_raw(self) -> str:
        folder = f"{self.root}/raw-{uuid.uuid4().hex[:12]}"
        self.made.append(folder)
        write_settings(self.merge.spark, f"{self.root}/raw", {"folder": folder})
        return folder

    def read_raw(self) -> DataFrame:
        return self.merge.spark.read.parquet(self._raw_folder()).drop("_batch")

    def receipts(self) -> DataFrame | None:
        """All receipts so far; null before the first erasure."""
        path = f"{self.root}/receipts"
        return self.merge.spark.read.parquet(path) if exists(self.merge.spark, path) else None

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch of raw events and merge it, without events of erased keys."""
        key, seq, known = self.feed.key, self.feed.seq, self.receipts()
        if known is not None:
            erased = known.groupBy(F.col(key).alias("_key")).agg(F.max("deleted_at").alias("_until"))
            batch = batch.join(erased, F.col(key) == F.col("_key"), "left")
            batch = batch.where(F.col("_until").isNull() | (F.col(seq) > F.col("_until"))).drop("_key", "_until")
        (batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch").parquet(self._raw_folder()))
        self.merge.apply(batch, batch_id)

    def erase_deleted(self) -> DataFrame:
        """Erase every key whose latest event is a delete; returns the receipts of this run."""
        m, key, folder = self.merge, self.feed.key, f"{self.root}/receipts/run={uuid.uuid4().hex[:12]}"
        latest = changes.latest_state(m.read_log(), [key], m.seq, m.payload, keep_deletes=True)
        deleted = latest.where(changes.DELETE).select(key, F.col(m.seq).alias("deleted_at"))
        raw = self.read_raw()
        counts = [rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))
                  for rows, name in ((raw, "raw_rows_erased"), (m.read(), "versions_erased"))]
        receipts = store(deleted.join(counts[0], key, "left").join(counts[1], key, "left").fillna(0), folder)
        if receipts.isEmpty():
            return receipts
        old = self._raw_folder()
        kept = self.merge.spark.read.parquet(old).join(receipts.select(key), key, "left_anti").select("_batch", *raw.columns)
        new = f"{self.root}/raw-{uuid.uuid4().hex[:12]}"
        self.made.append(new)
        kept.write.partitionBy("_batch").parquet(new)
        write_settings(m.spark, f"{self.root}/raw", {"folder": new})
        m.replace_events(receipts.select(key))
        m.remove_superseded()
        if old in self.made:  # folders of earlier runs are left to whoever owns the storage
            remove(m.spark, old)
            self.made.remove(old)
        return receipts
