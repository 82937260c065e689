"""Keyed merge of change batches into a stored silver table, correct under late and repeated events.

Plain Parquet has no MERGE, and late events need the events themselves, not the
history they were folded into (a late change can split a version that earlier
batches collapsed).  A merge keeps one folder at a time, a *generation*, with

``log``
    the retained events: each batch's valid events, one per key and sequence,
    partitioned by ``(_bucket, _batch)`` where ``_bucket`` is a hash bucket of
    the key.  A batch replaces exactly its own ``_batch`` partitions, so
    rerunning it changes nothing.
``target``
    the silver table in parts, partitioned by ``(_bucket, _part)``.  A batch
    adds a part with the new rows of the keys it holds, folded from their log,
    and a marker row for each of those keys.  No other key is written.  On read
    a key's latest part counts.

Both are functions of the log, so a batch that fails anywhere and is retried,
or is applied twice, leaves the same table.

Reading costs more with every part, so the merge starts a new generation from
time to time: one event per key and sequence in the log, one part without
markers in the target.  It does so once the events added since the last one are
as many as were there before, which rewrites every event only a few times
however long the table lives, or after many small batches.  The new generation
gets as many buckets as its rows need, so a table that starts small never ends
with a few huge ones.  A small settings file names the generation in force;
until it is replaced, readers and restarted runs see the old one whole.

Events can be taken back out with :meth:`KeyedMerge.replace_events`.  Folders of
earlier generations are no longer read; :meth:`KeyedMerge.remove_superseded`
removes those that the same object made, others are left to whoever owns the
storage.  One writer at a time is assumed, as for any job that owns its tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators import changes
from tributary.operators.joins import likely_matches
from tributary.sources.small_files import read_settings, remove, write_settings

ROWS_PER_BUCKET = 1_000_000
#: Rows worth a task of their own while there are cores to spare.
ROWS_PER_TASK = 50_000
#: Files' worth of rows in a bucket from which a single key may have too many for one task.
LARGE_BUCKET = 4
BUCKET = "_bucket"
BATCH = "_batch"
PART = "_part"
MARKER = "_marker"
#: The batch that compacted events are under.
COMPACTED = -1
#: Batches after which a new generation is due, however small they are, and those it waits for at least.
MANY_BATCHES, FEW_BATCHES = 60, 6


def buckets_for(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hash buckets for a table of ``rows`` rows: about a million rows (one file) per bucket."""
    return max(4, -(-rows // rows_per_bucket))


@dataclass(frozen=True)
class Generation:
    """What the settings file says of the generation in force."""

    folder: str
    buckets: int
    rows: int = 0      # logged when it began
    added: int = 0     # logged since
    batches: int = 0   # since it began
    part: int = 0      # the target's last part; numbers are never used twice
    unmerged: bool = False  # the log has events that the target lacks
    largest: int = 0   # at most so many events are logged in any bucket, and so for any key


@dataclass
class KeyedMerge:
    """Maintains one silver table (type 1 or type 2) from change batches.

    ``fold`` turns prepared events (keys, seq, ``is_delete``, payload) into the
    target rows; :func:`scd1_fold` and :func:`scd2_fold` build the usual two.  It
    is told whether each key's events lie together in one partition already.
    ``buckets`` is for a table that does not exist yet, by default about one for
    a million rows of the first batch; later generations have at least as many.
    A batch's rows of a bucket are one file, or several past ``rows_per_file``
    rows, so a hot key does not put a whole batch in one task.  ``evolving`` is
    for a payload that gains columns: events stored earlier have null there.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    seq: str
    payload: Sequence[str]
    fold: Callable[[DataFrame], DataFrame]
    buckets: int | None = None
    after_write: list = field(default_factory=list)
    rows_per_file: int = 1_000_000
    made: list = field(default_factory=list)
    evolving: bool = False

    # Generations ---------------------------------------------------------------

    def generation(self) -> Generation | None:
        """The generation in force; null if nothing was ever merged."""
        saved = read_settings(self.spark, f"{self.path}/generation")
        if saved is None:
            return None
        saved.pop("turn")
        return Generation(**saved)

    def _enforce(self, generation: Generation) -> Generation:
        write_settings(self.spark, f"{self.path}/generation", asdict(generation))
        self.buckets = generation.buckets
        return generation

    def _new_folder(self) -> str:
        folder = f"{self.path}/{uuid.uuid4().hex[:12]}"
        self.made.append(folder)
        return folder

    def _opened(self, batch: DataFrame) -> Generation:
        """The generation in force, or the first one of a new table."""
        found = self.generation()
        if found is None:
            return self._enforce(Generation(self._new_folder(), self.buckets or buckets_for(batch.count())))
        self.buckets = found.buckets
        return found

    @property
    def log_path(self) -> str:
        return f"{self.generation().folder}/log"

    def remove_superseded(self) -> None:
        """Remove the folders of earlier generations that this object made itself."""
        current = self.generation()
        for folder in [f for f in self.made if current is None or f != current.folder]:
            remove(self.spark, folder)
            self.made.remove(folder)

    # Writing -------------------------------------------------------------------

    def bucket(self, buckets: int) -> F.Column:
        """The bucket of a row's keys, of so many."""
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(buckets)).cast("int")

    def _retained(self, events: DataFrame, *place: str) -> DataFrame:
        """What the log keeps of prepared events; columns that say where a key lies may be carried."""
        return changes.one_event_per_sequence(events, [*self.keys, *place], self.seq, self.payload)

    def apply(self, batch: DataFrame, batch_id: int) -> list[int]:
        """Merge one batch of raw change events; returns the buckets it touches.

        ``batch`` holds feed rows (``op`` and the feed columns; anything else
        is ignored).  ``batch_id`` must be stable across retries of the batch.
        """
        current = self._opened(batch)
        events = changes.prepare_events(batch, self.keys, self.seq, self.payload)
        sizes = self._sizes(events, current.buckets)
        if not sizes:
            return []
        self._write_log(events, sizes, current.folder, current.buckets, int(batch_id))
        current = self._enforce(replace(current, added=current.added + sum(sizes.values()), batches=current.batches + 1,
                                        part=current.part + 1, largest=current.largest + max(sizes.values())))
        self._write_part(current, sizes, int(batch_id))
        for hook in self.after_write:
            hook(self, sorted(sizes))
        if current.batches >= MANY_BATCHES or current.batches >= FEW_BATCHES and current.added >= current.rows:
            self.compact()
        return sorted(sizes)

    def log_batches(self, events: DataFrame, batch_col: str) -> None:
        """Retain many batches in one write, each in its own folders; the next compaction merges them."""
        current = self._opened(events)
        events = changes.prepare_events(events, self.keys, self.seq, [*self.payload, batch_col])
        sizes = self._sizes(events, current.buckets)
        self._write_log(events.withColumnRenamed(batch_col, BATCH), sizes, current.folder, current.buckets)
        self._enforce(replace(current, batches=current.batches + 1, unmerged=True))

    def _large(self, rows: int) -> bool:
        """Whether so many rows in a bucket may mean a key with too many for one task."""
        return rows > LARGE_BUCKET * self.rows_per_file

    def _sizes(self, events: DataFrame, buckets: int) -> dict[int, int]:
        """The number of events, repeats included, of each bucket that has any."""
        return {r[0]: r[1] for r in events.groupBy(self.bucket(buckets)).count().collect()}

    def _in_place(self, rows: DataFrame, count: int, buckets: int, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Deal rows out once, by bucket, and take a step that groups them by keys and bucket where they then lie.

        A task has rows of one bucket only, so what it returns can be written as
        it is.  While there are fewer buckets than cores, each is dealt to several tasks.
        """
        tasks = max(min(self.spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK), -(-count // self.rows_per_file))
        slices = buckets * max(1, -(-tasks // buckets))
        dealt = rows.withColumn(BUCKET, self.bucket(slices)).repartitionById(slices, BUCKET)
        return step(dealt).withColumn(BUCKET, F.pmod(BUCKET, F.lit(buckets)))

    def _write_log(self, events: DataFrame, sizes: dict[int, int], folder: str, buckets: int, batch_id: int | None = None) -> None:
        """Log events as one batch, or each in the batch that it names.

        In a large bucket repeats collapse before rows are dealt out, and a hot key's events are spread over tasks.
        """
        named = [BATCH] if batch_id is None else []

        def retained(rows: DataFrame, *place: str) -> DataFrame:
            kept = changes.one_event_per_sequence(rows, [*self.keys, *place, *named], self.seq, self.payload) if named else self._retained(rows, *place)
            return kept if named else kept.withColumn(BATCH, F.lit(batch_id))

        if self._large(max(sizes.values(), default=0)):
            self._write(retained(events).withColumn(BUCKET, self.bucket(buckets)), f"{folder}/log", [BUCKET, BATCH], sizes)
        else:
            self._put(self._in_place(events, sum(sizes.values()), buckets, lambda rows: retained(rows, BUCKET)), f"{folder}/log", [BUCKET, BATCH])

    @staticmethod
    def _put(rows: DataFrame, path: str, partitions: list[str]) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)

    def _write(self, rows: DataFrame, path: str, partitions: list[str], sizes: dict[int, int] | None = None) -> dict[int, int]:
        """Write rows into their partitions' folders; returns the number of rows of each bucket.

        A bucket's rows are written as one file, or as several if it has more
        than ``rows_per_file`` rows (a hot key, a first load): they are then
        spread by a hash over that many tasks.  The table of split buckets has
        at most a row for each bucket, so it is broadcast.
        """
        if sizes is None:
            sizes = {r[0]: r[1] for r in rows.groupBy(BUCKET).count().collect()}
        split = [(b, -(-n // self.rows_per_file)) for b, n in sizes.items() if n > self.rows_per_file]
        spread = F.lit(0)
        if split:
            columns = rows.columns
            factors = self.spark.createDataFrame(split, f"{BUCKET} int, _files long")
            rows = rows.join(F.broadcast(factors), BUCKET, "left")
            spread = F.coalesce(F.pmod(F.xxhash64(*columns), F.col("_files")), F.lit(0))
        # One task per file; a set count keeps them from being merged.
        tasks = max(1, len(sizes) + sum(k - 1 for _, k in split))
        self._put(rows.repartition(tasks, BUCKET, spread).drop("_files"), path, partitions)
        return sizes

    def _write_part(self, current: Generation, sizes: dict[int, int], batch_id: int | None = None) -> None:
        """Fold keys from their log and write them, with a marker each, as the target's next part.

        The keys are those of a batch, or all keys of the buckets, which make a
        part without markers if it is the first of its generation.  Events are
        dealt out by bucket once and folded there, unless a bucket is so large
        that one key may have too many events for a task.
        """
        path, keys = f"{current.folder}/target", [*self.keys, BUCKET]
        log = self._read(f"{current.folder}/log", sizes)
        changed = (log if batch_id is None else log.where(F.col(BATCH) == batch_id)).select(*keys)
        if self._large(current.largest):
            changed = changed.distinct()
            rows = self.fold((log if batch_id is None else log.join(changed, keys, "left_semi")).drop(BATCH))
        elif batch_id is None:
            rows = self._in_place(log.drop(BATCH), current.rows + current.added, current.buckets, lambda events: self.fold(events, True))
        else:
            rows = self._in_place(likely_matches(log, changed, self.keys), current.rows + current.added, current.buckets,
                                  lambda events: self.fold(self._of_batch(events, batch_id), True))
        rows = rows.withColumn(MARKER, F.lit(False))
        if current.batches:
            markers = self._in_place(changed, 1, current.buckets, lambda held: held.select(*keys).distinct())
            rows = rows.unionByName(markers.withColumn(MARKER, F.lit(True)), allowMissingColumns=True)
        rows = rows.withColumn(PART, F.lit(current.part))
        if self._large(current.largest):
            self._write(rows, path, [BUCKET, PART], sizes)
        else:
            self._put(rows, path, [BUCKET, PART])

    def _of_batch(self, events: DataFrame, batch_id: int) -> DataFrame:
        """All events of the keys that a batch holds, from events that lie together by key."""
        of_key = Window.partitionBy(*self.keys, BUCKET).orderBy(self.seq, changes.DELETE, *self.payload)
        held = F.max(F.col(BATCH) == batch_id).over(of_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        return events.withColumn("_held", held).where("_held").drop("_held", BATCH)

    def rebuild(self, touched: Sequence[int]) -> None:
        """Fold all keys of some buckets again from their whole log."""
        current = self.generation()
        current = self._enforce(replace(current, part=current.part + 1))
        self._write_part(current, dict.fromkeys(touched, 0))

    def compact(self) -> None:
        """Start a new generation with the same table, and with what was only logged so far."""
        if self.generation() is not None:
            self._renew(self.read_log())

    def replace_events(self, keys: DataFrame, events: DataFrame | None = None) -> None:
        """Forget all events of some keys and take the given raw events instead, if any.

        ``keys`` has the key columns, without repeats.  The log and the table
        are rewritten without the old events; other keys keep their rows.
        """
        if self.generation() is None:
            return
        log = self.read_log().join(keys, list(self.keys), "left_anti")
        if events is not None:
            own = changes.prepare_events(events, self.keys, self.seq, self.payload)
            log = log.unionByName(own.join(keys, list(self.keys), "left_semi"))
        self._renew(log)

    def _renew(self, log: DataFrame) -> None:
        """Write events as a new generation, fold the table from them, and put both in force."""
        old, folder = self.generation(), self._new_folder()
        sizes = self._logged(old.folder)
        buckets = max(old.buckets, buckets_for(sum(sizes.values())))
        self._write_log(log, sizes, folder, buckets, COMPACTED)
        sizes = self._logged(folder)
        new = Generation(folder, buckets, rows=sum(sizes.values()), part=old.part + 1, largest=max(sizes.values(), default=0))
        self._write_whole(new, sizes)
        self._enforce(new)

    def _logged(self, folder: str) -> dict[int, int]:
        """The number of events logged in each bucket of a generation."""
        return {r[0]: r[1] for r in self._read(f"{folder}/log").groupBy(BUCKET).count().collect()}

    def _write_whole(self, new: Generation, sizes: dict[int, int]) -> None:
        """Fold all keys of a new generation."""
        self._write_part(new, sizes)

    # Reading -------------------------------------------------------------------

    def _read(self, path: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """Stored rows, of some buckets only if they are named; other buckets' folders are not listed."""
        paths = [path] if buckets is None else [f"{path}/{BUCKET}={int(b)}" for b in buckets]
        rows = self.spark.read.options(basePath=path, mergeSchema=self.evolving).parquet(*paths)
        return rows.withColumn(BUCKET, F.col(BUCKET).cast("int"))

    def read_log(self) -> DataFrame:
        """The retained events, deletes included; an event that several batches held may repeat."""
        return self._read(self.log_path).select(*self.keys, self.seq, changes.DELETE, *self.payload)

    def read(self) -> DataFrame:
        """The table as it stands."""
        return self.read_buckets(None).drop(BUCKET)

    def read_buckets(self, touched: Iterable[int] | None) -> DataFrame:
        """Rows of some buckets, bucket column kept: of every key those of its latest part.

        The first part of a generation has no markers; its rows count unless
        their key has one in a later part.  Right after a compaction nothing is joined.
        """
        current = self.generation()
        rows = self._read(f"{current.folder}/target", touched)
        whole = rows.where(~F.col(MARKER))
        if current.batches:
            latest = rows.where(MARKER).groupBy(*self.keys).agg(F.max(PART).alias("_latest"))
            whole = whole.join(latest, list(self.keys), "left").where(F.col("_latest").isNull() | (F.col("_latest") == F.col(PART)))
        return whole.drop(MARKER, PART, "_latest")


@dataclass
class LatestStateMerge(KeyedMerge):
    """A type-1 merge whose log is the table: a batch only adds its own winners.

    The latest state of a key is the greatest ``(seq, is_delete, payload...)``
    over its events, and a maximum can be taken in any grouping.  So the log
    keeps each batch's winning event per key, the table is the maximum over
    them, taken on read, and a new generation keeps one event per key.  Deletes
    stay in the log as tombstones, which stop a late older event from bringing
    a key back.  The work for a batch follows the batch, not the table.
    """

    columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        self.columns = self.columns or [*self.keys, self.seq, *self.payload]

    def _retained(self, events: DataFrame, *place: str) -> DataFrame:
        return changes.latest_state(events, [*self.keys, *place], self.seq, self.payload, keep_deletes=True)

    def _write_part(self, current: Generation, sizes: dict[int, int], batch_id: int | None = None) -> None:
        """The log is the table."""

    def read_state(self, touched: Iterable[int] | None = None) -> DataFrame:
        """The winning event of every key, tombstones and bucket column included."""
        current = self.generation()
        rows = self._read(f"{current.folder}/log", touched).drop(BATCH)
        if not current.batches:
            return rows
        return changes.latest_state(rows, [*self.keys, BUCKET], self.seq, self.payload, keep_deletes=True)

    def read_buckets(self, touched: Iterable[int] | None) -> DataFrame:
        """Live rows of some buckets, bucket column kept."""
        return self.read_state(touched).where(~F.col(changes.DELETE)).select(*self.columns, BUCKET)


def scd1_fold(keys: Sequence[str], seq: str, payload: Sequence[str],
              columns: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Latest state per key, bucket column carried; ``columns`` orders the output."""
    def fold(log: DataFrame, together: bool = False) -> DataFrame:
        latest = changes.latest_state(log, [*keys, BUCKET], seq, payload)
        return latest.select(*columns, BUCKET)
    return fold


def scd2_fold(keys: Sequence[str], seq: str, payload: Sequence[str], tracked: Sequence[str],
              columns: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """History per key, bucket column carried; ``columns`` orders the output."""
    def fold(log: DataFrame, together: bool = False) -> DataFrame:
        fold_events = changes.history_in_place if together else changes.history
        return fold_events(log, [*keys, BUCKET], seq, payload, tracked).select(*columns, BUCKET)
    return fold
