"""Feed quality: quarantine, per-feed counts, late and redelivered events, delivery summaries.

All of these read the typed feeds and, where a delivery wave matters, the
deliveries table.  Every count is an aggregation with a map-side partial step
(repeated copies of one event collapse before the shuffle); windows only run
over pre-aggregated rows whose number per key is bounded by the delivery waves
or the files that carry an event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.model import FEEDS, Feed
from tributary.operators.changes import invalid_events, is_delete, validity
from tributary.sources.tables import feed_with_wave, read_feed, read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _event_columns(df: DataFrame) -> list[str]:
    """All columns that identify an event: everything but the landed file (and its wave)."""
    return [c for c in df.columns if c not in ("_file_id", "wave", "landed_at")]


def refused_events(feed_df: DataFrame, feed: Feed, *more: Column) -> DataFrame:
    """Events silver never applies, with why: missing key, sequence or both; ``more`` columns follow the entity."""
    key, seq = F.col(feed.key), F.col(feed.seq)
    reason = (F.when(key.isNull() & seq.isNull(), "missing_both")
              .when(key.isNull(), "missing_key").otherwise("missing_sequence"))
    return invalid_events(feed_df, [feed.key], feed.seq).select(
        F.lit(feed.entity).alias("entity"), *more, "op",
        seq.alias("event_ts"), key.alias("entity_key"), reason.alias("reason"))


def invalid_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every copy of every event with a null key or sequence, across the three feeds."""
    file_id = F.col("_file_id").alias("file_id")
    return _union([refused_events(read_feed(spark, root, f), f, file_id) for f in FEEDS])


def quality_counts_from(feed_df: DataFrame, feed: Feed) -> DataFrame:
    """One row of quality counts for a feed, from one grouped pass.

    Rows are grouped by every column except the landed file (nulls equal), so
    the distinct count and all per-row conditions come from the same groups.
    """
    columns = _event_columns(feed_df)
    groups = feed_df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    op = F.col("op")
    rescued = (F.col("_rescued_data").isNotNull() if "_rescued_data" in columns else F.lit(False))
    return groups.agg(
        F.lit(feed.entity).alias("entity"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(~validity([feed.key], feed.seq), n)), F.lit(0)).cast("long")
         .alias("invalid_rows"),
        F.coalesce(F.sum(F.when(is_delete(op), n)), F.lit(0)).cast("long").alias("delete_rows"),
        F.coalesce(F.sum(F.when(op.isNull() | ~op.isin("c", "u", "d", "D"), n)), F.lit(0)).cast("long")
         .alias("other_op_rows"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(rescued, n)), F.lit(0)).cast("long").alias("rescued_rows"),
    )


def feed_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-feed counts of invalid, delete, odd-op, repeated and rescued rows."""
    return _union([quality_counts_from(read_feed(spark, root, f), f) for f in FEEDS])


def change_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events landed per entity in each delivery wave (repeats and invalid rows included).

    Rows are counted per landed file first, so only one row per file meets the
    deliveries table.
    """
    per_file = _union([
        read_feed(spark, root, f).groupBy("_file_id").agg(
            *[F.count(F.lit(1)).alias(g.entity) if g is f else F.lit(0).cast("long").alias(g.entity)
              for g in FEEDS])
        for f in FEEDS])
    deliveries = read_table(spark, root, "deliveries").select(F.col("file_id").alias("_file_id"), "wave")
    return (per_file.join(deliveries, "_file_id", "left").groupBy("wave")
            .agg(*[F.sum(f.entity).cast("long").alias(f.entity) for f in FEEDS]))


def late_events_from(feed_df: DataFrame, feed: Feed) -> DataFrame:
    """Per wave: valid events landed, and how many are older than something delivered earlier.

    An event is late when a valid event of the same key landed in a strictly
    earlier wave with a strictly greater sequence.  Events are counted per
    (key, wave, sequence), the latest sequence per (key, wave) is carried over
    the waves of the key (a handful of rows per key), and joined back.
    """
    key, seq = feed.key, feed.seq
    valid = feed_df.filter(validity([key], seq))
    counted = valid.groupBy(key, "wave", seq).agg(F.count(F.lit(1)).alias("_n"))
    per_wave = counted.groupBy(key, "wave").agg(F.max(seq).alias("_wave_max"))
    earlier = Window.partitionBy(key).orderBy("wave").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_wave.select(key, "wave", F.max("_wave_max").over(earlier).alias("_prior_max"))
    joined = counted.join(prior, [key, "wave"], "inner")
    late = F.when(F.col(seq) < F.col("_prior_max"), F.col("_n")).otherwise(0)
    return joined.groupBy("wave").agg(
        F.lit(feed.entity).alias("entity"),
        F.sum("_n").cast("long").alias("events"), F.sum(late).cast("long").alias("late_events"))


def late_arrivals_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Late events per entity and delivery wave."""
    parts = [late_events_from(feed_with_wave(spark, root, f), f) for f in FEEDS]
    return _union(parts).select("entity", "wave", "events", "late_events")


def redelivered_from(feed_df: DataFrame, feed: Feed) -> DataFrame:
    """Per wave: rows landed and how many repeat an event already delivered.

    Copies are counted per (event, file) first, so one heavily repeated event
    becomes at most one row per file carrying it; the first copy by
    (wave, file) is the original and every other copy a repeat.
    """
    columns = _event_columns(feed_df)
    per_file = feed_df.groupBy(*columns, "wave", "_file_id").agg(F.count(F.lit(1)).alias("_n"))
    first = Window.partitionBy(*columns).orderBy("wave", "_file_id")
    ranked = per_file.withColumn("_orig", (F.row_number().over(first) == 1).cast("long"))
    return ranked.groupBy("wave").agg(
        F.lit(feed.entity).alias("entity"),
        F.sum("_n").cast("long").alias("rows"),
        (F.sum("_n") - F.sum("_orig")).cast("long").alias("repeats"))


def redelivered_events_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Repeated event rows per entity and wave, same-file repeats and resent files alike."""
    parts = [redelivered_from(feed_with_wave(spark, root, f), f) for f in FEEDS]
    return _union(parts).select("entity", "wave", "rows", "repeats")
