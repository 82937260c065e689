"""Applying the typed feeds one delivery wave at a time, as a scheduled batch job would.

Each wave's events (the rows of the files delivered in that wave, late and
resent ones included) are merged into the stored silver table left by the
previous wave; only the buckets the wave touches are rewritten, and rerunning a
wave changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.model import CLAIMS, FEEDS, PATIENTS, Feed
from tributary.session import scratch_dir
from tributary.sources.tables import feed_with_wave
from tributary.operators.changes import DELETE
from tributary.streaming.merge import KeyedMerge, buckets_for
from tributary.streaming.row_changes import RowChanges
from tributary.streaming.silver_tables import StatusKpis, dim_patients_merge, event_log, fact_claims_merge


def delivered_waves(feed_df: DataFrame) -> list[int]:
    """The waves present in a feed, ascending (a short, fixed list: one per delivery)."""
    return sorted(r[0] for r in feed_df.select("wave").distinct().collect() if r[0] is not None)


def stage_by_wave(feed_df: DataFrame, path: str) -> DataFrame:
    """Write a feed once, partitioned by wave, so each wave's merge reads only its files."""
    feed_df.write.mode("overwrite").partitionBy("wave").parquet(path)
    return feed_df.sparkSession.read.parquet(path)


def merge_by_wave(staged: DataFrame, merge: KeyedMerge, on_wave=None) -> list[int]:
    """Merge every wave of a staged feed in ascending order; ``on_wave(wave)`` runs after each.

    Each wave's merge prunes to its own partition of the staged feed instead
    of rescanning the whole feed.
    """
    waves = delivered_waves(staged)
    for wave in waves:
        merge.apply(staged.filter(F.col("wave") == wave), wave)
        if on_wave is not None:
            on_wave(wave)
    return waves


def _staged(spark: SparkSession, root: str, feed: Feed, work: str) -> tuple[DataFrame, int]:
    staged = stage_by_wave(feed_with_wave(spark, root, feed), f"{work}/staged_feed")
    return staged, staged.count()


def merge_wave_into_fact_claims(spark: SparkSession, root: str, buckets: int | None = None,
                                ) -> DataFrame:
    """Latest claim state built wave by wave; the final table equals fact_claims over all rows."""
    work = scratch_dir(spark, "fact_claims")
    staged, rows = _staged(spark, root, CLAIMS, work)
    merge = fact_claims_merge(spark, f"{work}/merge", buckets or buckets_for(rows))
    merge_by_wave(staged, merge)
    return merge.read()


def merge_wave_into_dim_patients(spark: SparkSession, root: str, buckets: int | None = None,
                                 ) -> DataFrame:
    """Patient history built wave by wave; the final table equals dim_patients over all rows."""
    work = scratch_dir(spark, "dim_patients")
    staged, rows = _staged(spark, root, PATIENTS, work)
    merge = dim_patients_merge(spark, f"{work}/merge", buckets or buckets_for(rows))
    merge_by_wave(staged, merge)
    return merge.read()


def kpis_after_each_wave(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Status KPIs as they stand after each wave is applied.

    fact_claims is merged wave by wave; the KPIs follow the rows that each wave
    changes, and are stored for every wave in a result table partitioned by wave
    (a rerun of a wave replaces its rows).
    """
    work = scratch_dir(spark, "kpis_after_each_wave")
    staged, rows = _staged(spark, root, CLAIMS, work)
    merge = fact_claims_merge(spark, f"{work}/fact_claims", buckets or buckets_for(rows))
    feed = RowChanges(merge, f"{work}/changes")
    kpis = StatusKpis(feed, f"{work}/kpi_changes")
    results = f"{work}/kpis_by_wave"
    for wave in delivered_waves(staged):
        batch = staged.filter(F.col("wave") == wave)
        feed.extend(batch, wave)
        merge.apply(batch, wave)
        kpis.extend(wave)
        (kpis.kpis().withColumn("wave", F.lit(wave).cast("int")).coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("wave").parquet(results))
    return spark.read.parquet(results).select(
        "wave", "claim_status", "claim_count", "total_billed", "total_paid", "avg_billed")


def fact_claims_change_feed(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Row changes that each wave makes to fact_claims: inserts, deletes, and updates as a row before and one after.

    Only a wave's net effect counts; resent and outdated events leave no trace.
    """
    work = scratch_dir(spark, "fact_claims_change_feed")
    staged, rows = _staged(spark, root, CLAIMS, work)
    merge = fact_claims_merge(spark, f"{work}/fact_claims", buckets or buckets_for(rows))
    feed = RowChanges(merge, f"{work}/changes")
    for wave in delivered_waves(staged):
        batch = staged.filter(F.col("wave") == wave)
        feed.extend(batch, wave)
        merge.apply(batch, wave)
    return feed.read().select(F.col("batch").alias("wave"), "change", *merge.columns)


def event_log_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The retained events of all three feeds, after logs that grew wave by wave were compacted."""
    work = scratch_dir(spark, "event_log_compaction")
    parts = []
    for feed in FEEDS:
        log = event_log(spark, f"{work}/{feed.entity}", feed)
        log.log_batches(feed_with_wave(spark, root, feed), "wave")
        log.compact()
        status = "claim_status" if feed is CLAIMS else "status"
        parts.append(log.read_log().select(
            F.lit(feed.entity).alias("entity"), F.col(feed.key).alias("entity_key"), F.col(feed.seq).alias("event_ts"),
            F.col(DELETE).alias("is_delete"), F.when(~F.col(DELETE), F.col(status)).alias("status")))
    return parts[0].union(parts[1]).union(parts[2])
