"""Jobs that correct stored tables after the fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.model import FEEDS, PATIENTS
from tributary.plans import silver
from tributary.session import scratch_dir
from tributary.sources.tables import feed_with_wave, read_feed
from tributary.streaming.corrections import ErasableFeed, withdraw
from tributary.streaming.refresh import Lakehouse
from tributary.streaming.silver_tables import scd2_merge


def withdraw_delivery_wave(spark: SparkSession, root: str, wave: int = 12) -> DataFrame:
    """Take back one wave's files from the stored silver tables, refresh gold, and list the keys that changed."""
    work = scratch_dir(spark, "withdraw")
    lake = Lakehouse(spark, f"{work}/lake", f"{work}/landing")
    found = []
    for feed in FEEDS:
        merge, raw = lake.merge(feed.entity), feed_with_wave(spark, root, feed)
        merge.apply(raw, 0)
        changed = withdraw(merge, raw, F.col("wave") == wave, f"{work}/{feed.entity}")
        found.append(changed.select(F.lit(feed.entity).alias("entity"), F.col(feed.key).alias("entity_key"), "change"))
    lake.run_gold()
    return reduce(DataFrame.union, found)


def erase_deleted_patients(spark: SparkSession, root: str) -> DataFrame:
    """Erase deleted patients from raw events, log and history; one receipt each, with the claims that still name them."""
    work = scratch_dir(spark, "erase")
    patients = ErasableFeed(scd2_merge(spark, f"{work}/dim_patients", PATIENTS), PATIENTS, f"{work}/patients")
    patients.take(read_feed(spark, root, PATIENTS), 0)
    receipts = patients.erase_deleted()
    claims = silver.fact_claims(spark, root).groupBy("patient_id").agg(F.count(F.lit(1)).alias("claims_kept"))
    return (receipts.join(claims, "patient_id", "left").fillna(0, ["claims_kept"])
            .select("patient_id", "deleted_at", "raw_rows_erased", "versions_erased", "claims_kept"))
