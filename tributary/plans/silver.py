"""Silver tables of the claims model: patient and provider history, latest claim state.

Each builder takes a change feed as a DataFrame (typed feed or bronze table) and
returns the silver table; each ``*_table`` job reads the typed feeds of a data
root.  Feed-only columns (``_file_id``, ``op``, ``_rescued_data``, any landing
metadata) never reach silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.model import CLAIMS, PATIENTS, PROVIDERS, Feed
from tributary.operators import changes
from tributary.sources.tables import read_feed


def events(feed_df: DataFrame, feed: Feed) -> DataFrame:
    """Valid events of a feed with the delete flag: ``key, event_ts, is_delete, payload``."""
    return changes.prepare_events(feed_df, [feed.key], feed.seq, feed.payload)


def scd2(feed_df: DataFrame, feed: Feed, tracked: tuple | None = None) -> DataFrame:
    """Type-2 history of a feed (``__START_AT``/``__END_AT``), tracking ``feed.tracked``."""
    return changes.history(events(feed_df, feed), [feed.key], feed.seq, feed.payload,
                           tracked if tracked is not None else feed.tracked)


def scd1(feed_df: DataFrame, feed: Feed) -> DataFrame:
    """Type-1 latest state of a feed, columns in feed order."""
    latest = changes.latest_state(events(feed_df, feed), [feed.key], feed.seq, feed.payload)
    return latest.select(feed.key, feed.seq, *feed.payload)


def event_log(feed_df: DataFrame, feed: Feed) -> DataFrame:
    """The retained, deduplicated event log: one event per key and sequence, deletes kept."""
    deduped = changes.one_event_per_sequence(events(feed_df, feed), [feed.key], feed.seq,
                                             feed.payload)
    return deduped.select(feed.key, feed.seq, *feed.payload, changes.DELETE)


def dim_patients_from(feed_df: DataFrame) -> DataFrame:
    return scd2(feed_df, PATIENTS)


def dim_providers_from(feed_df: DataFrame) -> DataFrame:
    return scd2(feed_df, PROVIDERS)


def fact_claims_from(feed_df: DataFrame) -> DataFrame:
    """Latest state of each claim; columns ``claim_id, event_ts, patient_id, ...``."""
    return scd1(feed_df, CLAIMS)


def dim_patients(spark: SparkSession, root: str) -> DataFrame:
    """Full patient history with validity bounds, versions opened by tracked columns only."""
    return dim_patients_from(read_feed(spark, root, PATIENTS))


def dim_providers(spark: SparkSession, root: str) -> DataFrame:
    """Full provider history with validity bounds, versions opened by tracked columns only."""
    return dim_providers_from(read_feed(spark, root, PROVIDERS))


def _open_versions(feed_df: DataFrame, feed: Feed) -> DataFrame:
    """Latest state of each live key, shaped as the open version that the history has of it."""
    return scd1(feed_df, feed).withColumn("__END_AT", F.lit(None).cast("timestamp"))


def current_patients(spark: SparkSession, root: str) -> DataFrame:
    """Current attributes of every live patient: one aggregation, where the history needs ordered scans."""
    return _open_versions(read_feed(spark, root, PATIENTS), PATIENTS)


def current_providers(spark: SparkSession, root: str) -> DataFrame:
    """Current attributes of every live provider, as :func:`current_patients`."""
    return _open_versions(read_feed(spark, root, PROVIDERS), PROVIDERS)


def fact_claims(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of each claim (upserts overwrite, deletes remove)."""
    return fact_claims_from(read_feed(spark, root, CLAIMS))


def patients_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of each live patient, for consumers that need no history."""
    latest = scd1(read_feed(spark, root, PATIENTS), PATIENTS)
    return latest.select("patient_id", *PATIENTS.payload, "event_ts")


def claims_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated claim event log late events are replayed against, deletes kept."""
    return event_log(read_feed(spark, root, CLAIMS), CLAIMS)


def plan_history_from(feed_df: DataFrame) -> DataFrame:
    """Insurance plan history that opens a version only when the plan changes."""
    hist = scd2(feed_df, PATIENTS, tracked=("insurance_plan",))
    return hist.select("patient_id", "insurance_plan",
                       F.col("__START_AT").alias("valid_from"), F.col("__END_AT").alias("valid_to"),
                       F.col("__END_AT").isNull().alias("is_current"))


def plan_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Plan-only history: ZIP, name or status changes open no version."""
    return plan_history_from(read_feed(spark, root, PATIENTS))


def claim_status_history_from(feed_df: DataFrame) -> DataFrame:
    """Type-2 history of each claim's status, amounts from each version's last event."""
    hist = scd2(feed_df, CLAIMS, tracked=("claim_status",))
    return hist.select("claim_id", "claim_status", "billed_amount", "paid_amount",
                       F.col("__START_AT").alias("valid_from"), F.col("__END_AT").alias("valid_to"),
                       F.col("__END_AT").isNull().alias("is_current"))


def claim_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle of each claim's status as type-2 versions."""
    return claim_status_history_from(read_feed(spark, root, CLAIMS))


def claim_status_transitions_from(feed_df: DataFrame) -> DataFrame:
    """How often claims move from one status to another (no delete between)."""
    moves = changes.transitions(events(feed_df, CLAIMS), ["claim_id"], "event_ts",
                                CLAIMS.payload, ["claim_status"])
    return (moves.groupBy(F.col("from_claim_status").alias("from_status"),
                          F.col("to_claim_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def claim_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of status-to-status moves, such as denied to paid."""
    return claim_status_transitions_from(read_feed(spark, root, CLAIMS))
