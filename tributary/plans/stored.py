"""Jobs that store their result as a table of its own and return the stored table.

The builders in the other modules stay lazy, so that a job that only passes
through one of these tables plans it as part of its own query and writes nothing.
Every run writes a new folder below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.plans import gold, quality, silver
from tributary.session import scratch_dir
from tributary.sources.tables import store


def _stored(rows: DataFrame, name: str) -> DataFrame:
    return store(rows, scratch_dir(rows.sparkSession, name))


def fact_claims(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of each claim."""
    return _stored(silver.fact_claims(spark, root), "fact_claims")


def dim_patients(spark: SparkSession, root: str) -> DataFrame:
    """Full patient history."""
    return _stored(silver.dim_patients(spark, root), "dim_patients")


def dim_providers(spark: SparkSession, root: str) -> DataFrame:
    """Full provider history."""
    return _stored(silver.dim_providers(spark, root), "dim_providers")


def claims_event_log(spark: SparkSession, root: str) -> DataFrame:
    """One event per claim and sequence, deletes kept, to replay late events against."""
    return _stored(silver.claims_event_log(spark, root), "claims_event_log")


def gold_claim_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Volume and totals per claim status."""
    return _stored(gold.gold_claim_kpis(spark, root), "gold_claim_kpis")


def gold_claims_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Claim totals per provider with current labels."""
    return _stored(gold.gold_claims_by_provider(spark, root), "gold_claims_by_provider")


def gold_patients_current(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every live patient."""
    return _stored(gold.gold_patients_current(spark, root), "gold_patients_current")


def gold_patient_insurance_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every patient version with plan, ZIP and validity."""
    return _stored(gold.gold_patient_insurance_changes(spark, root), "gold_patient_insurance_changes")


def invalid_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Events without key or sequence, which never reach silver."""
    return _stored(quality.invalid_event_quarantine(spark, root), "invalid_event_quarantine")
