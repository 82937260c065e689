"""Gold tables of the claims model: KPIs, provider rollup, current patients, plan history.

Builders take silver DataFrames; ``*`` jobs of ``(spark, root)`` build silver
from the typed feeds of a data root first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.scalars import is_current, money
from tributary.operators.changes import current_versions
from tributary.plans import silver

PROVIDER_LABELS = ("full_name", "specialty", "facility")


def claim_kpis_from(fact: DataFrame) -> DataFrame:
    """Volume and rounded billed/paid totals per claim status (exact text, null its own group)."""
    return fact.groupBy("claim_status").agg(
        F.count(F.lit(1)).alias("claim_count"),
        money(F.sum("billed_amount")).alias("total_billed"),
        money(F.sum("paid_amount")).alias("total_paid"),
        money(F.avg("billed_amount")).alias("avg_billed"),
    )


def provider_totals(fact: DataFrame) -> DataFrame:
    """Unrounded per-provider totals; the map-side partial step absorbs a hot provider."""
    return fact.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
    )


def claims_by_provider_from(fact: DataFrame, dim_providers: DataFrame) -> DataFrame:
    """Claims of every status per provider, labelled with the provider's current attributes.

    Claims are totalled per provider before the join, so the join sees one row
    per provider on each side however skewed the claims are; a null, unknown or
    deleted provider keeps null labels.
    """
    current = current_versions(dim_providers).select("provider_id", *PROVIDER_LABELS)
    totals = provider_totals(fact).join(current, "provider_id", "left")
    return totals.select("provider_id", *PROVIDER_LABELS, "claim_count",
                         money("total_billed").alias("total_billed"),
                         money("total_paid").alias("total_paid"))


def patients_current_from(dim_patients: DataFrame) -> DataFrame:
    """The open version of every live patient, with the time it became valid."""
    return current_versions(dim_patients).select(
        "patient_id", "first_name", "last_name", "gender", "zip_code", "insurance_plan", "status",
        F.col("__START_AT").alias("valid_from"))


def patient_insurance_changes_from(dim_patients: DataFrame) -> DataFrame:
    """Every patient version with plan, ZIP and validity."""
    return dim_patients.select(
        "patient_id", "insurance_plan", "zip_code",
        F.col("__START_AT").alias("valid_from"), F.col("__END_AT").alias("valid_to"),
        is_current("__END_AT").alias("is_current"))


def provider_change_history_from(dim_providers: DataFrame) -> DataFrame:
    """Every provider version with its attributes and validity."""
    return dim_providers.select(
        "provider_id", "npi", "full_name", "specialty", "facility", "status",
        F.col("__START_AT").alias("valid_from"), F.col("__END_AT").alias("valid_to"),
        is_current("__END_AT").alias("is_current"))


def gold_claim_kpis(spark: SparkSession, root: str) -> DataFrame:
    return claim_kpis_from(silver.fact_claims(spark, root))


def gold_claims_by_provider(spark: SparkSession, root: str) -> DataFrame:
    return claims_by_provider_from(silver.fact_claims(spark, root), silver.current_providers(spark, root))


def gold_patients_current(spark: SparkSession, root: str) -> DataFrame:
    return patients_current_from(silver.dim_patients(spark, root))


def gold_patient_insurance_changes(spark: SparkSession, root: str) -> DataFrame:
    return patient_insurance_changes_from(silver.dim_patients(spark, root))


def provider_change_history(spark: SparkSession, root: str) -> DataFrame:
    return provider_change_history_from(silver.dim_providers(spark, root))
