"""Report datasets and the queries behind the report's widgets.

Datasets are projections of silver and gold tables; widgets either project a
dataset (one row per source row) or evaluate named measures at a grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import measures
from tributary.functions.scalars import money, month_start
from tributary.plans import gold, silver

CLAIM_COLUMNS = ("claim_id", "patient_id", "provider_id", "service_date", "event_ts",
                 "icd10_primary", "cpt_primary", "claim_status", "billed_amount", "paid_amount")


def claims_dataset(fact: DataFrame) -> DataFrame:
    return fact.select(*CLAIM_COLUMNS)


def monthly_trend_from(fact: DataFrame) -> DataFrame:
    """Claims and rounded totals per service month, ascending (the null month first)."""
    return (fact.groupBy(month_start("service_date").alias("service_month"))
            .agg(F.count(F.lit(1)).alias("claims"),
                 money(F.sum("billed_amount")).alias("billed"),
                 money(F.sum("paid_amount")).alias("paid"))
            .orderBy("service_month"))


def amount_by_month(fact: DataFrame, measure_name: str) -> DataFrame:
    """One measure, unrounded, per service month, ascending (the null month first)."""
    return (measures.evaluate_by(fact, [month_start("service_date").alias("month")], [measure_name])
            .orderBy("month"))


def insurance_history_from(dim_patients: DataFrame) -> DataFrame:
    return (gold.patient_insurance_changes_from(dim_patients)
            .orderBy("patient_id", "valid_from"))


# Datasets ------------------------------------------------------------------

def report_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claim detail behind the claim measures."""
    return claims_dataset(silver.fact_claims(spark, root))


def report_status(spark: SparkSession, root: str) -> DataFrame:
    """Status KPIs."""
    return gold.gold_claim_kpis(spark, root)


def report_providers(spark: SparkSession, root: str) -> DataFrame:
    """Provider totals."""
    return gold.gold_claims_by_provider(spark, root)


def report_patients(spark: SparkSession, root: str) -> DataFrame:
    """Current patients."""
    return gold.gold_patients_current(spark, root)


def report_insurance_history(spark: SparkSession, root: str) -> DataFrame:
    """Insurance history ordered by patient, then start of validity."""
    return insurance_history_from(silver.dim_patients(spark, root))


def report_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Claims and rounded totals per service month, ascending."""
    return monthly_trend_from(silver.fact_claims(spark, root))


# Widgets -------------------------------------------------------------------

def kpi_claim_count(spark: SparkSession, root: str) -> DataFrame:
    """Counter: number of claims."""
    return measures.evaluate(silver.fact_claims(spark, root), ["Claim Count"])


def kpi_billed_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Line: unrounded billed total per service month."""
    return amount_by_month(silver.fact_claims(spark, root), "Total Billed")


def kpi_paid_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Line: unrounded paid total per service month."""
    return amount_by_month(silver.fact_claims(spark, root), "Total Paid")


def kpi_current_patients(spark: SparkSession, root: str) -> DataFrame:
    """Counter labelled Active Patients: current patients whatever their status."""
    return (measures.evaluate(silver.current_patients(spark, root), ["Active Patients"])
            .withColumnRenamed("active_patients", "patients"))


def status_billed_vs_paid(spark: SparkSession, root: str) -> DataFrame:
    """Bar: billed and paid totals per status."""
    return report_status(spark, root).select("claim_status", "total_billed", "total_paid")


def status_claim_mix(spark: SparkSession, root: str) -> DataFrame:
    """Pie: claim counts per status."""
    return report_status(spark, root).select("claim_status", "claim_count")


def monthly_billed_vs_paid(spark: SparkSession, root: str) -> DataFrame:
    """Line: rounded billed and paid per service month."""
    return report_monthly_trend(spark, root).select("service_month", "billed", "paid")


def provider_billed_vs_paid(spark: SparkSession, root: str) -> DataFrame:
    """Bar: billed and paid per provider by name; namesakes stay separate rows."""
    return report_providers(spark, root).select("full_name", "total_billed", "total_paid")


def provider_detail(spark: SparkSession, root: str) -> DataFrame:
    """Table: provider listing without the provider id."""
    return report_providers(spark, root).select(
        "full_name", "specialty", "facility", "claim_count", "total_billed", "total_paid")


def patient_roster(spark: SparkSession, root: str) -> DataFrame:
    """Table: current patient listing without gender."""
    return report_patients(spark, root).select(
        "patient_id", "first_name", "last_name", "zip_code", "insurance_plan", "status", "valid_from")


def insurance_history_detail(spark: SparkSession, root: str) -> DataFrame:
    """Table: plan and ZIP history listing, in the dataset's order."""
    return report_insurance_history(spark, root)
