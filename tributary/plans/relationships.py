"""Questions about who treats whom: joint histories, and patients treated in any range of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.scalars import month_start
from tributary.operators.joins import join_current
from tributary.operators.timelines import History, common_periods
from tributary.plans import silver
from tributary.session import scratch_dir
from tributary.sources.tables import store

#: Sketches have 2^14 registers: a standard error of 0.8 %.  Small sets are kept as they are and take little room.
SKETCH_SIZE = 14


def patient_provider_history(spark: SparkSession, root: str) -> DataFrame:
    """Plan, ZIP, specialty and facility as they stood together at any instant, for each patient and provider with claims."""
    pairs = silver.fact_claims(spark, root).select("patient_id", "provider_id").dropna().distinct()
    return common_periods(pairs, [History(silver.dim_patients(spark, root), "patient_id", ["insurance_plan", "zip_code"]),
                                  History(silver.dim_providers(spark, root), "provider_id", ["specialty", "facility"])])


def monthly_patient_sketches(claims: DataFrame) -> DataFrame:
    """One small summary of the patients of each ``specialty`` and service month, which can be merged with others.

    Claims without patient or service date do not count.  New months can be
    appended to the stored summaries without reading older claims.
    """
    counted = claims.where("patient_id IS NOT NULL AND service_date IS NOT NULL")
    return (counted.groupBy("specialty", month_start("service_date").cast("date").alias("month"))
            .agg(F.hll_sketch_agg("patient_id", SKETCH_SIZE).alias("patients")))


def patients_by_month_range(sketches: DataFrame) -> DataFrame:
    """Distinct patients per specialty for every pair of months, from the summaries alone.

    Ranges from the same month grow by one month at a time, so each takes one
    merge.  Ranges in which a specialty has no patient give no row.  Only the
    distinct calendar months come to the driver.
    """
    months = sorted(r.month for r in sketches.select("month").distinct().collect())
    if not months:
        return sketches.selectExpr("specialty", "month AS first_month", "month AS last_month", "0L AS patients")
    every = F.array(*[F.lit(m) for m in months])
    grid = sketches.select(F.col("specialty").alias("_specialty")).distinct().select("_specialty", F.explode(every).alias("last_month"))
    filled = grid.join(sketches, F.col("_specialty").eqNullSafe(F.col("specialty")) & (F.col("last_month") == F.col("month")), "left")
    ranges = filled.select(F.col("_specialty").alias("specialty"), "last_month", "patients",
                           F.explode(F.filter(every, lambda m: m <= F.col("last_month"))).alias("first_month"))
    so_far = Window.partitionBy("specialty", "first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = ranges.withColumn("patients", F.hll_sketch_estimate(F.hll_union_agg("patients").over(so_far)))
    return merged.where("patients > 0").select("specialty", "first_month", "last_month", "patients")


def distinct_patients_by_month_range(spark: SparkSession, root: str) -> DataFrame:
    """Patients treated per current specialty of their provider in any range of service months."""
    claims = silver.fact_claims(spark, root).select("patient_id", "provider_id", "service_date")
    labelled = join_current(claims, silver.current_providers(spark, root), "provider_id", ["specialty"])
    return patients_by_month_range(store(monthly_patient_sketches(labelled), f"{scratch_dir(spark, 'patient-sketches')}/months"))
