"""Analytics over silver: measures at other grains, rates, point-in-time views, checks.

These answer the questions the gold comments promise (denial rates, paid-only
rollups, point-in-time analytics, plan-only history) and a few a data team asks
next (orphaned references, tombstones, approximate distinct counts).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions import measures
from tributary.functions.scalars import money, month_start, safe_ratio, start_of_day
from tributary.model import FEEDS
from tributary.operators import changes
from tributary.operators.changes import current_versions, versions_valid_at
from tributary.operators.joins import join_current, join_valid_at
from tributary.plans import gold, silver
from tributary.sources.tables import read_feed

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=UTC)
DEFAULT_CHANGES_FROM = dt.datetime(2024, 1, 1, tzinfo=UTC)
DEFAULT_CHANGES_TO = dt.datetime(2024, 7, 1, tzinfo=UTC)

#: Months that calendar-driven reports cover unless told otherwise, both included.
FIRST_MONTH, LAST_MONTH = dt.date(2023, 1, 1), dt.date(2024, 12, 1)

PATIENT_ATTRIBUTES = ("first_name", "last_name", "gender", "zip_code", "insurance_plan", "status")
PROVIDER_ATTRIBUTES = ("npi", "full_name", "specialty", "facility", "status")


def _instant(value: dt.datetime):
    return F.lit(value.astimezone(UTC)).cast("timestamp")


# Measures at other grains ----------------------------------------------------

def measure_totals_from(fact: DataFrame, patients_current: DataFrame) -> DataFrame:
    """The four report measures in one row, from one aggregation over both datasets."""
    claims = fact.select("claim_id", "billed_amount", "paid_amount",
                         F.lit(None).cast("string").alias("patient_id"))
    patients = patients_current.select(
        F.lit(None).cast("string").alias("claim_id"), F.lit(None).cast("double").alias("billed_amount"),
        F.lit(None).cast("double").alias("paid_amount"), "patient_id")
    return measures.evaluate(claims.unionByName(patients),
                             ["Claim Count", "Total Billed", "Total Paid", "Active Patients"])


def measure_totals(spark: SparkSession, root: str) -> DataFrame:
    return measure_totals_from(silver.fact_claims(spark, root), silver.current_patients(spark, root))


def measures_by_provider_month(spark: SparkSession, root: str) -> DataFrame:
    """Claim measures per provider and service month; the hot provider stays one group per month."""
    return measures.evaluate_by(
        silver.fact_claims(spark, root),
        ["provider_id", month_start("service_date").alias("service_month")],
        ["Claim Count", "Total Billed", "Total Paid"])


def monthly_trend_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Claims and rounded totals per service month and status."""
    fact = silver.fact_claims(spark, root)
    return (fact.groupBy(month_start("service_date").alias("service_month"), "claim_status")
            .agg(F.count(F.lit(1)).alias("claims"),
                 money(F.sum("billed_amount")).alias("billed"),
                 money(F.sum("paid_amount")).alias("paid")))


# Provider rollups ------------------------------------------------------------

def claims_by_specialty_from(fact: DataFrame, dim_providers: DataFrame) -> DataFrame:
    """Claims per current specialty: totalled per provider first, then labelled and rolled up."""
    per_provider = gold.provider_totals(fact)
    current = current_versions(dim_providers).select("provider_id", "specialty")
    return (per_provider.join(current, "provider_id", "left")
            .groupBy("specialty")
            .agg(F.sum("claim_count").alias("claim_count"),
                 money(F.sum("total_billed")).alias("total_billed"),
                 money(F.sum("total_paid")).alias("total_paid")))


def claims_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    return claims_by_specialty_from(silver.fact_claims(spark, root), silver.current_providers(spark, root))


def claims_with_current_provider(spark: SparkSession, root: str) -> DataFrame:
    """Every claim with its provider's current labels (null for null/unknown/deleted providers)."""
    return join_current(silver.fact_claims(spark, root), silver.current_providers(spark, root),
                        "provider_id", list(gold.PROVIDER_LABELS))


def paid_claims_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """The provider rollup over paid claims only (status exactly 'paid')."""
    fact = silver.fact_claims(spark, root).filter(F.col("claim_status") == "paid")
    return gold.claims_by_provider_from(fact, silver.current_providers(spark, root))


def claim_denial_rate(spark: SparkSession, root: str) -> DataFrame:
    """Denied claims over all claims (status exactly 'denied'); null when there are none."""
    fact = silver.fact_claims(spark, root)
    out = fact.agg(F.count(F.lit(1)).alias("claims"),
                   F.count(F.when(F.col("claim_status") == "denied", 1)).alias("denied_claims"))
    return out.withColumn("denial_rate", safe_ratio(F.col("denied_claims"), F.col("claims")))


def denial_rate_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Denial rate per provider, to spot providers whose claims are often denied."""
    fact = silver.fact_claims(spark, root)
    out = fact.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count(F.when(F.col("claim_status") == "denied", 1)).alias("denied_claims"))
    return out.withColumn("denial_rate", safe_ratio(F.col("denied_claims"), F.col("claims")))


def claims_by_segment_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Claims per provider and service month, with the shares and ranks that show which are hot.

    Providers are ranked through the distinct volumes they have: n claims give at
    most about the square root of 2n different volumes, so the one ordered scan
    over all of them stays small however many providers there are.
    """
    months = silver.fact_claims(spark, root).groupBy("provider_id", month_start("service_date").alias("service_month")).agg(
        F.count(F.lit(1)).alias("claim_count"))
    provider = Window.partitionBy("provider_id")
    months = months.select(
        "*", F.sum("claim_count").over(provider).alias("provider_claims"),
        (F.row_number().over(provider.orderBy("service_month")) == 1).cast("long").alias("_providers"))
    volumes = months.groupBy("provider_claims").agg(F.sum("_providers").alias("_providers"))
    hotter = Window.orderBy(F.desc("provider_claims")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = volumes.select(
        "provider_claims", (F.coalesce(F.sum("_providers").over(hotter), F.lit(0)) + 1).cast("int").alias("provider_rank"),
        F.sum(F.col("provider_claims") * F.col("_providers")).over(everything).alias("_all"))
    return months.join(ranked, "provider_claims").select(
        "provider_id", "service_month", "claim_count", "provider_claims",
        (F.col("claim_count") / F.col("provider_claims")).alias("month_share"),
        (F.col("provider_claims") / F.col("_all")).alias("provider_share"), "provider_rank")


def active_patient_count(spark: SparkSession, root: str) -> DataFrame:
    """Current patients whose status is exactly 'active'."""
    current = silver.current_patients(spark, root)
    return current.agg(F.count(F.when(F.col("status") == "active", 1)).alias("active_patients"))


def approx_distinct_patients_by_provider(spark: SparkSession, root: str, log_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct patients per provider, with a standard error of 0.8 % for 2^14 registers.

    Sketches are built map-side and merged after the shuffle, so the hot
    provider costs one small sketch per task instead of a distinct set.  A
    sketch takes room for the patients it has seen, up to its registers, so
    the many small providers take little.
    """
    patient = F.concat(F.lit("="), "patient_id")  # sketches pass over empty text
    return silver.fact_claims(spark, root).groupBy("provider_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(patient, log_registers)).alias("patients"))


def approx_billed_quantiles_by_status(spark: SparkSession, root: str,
                                      accuracy: int = 1000) -> DataFrame:
    """Approximate p50/p90/p99 of billed amount per status (rank error about 1/accuracy)."""
    fact = silver.fact_claims(spark, root).filter(F.col("billed_amount").isNotNull())
    q = F.percentile_approx("billed_amount", [0.5, 0.9, 0.99], accuracy)
    return (fact.groupBy("claim_status").agg(q.alias("_q"))
            .select("claim_status", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# Patient edge -----------------------------------------------------------------

def claims_by_current_plan(spark: SparkSession, root: str) -> DataFrame:
    """Claims per the patient's current plan; totalled per patient before the join."""
    fact = silver.fact_claims(spark, root)
    per_patient = fact.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("billed_amount").alias("b"), F.sum("paid_amount").alias("p"))
    current = current_versions(silver.current_patients(spark, root)).select("patient_id", "insurance_plan")
    return (per_patient.join(current, "patient_id", "left").groupBy("insurance_plan")
            .agg(F.sum("n").alias("claim_count"), money(F.sum("b")).alias("total_billed"),
                 money(F.sum("p")).alias("total_paid")))


def claims_by_plan_as_of_service(spark: SparkSession, root: str) -> DataFrame:
    """Claims per the plan the patient held on the service date (00:00 UTC)."""
    fact = silver.fact_claims(spark, root)
    per_day = fact.groupBy("patient_id", "service_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("billed_amount").alias("b"), F.sum("paid_amount").alias("p"))
    labelled = join_valid_at(per_day, silver.dim_patients(spark, root), "patient_id",
                             start_of_day("service_date"), ["insurance_plan"])
    return (labelled.groupBy("insurance_plan")
            .agg(F.sum("n").alias("claim_count"), money(F.sum("b")).alias("total_billed"),
                 money(F.sum("p")).alias("total_paid")))


def claims_provider_as_of_service(spark: SparkSession, root: str) -> DataFrame:
    """Each claim with the provider version valid on its service date."""
    fact = silver.fact_claims(spark, root).select("claim_id", "provider_id", "service_date")
    return join_valid_at(fact, silver.dim_providers(spark, root), "provider_id",
                         start_of_day("service_date"), list(gold.PROVIDER_LABELS))


def cost_per_member_month_by_plan(spark: SparkSession, root: str, first_month: dt.date = FIRST_MONTH,
                                  last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Paid cost per member for each insurance plan and month.

    Members hold the plan when the month closes; a claim counts in its service
    month, under the plan its patient then holds.  Claims are totalled per
    patient and month before they meet the history.
    """
    history = silver.dim_patients(spark, root)
    members = (changes.versions_at_month_ends(history, first_month, last_month, "service_month")
               .groupBy("service_month", "insurance_plan").agg(F.count(F.lit(1)).alias("members"))
               .withColumns({"claim_count": F.lit(0).cast("long"), "total_paid": F.lit(0.0)}))
    per_patient = silver.fact_claims(spark, root).groupBy("patient_id", F.trunc("service_date", "month").alias("service_month")).agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum("paid_amount").alias("total_paid"))
    month_closes = F.unix_micros(start_of_day(F.add_months("service_month", 1)))
    claims = (join_valid_at(per_patient, history, "patient_id", F.timestamp_micros(month_closes - 1), ["insurance_plan"])
              .select("service_month", "insurance_plan", F.lit(0).cast("long").alias("members"), "claim_count", "total_paid"))
    totals = members.unionByName(claims).groupBy("service_month", "insurance_plan").agg(
        F.sum("members").alias("members"), F.sum("claim_count").alias("claim_count"),
        F.coalesce(F.sum("total_paid"), F.lit(0.0)).alias("total_paid"))
    return totals.withColumn("paid_per_member", safe_ratio(F.col("total_paid"), F.col("members")))


# Point in time --------------------------------------------------------------

def patients_as_of_from(dim_patients: DataFrame, as_of: dt.datetime) -> DataFrame:
    return versions_valid_at(dim_patients, _instant(as_of)).select("patient_id", *PATIENT_ATTRIBUTES)


def patients_as_of(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All patients as they stood at ``as_of``."""
    return patients_as_of_from(silver.dim_patients(spark, root), as_of)


def providers_as_of(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All providers as they stood at ``as_of``."""
    dim = silver.dim_providers(spark, root)
    return versions_valid_at(dim, _instant(as_of)).select("provider_id", *PROVIDER_ATTRIBUTES)


def provider_as_of_snapshot_series(spark: SparkSession, root: str, first_month: dt.date = FIRST_MONTH,
                                   last_month: dt.date = LAST_MONTH) -> DataFrame:
    """All providers as they stood at the end of every month."""
    series = changes.versions_at_month_ends(silver.dim_providers(spark, root), first_month, last_month)
    return series.select(F.last_day("month").alias("month_end"), "provider_id", *PROVIDER_ATTRIBUTES)


def patient_changes_between_from(dim_patients: DataFrame, t1: dt.datetime,
                                 t2: dt.datetime) -> DataFrame:
    """Patients added, removed or changed between two instants (two snapshots, one outer join)."""
    before = patients_as_of_from(dim_patients, t1).select(
        "patient_id", F.struct(*PATIENT_ATTRIBUTES).alias("_a"))
    after = patients_as_of_from(dim_patients, t2).select(
        "patient_id", F.struct(*PATIENT_ATTRIBUTES).alias("_b"))
    both = before.join(after, "patient_id", "full_outer")
    change = (F.when(F.col("_a").isNull(), "added").when(F.col("_b").isNull(), "removed")
              .when(~F.col("_a").eqNullSafe(F.col("_b")), "changed"))
    return both.select("patient_id", change.alias("change")).filter(F.col("change").isNotNull())


def patient_changes_between(spark: SparkSession, root: str, t1: dt.datetime = DEFAULT_CHANGES_FROM,
                            t2: dt.datetime = DEFAULT_CHANGES_TO) -> DataFrame:
    return patient_changes_between_from(silver.dim_patients(spark, root), t1, t2)


# Referential and lifecycle checks ----------------------------------------------

def orphan_claims(spark: SparkSession, root: str) -> DataFrame:
    """Live claims whose patient or provider has no current dimension row."""
    fact = silver.fact_claims(spark, root).select("claim_id", "patient_id", "provider_id")
    patients = current_versions(silver.current_patients(spark, root)).select(
        "patient_id", F.lit(True).alias("_has_patient"))
    providers = current_versions(silver.current_providers(spark, root)).select(
        "provider_id", F.lit(True).alias("_has_provider"))
    flagged = (fact.join(patients, "patient_id", "left").join(providers, "provider_id", "left")
               .select("claim_id", "patient_id", "provider_id",
                       F.col("_has_patient").isNull().alias("missing_patient"),
                       F.col("_has_provider").isNull().alias("missing_provider")))
    return flagged.filter(F.col("missing_patient") | F.col("missing_provider"))


def deleted_entities(spark: SparkSession, root: str) -> DataFrame:
    """Tombstones: keys of every feed whose winning latest event is a delete."""
    parts = []
    for feed in FEEDS:
        ev = silver.events(read_feed(spark, root, feed), feed)
        latest = changes.latest_state(ev, [feed.key], feed.seq, feed.payload, keep_deletes=True)
        parts.append(latest.filter(F.col(changes.DELETE)).select(
            F.lit(feed.entity).alias("entity"), F.col(feed.key).alias("entity_key"),
            F.col(feed.seq).alias("deleted_at")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out



# Lifecycle -----------------------------------------------------------------------

SECONDS_PER_DAY = 86_400.0


def _days_between(start, end):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(SECONDS_PER_DAY * 1_000_000)


def days_to_payment_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """How long live claims took from their first event to their first 'paid' status, per provider.

    Built from the claim status history (segmented, so a claim with a long
    history is no hot spot); each claim is reduced to two instants before it
    meets fact_claims, one row per claim on both sides.  Claims never paid
    count in ``claims`` but not in the day figures.
    """
    hist = silver.claim_status_history(spark, root)
    per_claim = hist.groupBy("claim_id").agg(
        F.min("valid_from").alias("_opened"),
        F.min(F.when(F.col("claim_status") == "paid", F.col("valid_from"))).alias("_paid"))
    fact = silver.fact_claims(spark, root).select("claim_id", "provider_id")
    days = _days_between(F.col("_opened"), F.col("_paid"))
    return (fact.join(per_claim, "claim_id", "left").groupBy("provider_id")
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.count("_paid").alias("paid_claims"),
                 F.avg(days).alias("avg_days_to_payment"),
                 F.max(days).alias("max_days_to_payment")))


def plan_tenure_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per insurance plan: current members, ended plan spells and their mean length in days."""
    hist = silver.plan_change_history(spark, root)
    closed = F.col("valid_to").isNotNull()
    return hist.groupBy("insurance_plan").agg(
        F.count(F.when(~closed, 1)).alias("current_members"),
        F.count(F.when(closed, 1)).alias("ended_spells"),
        F.avg(F.when(closed, _days_between(F.col("valid_from"), F.col("valid_to"))))
         .alias("avg_ended_spell_days"))
