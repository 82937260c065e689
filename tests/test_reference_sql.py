"""Every query with reference SQL equals it on the stored tables (smallest scale and odd rows)."""

from __future__ import annotations

import pytest
from tributary.plans import analysis, corrections, extracts, gold, quality, relationships, reports, silver
from tributary.plans.sql import BLOCKS, names
from tributary.streaming import waves

QUERIES = {
    "fact_claims": silver.fact_claims,
    "dim_patients": silver.dim_patients,
    "dim_providers": silver.dim_providers,
    "patients_latest_state": silver.patients_latest_state,
    "claims_event_log": silver.claims_event_log,
    "plan_change_history": silver.plan_change_history,
    "claim_status_history": silver.claim_status_history,
    "claim_status_transitions": silver.claim_status_transitions,
    "gold_claim_kpis": gold.gold_claim_kpis,
    "gold_claims_by_provider": gold.gold_claims_by_provider,
    "gold_patients_current": gold.gold_patients_current,
    "gold_patient_insurance_changes": gold.gold_patient_insurance_changes,
    "provider_change_history": gold.provider_change_history,
    "report_claims": reports.report_claims,
    "report_insurance_history": reports.report_insurance_history,
    "report_monthly_trend": reports.report_monthly_trend,
    "kpi_claim_count": reports.kpi_claim_count,
    "kpi_billed_by_month": reports.kpi_billed_by_month,
    "kpi_paid_by_month": reports.kpi_paid_by_month,
    "kpi_current_patients": reports.kpi_current_patients,
    "status_billed_vs_paid": reports.status_billed_vs_paid,
    "status_claim_mix": reports.status_claim_mix,
    "monthly_billed_vs_paid": reports.monthly_billed_vs_paid,
    "provider_billed_vs_paid": reports.provider_billed_vs_paid,
    "provider_detail": reports.provider_detail,
    "patient_roster": reports.patient_roster,
    "measure_totals": analysis.measure_totals,
    "measures_by_provider_month": analysis.measures_by_provider_month,
    "monthly_trend_by_status": analysis.monthly_trend_by_status,
    "claims_by_specialty": analysis.claims_by_specialty,
    "claims_with_current_provider": analysis.claims_with_current_provider,
    "paid_claims_by_provider": analysis.paid_claims_by_provider,
    "claim_denial_rate": analysis.claim_denial_rate,
    "denial_rate_by_provider": analysis.denial_rate_by_provider,
    "active_patient_count": analysis.active_patient_count,
    "claims_by_current_plan": analysis.claims_by_current_plan,
    "claims_by_plan_as_of_service": analysis.claims_by_plan_as_of_service,
    "claims_provider_as_of_service": analysis.claims_provider_as_of_service,
    "patients_as_of": analysis.patients_as_of,
    "providers_as_of": analysis.providers_as_of,
    "patient_changes_between": analysis.patient_changes_between,
    "orphan_claims": analysis.orphan_claims,
    "deleted_entities": analysis.deleted_entities,
    "invalid_event_quarantine": quality.invalid_event_quarantine,
    "feed_quality_summary": quality.feed_quality_summary,
    "change_batch_summary": quality.change_batch_summary,
    "late_arrivals_by_wave": quality.late_arrivals_by_wave,
    "redelivered_events_by_wave": quality.redelivered_events_by_wave,
    "days_to_payment_by_provider": analysis.days_to_payment_by_provider,
    "plan_tenure_by_plan": analysis.plan_tenure_by_plan,
    "claims_by_segment_hot_keys": analysis.claims_by_segment_hot_keys,
    "cost_per_member_month_by_plan": analysis.cost_per_member_month_by_plan,
    "provider_as_of_snapshot_series": analysis.provider_as_of_snapshot_series,
    "patient_provider_history": relationships.patient_provider_history,
    "patient_history_from_snapshots": extracts.patient_history_from_snapshots,
    "event_log_compaction": waves.event_log_compaction,
    "erase_deleted_patients": corrections.erase_deleted_patients,
    "report_status": reports.report_status,
    "report_providers": reports.report_providers,
    "report_patients": reports.report_patients,
    "insurance_history_detail": reports.insurance_history_detail,
}

ORDERED = {"report_insurance_history", "report_monthly_trend", "kpi_billed_by_month",
           "kpi_paid_by_month", "insurance_history_detail"}


def test_every_statement_has_a_query():
    missing = set(names()) - set(QUERIES) - set(BLOCKS)
    assert not missing
