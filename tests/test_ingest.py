"""JSON-lines ingest: hinted types, rescued values, rejects, drift and the landing round trip."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from tributary.session import scratch_dir
from tributary.streaming.refresh import Lakehouse

# Made-up landing lines: a clean claim, a "n/a" amount, an impossible timestamp,
# an unhinted nested field, a truncated line, a JSON array and a missing key.
LINES = [
    '{"op": "c", "event_ts": "2022-11-08T06:45:30.250Z", "claim_id": "CLM1", "patient_id": "P1", '
    '"provider_id": "DR1", "service_date": "2022-11-02", "icd10_primary": "S93", '
    '"cpt_primary": "29540", "billed_amount": 61.75, "paid_amount": 48, "claim_status": " Paid "}',
    '{"op": "u", "event_ts": "2024-02-02T00:00:00.000Z", "claim_id": "CLM1", "billed_amount": "n/a"}',
    '{"op": "u", "event_ts": "2024-13-45T25:61:00.000Z", "claim_id": "CLM2"}',
    '{"op": "c", "event_ts": "2024-02-03T00:00:00.000Z", "claim_id": "CLM3", '
    '"payer_ref": {"id": 7, "tags": ["a"]}, "zip": "02134"}',
    '{"op": "c", "event_ts": "2024-02-0',
    '[1, 2, 3]',
    '{"op": "c", "event_ts": "2024-02-04T00:00:00.000Z", "claim_id": null}',
]


def _lines(spark):
    rows = [(i + 1, "claims", "claims/wave01_x.json", 1, i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(
        rows, "line_id long, entity string, file_name string, wave int, line_no int, line string")


def test_fields_that_differ_in_case_do_not_stop_the_stream(spark, tmp_path):
    folder = tmp_path / "landing" / "claims"
    folder.mkdir(parents=True)
    # made up
    (folder / "a.json").write_text('{"claim_id": "K1", "Claim_ID": "K2", "extra": 1}\n{"Claim_ID": "K3", "EXTRA": 2}\n')
    lake = Lakehouse(spark, str(tmp_path / "lake"), str(tmp_path / "landing"))
    lake.run_bronze()
    lake.run_bronze()
    rows = lake.read("bronze_claims_cdc").collect()
    assert sorted(str(r.claim_id) for r in rows) == ["K1", "None"]
    assert all("Claim_ID" in r["_rescued_data"] for r in rows)


def test_refresh_with_one_entity_landed_then_another(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"), str(tmp_path / "landing"))
    patients = tmp_path / "landing" / "patients"
    patients.mkdir(parents=True)
    # made up; the second field has a dot in its name
    (patients / "a.json").write_text('{"op": "c", "event_ts": "2023-05-05T10:00:00Z", "patient_id": "P9", "src.id": 4}\n')
    lake.run()
    counts = {r.table_name: r.row_count for r in lake.counts().collect()}
    assert counts["dim_patients"] == counts["bronze_patients_cdc"] == 1 and counts["fact_claims"] == 0 and len(counts) == 10
    assert "src.id" in lake.read("bronze_patients_cdc").columns
    (tmp_path / "landing" / "claims").mkdir(exist_ok=True)
    (tmp_path / "landing" / "claims" / "a.json").write_text('{"op": "c", "event_ts": "2023-05-06T10:00:00Z", "claim_id": "K9"}\n{"op": "u"}\n')
    assert lake.read("quarantined_events").count() == 0
    lake.run()
    refused = [(r.entity, r.op, r.entity_key, r.reason) for r in lake.read("quarantined_events").collect()]
    assert refused == [("claims", "u", None, "missing_both")]
    counts = {r.table_name: r.row_count for r in lake.counts().collect()}
    assert counts["dim_patients"] == counts["fact_claims"] == 1
