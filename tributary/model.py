"""The claims model: the three change feeds, their keys, payloads and tracked columns.

Every feed row is a flat change event: ``op`` (``c``/``u``/``d``), ``event_ts``
(the sequence of a key's events), the business key and a full row image.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """One change feed and how it folds into silver."""

    entity: str            # landing folder and entity label
    table: str             # typed feed table name
    key: str               # business key column
    payload: tuple         # columns after the key, in table order
    hints: str             # DDL of the hinted bronze columns, in table order
    tracked: tuple = ()    # type-2 columns that open a new version
    seq: str = "event_ts"  # sequence column

    @property
    def hinted_columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in self.hints.split(",")]


PATIENTS = Feed(
    entity="patients",
    table="patients_cdc",
    key="patient_id",
    payload=("first_name", "last_name", "gender", "zip_code", "insurance_plan", "status"),
    hints=("op string, event_ts timestamp, patient_id string, first_name string, last_name string, "
           "gender string, zip_code string, insurance_plan string, status string"),
    tracked=("first_name", "last_name", "zip_code", "insurance_plan", "status"),
)

PROVIDERS = Feed(
    entity="providers",
    table="providers_cdc",
    key="provider_id",
    payload=("npi", "full_name", "specialty", "facility", "status"),
    hints=("op string, event_ts timestamp, provider_id string, npi string, full_name string, "
           "specialty string, facility string, status string"),
    tracked=("full_name", "specialty", "facility", "status"),
)

CLAIMS = Feed(
    entity="claims",
    table="claims_cdc",
    key="claim_id",
    payload=("patient_id", "provider_id", "service_date", "icd10_primary", "cpt_primary",
             "billed_amount", "paid_amount", "claim_status"),
    hints=("op string, event_ts timestamp, claim_id string, patient_id string, provider_id string, "
           "service_date date, icd10_primary string, cpt_primary string, billed_amount double, "
           "paid_amount double, claim_status string"),
)

FEEDS = (PATIENTS, PROVIDERS, CLAIMS)
FEEDS_BY_ENTITY = {feed.entity: feed for feed in FEEDS}
