"""Patient history kept from monthly full extracts instead of change events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.model import PATIENTS
from tributary.operators.extracts import next_versions
from tributary.plans import stored
from tributary.plans.analysis import patients_as_of_from
from tributary.session import scratch_dir

FIRST_EXTRACT, LAST_EXTRACT = dt.date(2023, 2, 1), dt.date(2025, 1, 1)


def first_days(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """The first instant (UTC) of every month between two months, both included."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.datetime(m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc) for m in months]


def patient_history_from_snapshots(spark: SparkSession, root: str, first: dt.date = FIRST_EXTRACT,
                                   last: dt.date = LAST_EXTRACT) -> DataFrame:
    """Patient versions as monthly extracts show them; what is undone between two extracts leaves no trace.

    The extracts are the patients as they stood at the first of each month.
    Each is joined to the versions that are open, and what it closes or leaves
    open is stored as a folder of its own.
    """
    patients = stored.dim_patients(spark, root)
    others = [c for c in PATIENTS.payload if c not in PATIENTS.tracked]
    folder = scratch_dir(spark, "patient_extracts")
    paths: list[str] = []
    versions = patients.where("false")
    for taken in first_days(first, last):
        extract = patients_as_of_from(patients, taken)
        paths.append(f"{folder}/{taken:%Y-%m}")
        next_versions(versions, extract, [PATIENTS.key], PATIENTS.tracked, others, F.lit(taken)).write.parquet(paths[-1])
        versions = spark.read.parquet(paths[-1]).where("__END_AT IS NULL")
    closed = spark.read.parquet(*paths).where("__END_AT IS NOT NULL")
    return closed.unionByName(versions).select(PATIENTS.key, *PATIENTS.payload, "__START_AT", "__END_AT")
