"""Named measures: aggregates defined once and evaluated at any grain.

A measure is an aggregate column over a dataset.  ``evaluate`` computes measures
over a whole dataset (one row), ``evaluate_by`` at the grain of some dimension
expressions; both are a single ``agg`` with a map-side partial step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The report's measures: display name -> (output column, aggregate).
MEASURES: Mapping[str, tuple[str, Callable[[], Column]]] = {
    "Claim Count": ("claim_count", lambda: F.count("claim_id")),
    "Total Billed": ("total_billed", lambda: F.sum("billed_amount")),
    "Total Paid": ("total_paid", lambda: F.sum("paid_amount")),
    "Active Patients": ("active_patients", lambda: F.count("patient_id")),
}


def measure(name: str) -> Column:
    """The aggregate column of a named measure, aliased to its output name."""
    column, build = MEASURES[name]
    return build().alias(column)


def evaluate(dataset: DataFrame, names: Sequence[str]) -> DataFrame:
    """Measures over a whole dataset: one row (counts 0, sums null when empty)."""
    return dataset.agg(*[measure(n) for n in names])


def evaluate_by(dataset: DataFrame, dims: Sequence[Column | str], names: Sequence[str]) -> DataFrame:
    """Measures grouped by dimension expressions; a null dimension is its own group."""
    return dataset.groupBy(*dims).agg(*[measure(n) for n in names])
