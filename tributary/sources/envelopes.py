"""Database change envelopes flattened into the flat change events the jobs read.

Change-capture tools emit one envelope per row change: the operation, the row
image ``before`` and ``after`` the change, and the source position (commit time,
log sequence number).  The jobs read flat events instead: ``op``, ``event_ts``
and one row image.  A delete's image is its ``before`` (what was deleted), any
other change's is its ``after``; each falls back to the other image when a tool
sends only that.  The commit time becomes ``event_ts`` (microseconds when the
source gives them, else milliseconds) and the log position is kept for audit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_POSITION = "_source_lsn"


def flatten_envelopes(envelopes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One flat event per envelope: ``op, event_ts, <columns of the row image>, _source_lsn``."""
    deleted = F.coalesce(F.col("op").isin("d", "D"), F.lit(False))
    image = F.when(deleted, F.coalesce(F.col("before"), F.col("after"))).otherwise(F.coalesce(F.col("after"), F.col("before")))
    ts = F.coalesce(F.timestamp_micros(F.col("source.ts_us")), F.timestamp_millis(F.col("source.ts_ms")))
    return envelopes.select(F.col("op"), ts.alias("event_ts"),
                            *[image.getField(c).alias(c) for c in columns],
                            F.col("source.lsn").alias(SOURCE_POSITION))
