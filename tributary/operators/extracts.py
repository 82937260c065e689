"""History from periodic full extracts, for sources that offer no change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def next_versions(open_versions: DataFrame, extract: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                  others: Sequence[str], taken: Column, start_col: str = "__START_AT", end_col: str = "__END_AT") -> DataFrame:
    """What an extract makes of the versions open before it: those it closes, and all that are open after it.

    A version goes on while its key is in the extract with equal ``tracked``
    values (null-safe); ``others`` are taken from the last extract that it
    covers.  Keys are not null and occur once on either side.
    """
    values = [*tracked, *others]
    was = open_versions.select(*keys, F.struct(*values, start_col).alias("was"))
    now = extract.select(*keys, F.struct(*values).alias("now"))
    instant = taken.cast("timestamp")
    never = F.lit(None).cast("timestamp")

    def version(source: str, start: Column, end: Column) -> Column:
        return F.struct(*[F.col(f"{source}.{c}").alias(c) for c in values], start.alias(start_col), end.alias(end_col))

    goes_on = F.col("was").isNotNull() & F.col("now").isNotNull()
    for c in tracked:
        goes_on = goes_on & F.col(f"was.{c}").eqNullSafe(F.col(f"now.{c}"))
    start = F.col(f"was.{start_col}")
    changed = F.array(F.when(F.col("was").isNotNull(), version("was", start, instant)),
                      F.when(F.col("now").isNotNull(), version("now", instant, never)))
    rows = F.when(goes_on, F.array(version("now", start, never))).otherwise(F.array_compact(changed))
    return was.join(now, list(keys), "full_outer").select(*keys, F.inline(rows))
