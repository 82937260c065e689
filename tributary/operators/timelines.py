"""One timeline from several type-2 histories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class History:
    """A type-2 table, the column by which relationships find their versions, and the attributes to show."""

    versions: DataFrame
    key: str
    columns: Sequence[str]


def common_periods(pairs: DataFrame, histories: Sequence[History], start_col: str = "__START_AT", end_col: str = "__END_AT") -> DataFrame:
    """Each row of ``pairs`` with the periods in which no history changes, and what all of them show throughout.

    Matching overlapping versions with each other would pair every version of one
    history with many of the other.  Instead each version contributes the instants
    at which it opens and closes; put in order, they cut time into the periods, and
    the last opening or closing of each history says what it shows.  A relationship's
    instants lie in one partition, so that one exchange serves both steps.

    Periods without any version are left out.  Gives the columns of ``pairs``, which
    must be distinct, ``valid_from``, ``valid_to`` (null if open) and the attributes.
    """
    keys = pairs.columns
    changes = []
    for i, history in enumerate(histories):
        lasting = F.col(end_col).isNull() | (F.col(end_col) > F.col(start_col))
        shown = F.struct(F.lit(True).alias("open"), *history.columns)
        closed = F.struct(F.lit(False).alias("open"), *[F.lit(None).cast(history.versions.schema[c].dataType).alias(c) for c in history.columns])
        instants = F.array(F.struct(F.col(start_col).alias("at"), shown.alias("state")), F.struct(F.col(end_col).alias("at"), closed.alias("state")))
        edges = history.versions.where(lasting).select(history.key, F.inline(instants)).where("at IS NOT NULL")
        changes.append(pairs.join(edges, history.key).select(*keys, "at", F.col("state").alias(f"_{i}")))
    edges = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), changes).repartition(*keys)
    states = [f"_{i}" for i in range(len(histories))]
    # Where one version closes as the next opens, the opening counts: true is above false.
    edges = edges.groupBy(*keys, "at").agg(*[F.max(s).alias(s) for s in states])
    in_order = Window.partitionBy(*keys).orderBy("at")
    periods = edges.select(*keys, F.col("at").alias("valid_from"), F.lead("at").over(in_order).alias("valid_to"),
                           *[F.last(s, ignorenulls=True).over(in_order).alias(s) for s in states])
    return (periods.where(reduce(lambda a, b: a | b, [F.coalesce(F.col(s)["open"], F.lit(False)) for s in states]))
            .select(*keys, "valid_from", "valid_to", *[F.col(s)[c].alias(c) for s, h in zip(states, histories, strict=True) for c in h.columns]))
