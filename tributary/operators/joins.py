"""Joins of facts to type-2 dimensions: to the current version, or to the version valid at an instant.

Neither join hints a broadcast.  Dimension tables grow with the data, so the
planner decides from measured sizes: adaptive execution turns a sort-merge join
into a broadcast only when the shuffled side is under the broadcast threshold,
and splits a skewed fact partition (a hot key) into several tasks otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.changes import current_versions

#: Words of 64 bits in the map of wanted keys.
MAP_WORDS = 1 << 19


def join_current(facts: DataFrame, scd2: DataFrame, key: str, columns: Sequence[str],
                 end_col: str = "__END_AT") -> DataFrame:
    """Left join facts to the open version of their key.

    A dimension holds at most one open version per key, so no fact is repeated;
    facts with a null, unknown or deleted key keep null attributes.
    """
    current = current_versions(scd2, end_col).select(key, *columns)
    return facts.join(current, key, "left").select(*facts.columns, *columns)


def join_valid_at(facts: DataFrame, scd2: DataFrame, key: str, at: Column, columns: Sequence[str],
                  start_col: str = "__START_AT", end_col: str = "__END_AT",
                  prefix: str = "") -> DataFrame:
    """Point-in-time join: label each fact with the version of its key valid at ``at``.

    The valid version satisfies ``start <= at < end`` (end null = open); at most
    one exists.  A plain equi-join on the key followed by the range filter would
    pair every fact with every version of its key first.  Instead:

    * the open version (at most one per key) is joined on the key alone and
      wins when ``at >= start``;
    * closed versions are expanded to the calendar months they overlap and
      joined on (key, month of ``at``) with the range condition, so a fact only
      meets the few versions overlapping its month, and a hot key is spread over
      its months.

    Both joins are left joins matching at most one row, so facts are neither
    dropped nor repeated; labels are null when no version is valid then.
    Output columns are the fact's plus ``prefix + c`` for each of ``columns``.
    """
    at_col = "_at"
    base = facts.withColumn(at_col, at)
    open_v = current_versions(scd2, end_col).select(
        F.col(key).alias("_o_key"), F.col(start_col).alias("_o_start"),
        *[F.col(c).alias(f"_o_{c}") for c in columns])
    closed = scd2.filter(F.col(end_col).isNotNull()).select(
        F.col(key).alias("_c_key"), F.col(start_col).alias("_c_start"),
        F.col(end_col).alias("_c_end"), *[F.col(c).alias(f"_c_{c}") for c in columns],
        F.explode(F.sequence(F.date_trunc("month", F.col(start_col)),
                             F.date_trunc("month", F.col(end_col)),
                             F.expr("INTERVAL 1 MONTH"))).alias("_c_month"))

    labelled = base.join(open_v, F.col(key) == F.col("_o_key"), "left")
    labelled = labelled.withColumn("_month", F.date_trunc("month", F.col(at_col)))
    cond = ((F.col(key) == F.col("_c_key")) & (F.col("_month") == F.col("_c_month"))
            & (F.col("_c_start") <= F.col(at_col)) & (F.col(at_col) < F.col("_c_end")))
    labelled = labelled.join(closed, cond, "left")
    use_open = F.col("_o_start").isNotNull() & (F.col("_o_start") <= F.col(at_col))
    return labelled.select(
        *facts.columns,
        *[F.when(use_open, F.col(f"_o_{c}")).otherwise(F.col(f"_c_{c}")).alias(prefix + c)
          for c in columns])


def likely_matches(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose keys are among those of ``wanted``, and a few others, found before anything is shuffled.

    The wanted keys are hashed to the bits of a map of fixed size, at most some
    20 MB, that every task gets.  No match is lost; with very many wanted keys
    more of the other rows pass, so an exact step has to follow.
    """
    def place(bits: int, divisor: int) -> Column:
        return F.pmod(F.shiftright(F.xxhash64(*keys), bits), F.lit(divisor)).cast("int")

    words = (wanted.groupBy(place(0, MAP_WORDS).alias("_word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place(32, 64))).alias("_bits")))
    found = rows.withColumn("_word", place(0, MAP_WORDS)).join(F.broadcast(words), "_word")
    return found.where(F.getbit("_bits", place(32, 64)) == 1).select(*rows.columns)
