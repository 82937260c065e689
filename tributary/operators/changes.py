"""Change application: folding change events into latest-state and history tables.

The rules, shared by every target:

* An event is valid when its keys and its sequence are all non-null; others are
  quarantined, never applied.
* ``op`` ``d`` or ``D`` is a delete; any other value, null included, is an upsert
  that replaces the whole row (a null overwrites a value).
* Per key and sequence one event counts: a delete if there is one, else the
  greatest payload compared column by column in table order, nulls lowest and
  text by code point.  The result therefore depends only on the *set* of events:
  not on arrival order, batching, repeats or resends.

Type 1 keeps the winning event of each key unless it is a delete.  Type 2 keeps
one row per version; a version starts at a non-delete event that is first,
follows a delete, or changes a tracked column (null-safe), and ends at the next
start or delete.  Untracked columns come from the version's last event.

Scale notes.  Latest state is one aggregation whose partial (map-side) step
collapses hot keys and repeated copies before the shuffle.  History needs the
events of a key in order; to keep a key that holds a large share of all rows
from landing in one task, the ordered scan runs per (key, time segment) and the
segments of a key are stitched together through a small per-segment summary.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE = "is_delete"

#: Width of the time segments the ordered history scan is split into.
DEFAULT_SEGMENT_SECONDS = 86_400


def is_delete(op: Column) -> Column:
    """True for ``d`` or ``D``, false otherwise; never null."""
    return F.coalesce(op.isin("d", "D"), F.lit(False))


def validity(keys: Sequence[str], seq: str) -> Column:
    """True when every key column and the sequence are present."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (*keys, seq)])


def valid_events(df: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """Events that can be applied: non-null keys and sequence."""
    return df.filter(validity(keys, seq))


def invalid_events(df: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """Events that are never applied: a null key or a null sequence."""
    return df.filter(~validity(keys, seq))


def prepare_events(df: DataFrame, keys: Sequence[str], seq: str, payload: Sequence[str],
                   op: str = "op") -> DataFrame:
    """Valid events as ``keys, seq, is_delete, payload``; feed-only columns dropped."""
    return valid_events(df, keys, seq).select(
        *keys, seq, is_delete(F.col(op)).alias(DELETE), *payload)


def one_event_per_sequence(events: DataFrame, keys: Sequence[str], seq: str,
                           payload: Sequence[str]) -> DataFrame:
    """Resolve repeats and ties: one event per key and sequence.

    A delete wins a tie; otherwise the greatest payload does (struct ordering:
    column by column, nulls lowest).  Grouped with a partial aggregation, so
    repeated copies collapse on the map side before anything is shuffled.
    """
    winner = F.max(F.struct(F.col(DELETE), *[F.col(c) for c in payload])).alias("_w")
    return (events.groupBy(*keys, seq).agg(winner)
            .select(*keys, seq, *[F.col(f"_w.{c}").alias(c) for c in (DELETE, *payload)]))


def latest_state(events: DataFrame, keys: Sequence[str], seq: str,
                 payload: Sequence[str], keep_deletes: bool = False) -> DataFrame:
    """Type 1: the winning event of each key, without keys whose winner is a delete.

    ``events`` are prepared events (see :func:`prepare_events`).  The winner is
    the greatest ``(seq, is_delete, payload...)``, so the latest sequence wins,
    a delete wins its tie and the tie rule resolves the rest; one aggregation
    with a map-side partial step.  ``keep_deletes`` keeps delete winners as
    tombstones (flag column included).
    """
    winner = F.max(F.struct(F.col(seq), F.col(DELETE), *[F.col(c) for c in payload])).alias("_w")
    out = (events.groupBy(*keys).agg(winner)
           .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in (seq, DELETE, *payload)]))
    if keep_deletes:
        return out
    return out.filter(~F.col(DELETE)).drop(DELETE)


def _differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Null-safe: true when any pair differs (null against a value differs)."""
    return reduce(lambda a, b: a | b, [~lc.eqNullSafe(rc) for lc, rc in zip(left, right)])


def events_by_segment(events: DataFrame, keys: Sequence[str], seq: str, payload: Sequence[str],
                      segment_seconds: int = DEFAULT_SEGMENT_SECONDS) -> DataFrame:
    """One event per key and sequence, laid out by key and time segment ``_seg``.

    This is the only shuffle of whole events in a history: repeats are removed,
    and segments scanned and summarised, where their events lie.  The filter
    (always true for valid events) states that segments are never null; without it
    the join of segments and summaries would plan the shuffle a second time.
    """
    segment = F.floor(F.unix_micros(F.col(seq)) / F.lit(segment_seconds * 1_000_000)).cast("long")
    placed = events.withColumn("_seg", segment).filter(F.col("_seg").isNotNull()).repartition(*keys, "_seg")
    return one_event_per_sequence(placed, [*keys, "_seg"], seq, payload)


def annotate_history(events: DataFrame, keys: Sequence[str], seq: str, tracked: Sequence[str]) -> DataFrame:
    """Annotate one-per-sequence events with their place in the key's history.

    Input: the output of :func:`events_by_segment`.  Added columns:

    ``_boundary``
        the event is a delete, or a non-delete that starts a version.
    ``_start``
        the sequence at which the event's version started.
    ``_next_seq`` / ``_next_boundary``
        the key's next event and whether it is a boundary (null when last).
    ``_prev_delete`` and ``_prev_<col>`` for each tracked column
        the previous event of the key (null when first).

    The ordered scan is split by (key, segment).  A summary row per segment
    (tracked columns of its first and last event, latest boundary) is scanned
    per key to carry state across segments; it has one row per segment, so a
    key holding a large share of all events is spread over many tasks.
    """
    keys = list(keys)
    tracked = list(tracked)
    in_segment = Window.partitionBy(*keys, "_seg").orderBy(seq)
    ev = events.select(
        "*",
        F.lag(seq).over(in_segment).isNull().alias("_seg_first"),
        F.lag(DELETE).over(in_segment).alias("_lag_delete"),
        *[F.lag(c).over(in_segment).alias(f"_lag_{c}") for c in tracked],
        F.lead(seq).over(in_segment).alias("_lead_seq"),
    )
    local_boundary = F.col(DELETE) | F.coalesce(F.col("_lag_delete"), F.lit(False))
    if tracked:
        local_boundary = local_boundary | _differs([F.col(c) for c in tracked],
                                                   [F.col(f"_lag_{c}") for c in tracked])
    ev = ev.withColumn("_local_boundary", ~F.col("_seg_first") & local_boundary)

    image = F.struct(F.col(DELETE).alias("d"), *tracked)
    summary = ev.groupBy(*keys, "_seg").agg(
        F.min(seq).alias("_first_seq"),
        F.min_by(image, F.col(seq)).alias("_first_ev"),
        F.max_by(image, F.col(seq)).alias("_last_ev"),
        F.max(F.when(F.col("_local_boundary"), F.col(seq))).alias("_local_max_boundary"),
    )
    across = Window.partitionBy(*keys).orderBy("_seg")
    summary = summary.withColumn("_prev_last", F.lag("_last_ev").over(across))
    first_boundary = (F.col("_prev_last").isNull() | F.col("_first_ev.d") | F.col("_prev_last.d"))
    if tracked:
        first_boundary = first_boundary | _differs([F.col(f"_first_ev.{c}") for c in tracked],
                                                   [F.col(f"_prev_last.{c}") for c in tracked])
    summary = summary.withColumn("_first_boundary", first_boundary)
    summary = summary.withColumn(
        "_seg_max_boundary",
        F.greatest("_local_max_boundary", F.when(F.col("_first_boundary"), F.col("_first_seq"))))
    summary = summary.select(
        *keys, "_seg", "_prev_last", "_first_boundary",
        F.max("_seg_max_boundary").over(
            across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_start"),
        F.lead("_first_seq").over(across).alias("_next_seg_seq"),
        F.lead("_first_boundary").over(across).alias("_next_seg_boundary"),
    )

    joined = ev.join(summary, [*keys, "_seg"], "inner")
    first = F.col("_seg_first")
    joined = joined.select(
        *[c for c in ev.columns if not c.startswith("_lag_") and c not in (
            "_seg_first", "_lead_seq", "_local_boundary")],
        F.when(first, F.col("_first_boundary")).otherwise(F.col("_local_boundary")).alias("_boundary"),
        F.when(first, F.col("_prev_last.d")).otherwise(F.col("_lag_delete")).alias("_prev_delete"),
        *[F.when(first, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"_prev_{c}")
          for c in tracked],
        F.coalesce(F.col("_lead_seq"), F.col("_next_seg_seq")).alias("_next_seq"),
        F.col("_lead_seq").isNull().alias("_seg_last"),
        "_carry_start", "_next_seg_boundary",
    )
    running = in_segment.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        "*",
        F.greatest(F.col("_carry_start"),
                   F.max(F.when(F.col("_boundary"), F.col(seq))).over(running)).alias("_start"),
        F.when(F.col("_seg_last"), F.col("_next_seg_boundary"))
         .otherwise(F.lead("_boundary").over(in_segment)).alias("_next_boundary"),
    )
    return out.drop("_carry_start", "_next_seg_boundary", "_seg_last", "_seg")


def history(events: DataFrame, keys: Sequence[str], seq: str, payload: Sequence[str],
            tracked: Sequence[str], start_col: str = "__START_AT", end_col: str = "__END_AT",
            segment_seconds: int = DEFAULT_SEGMENT_SECONDS) -> DataFrame:
    """Type 2: one row per version with half-open validity ``[start, end)``.

    ``events`` are prepared events (see :func:`prepare_events`).  Each version
    row holds its tracked values, the untracked values and sequence of its last
    event, its start and its end (the next start or delete; null while open).
    Deletes close the open version and give no row.
    """
    annotated = annotate_history(events_by_segment(events, keys, seq, payload, segment_seconds), keys, seq, tracked)
    closing = F.col("_next_seq").isNull() | F.col("_next_boundary")
    return (annotated.filter(~F.col(DELETE) & closing)
            .select(*keys, *payload, seq,
                    F.col("_start").alias(start_col), F.col("_next_seq").alias(end_col)))


def history_in_place(events: DataFrame, keys: Sequence[str], seq: str, payload: Sequence[str],
                     tracked: Sequence[str], start_col: str = "__START_AT", end_col: str = "__END_AT") -> DataFrame:
    """The same as :func:`history`, for events that are partitioned by (some of) their keys already.

    One sort puts each key's events in order, and nothing is shuffled.  A key is
    scanned by one task, so this is for keys known not to hold a large share of all events.
    """
    keys = list(keys)
    copies = Window.partitionBy(*keys).orderBy(seq, DELETE, *payload)  # the one that counts is the last
    last = events.withColumn("_next", F.lead(seq).over(copies)).where(F.col("_next").isNull() | (F.col("_next") != F.col(seq))).drop("_next")
    in_order = Window.partitionBy(*keys).orderBy(seq)
    starts = F.col(DELETE) | F.coalesce(F.lag(DELETE).over(in_order), F.lit(True))
    if tracked:
        starts = starts | _differs([F.col(c) for c in tracked], [F.lag(c).over(in_order) for c in tracked])
    marked = last.withColumn("_boundary", starts)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = marked.select(*keys, *payload, seq, DELETE, F.max(F.when(F.col("_boundary"), F.col(seq))).over(so_far).alias(start_col),
                           F.lead(seq).over(in_order).alias(end_col), F.lead("_boundary").over(in_order).alias("_closing"))
    return placed.where(~F.col(DELETE) & F.coalesce("_closing", F.lit(True))).drop(DELETE, "_closing")


def transitions(events: DataFrame, keys: Sequence[str], seq: str, payload: Sequence[str],
                tracked: Sequence[str],
                segment_seconds: int = DEFAULT_SEGMENT_SECONDS) -> DataFrame:
    """Version-to-version changes: one row per version that directly follows another.

    A version directly follows another when no delete lies between, so its
    start equals the earlier version's end.  Columns: keys, the sequence at
    which the change happened, then ``from_<col>`` and ``to_<col>`` for every
    tracked column.
    """
    annotated = annotate_history(events_by_segment(events, keys, seq, payload, segment_seconds), keys, seq, tracked)
    change = (F.col("_boundary") & ~F.col(DELETE)
              & F.col("_prev_delete").isNotNull() & ~F.col("_prev_delete"))
    return annotated.filter(change).select(
        *keys, seq,
        *[F.col(f"_prev_{c}").alias(f"from_{c}") for c in tracked],
        *[F.col(c).alias(f"to_{c}") for c in tracked])


def current_versions(scd2: DataFrame, end_col: str = "__END_AT") -> DataFrame:
    """The open version of each key (null end)."""
    return scd2.filter(F.col(end_col).isNull())


def versions_at_month_ends(scd2: DataFrame, first_month: dt.date, last_month: dt.date, month_col: str = "month",
                           start_col: str = "__START_AT", end_col: str = "__END_AT") -> DataFrame:
    """Each version once for every month that closes while it is in force.

    A month closes at the first instant of the next one.  ``month_col`` is the
    month's first day; months run from ``first_month`` to ``last_month``, both
    included.  Versions are expanded in place, without a calendar to join.
    """
    first = F.greatest(F.trunc(start_col, "month"), F.lit(first_month))
    last = F.least(F.add_months(F.trunc(end_col, "month"), -1), F.lit(last_month))  # skips a null end
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    return scd2.withColumn(month_col, F.explode(months))


def versions_valid_at(scd2: DataFrame, instant: Column, start_col: str = "__START_AT",
                      end_col: str = "__END_AT") -> DataFrame:
    """Versions valid at an instant: ``start <= instant < end`` (end null = open)."""
    return scd2.filter((F.col(start_col) <= instant)
                       & (F.col(end_col).isNull() | (instant < F.col(end_col))))
