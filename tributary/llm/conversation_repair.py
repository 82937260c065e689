"""Repairing the structure of conversations by weighted interval parsing.

Turns should read ``system`` (optional), then ``user`` and ``assistant`` in
turn, or be no turns at all.  Each turn can be kept, given another role or
deleted, and empty turns can be inserted, at a cost for each edit.  The cheapest
edits come from a grammar in Chomsky normal form.  Its symbols are pairs of
places in a conversation's order, such as "after a user's turn": a span of turns
leads from one place to another, and two spans side by side make a longer one
where the first ends as the second begins.  For every pair a span keeps the
least (cost, audit), the audit being the initials of its edits: Keep, Rerole,
Delete, Insert.  Spans are joined bottom-up, by doubling length; which split a
span is cut at makes no difference to this grammar.  Insertions are closed over
beforehand: every single turn's cells have them on both sides.

Nulls: a null role or text counts as one space, turns without a number come
first, rows without a conversation id make up one conversation.  Ties: rows
with the same turn number are taken by role, then text (its first 100
characters, then its SHA-256); of equally cheap edits
the ones whose audit sorts first count.  Repeated rows are duplicates.  An
empty table gives no rows.  Texts are read whole, and only the four columns
named are read, whatever else the table holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tributary.llm.batches import BATCH_BYTES
from tributary.llm.components import stored
from tributary.session import scratch_dir

#: Places in a conversation: at its start, after a system, a user's, an assistant's turn; it may end in the first or last.
PLACES, ENDS = range(4), (0, 3)
#: By a role's initial, the moves that a turn with it makes.
MOVES = {"s": ((0, 1),), "u": ((0, 2), (1, 2), (3, 2)), "a": ((2, 3),)}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: The roles that rerole and insert can give, by the place before.
NEXT_ROLE = ("user", "user", "assistant", "user")
BLANK, DUPLICATE, CUT, SOUND = "b", "d", "t", "-"
ROWS_AT_ONCE = 5_000
#: Characters of a text that turns with the same number and role are ordered by; then its digest decides.
PREFIX = 100

Cell = tuple[int, str]
Cells = dict[tuple[int, int], Cell]


def least(cells: list[tuple[tuple[int, int], Cell]]) -> Cells:
    """The least cell for each pair of places."""
    out: Cells = {}
    for pair, cell in cells:
        if pair not in out or cell < out[pair]:
            out[pair] = cell
    return out


def joined(left: Cells, right: Cells) -> Cells:
    """Cells of two spans side by side.

    Of audits that cost the same, none begins another, as both edit the same
    turns: so the first of each half gives the first of the whole.
    """
    return least([((a, d), (m + n, x + y)) for (a, b), (m, x) in left.items() for (c, d), (n, y) in right.items() if b == c])


def insertions() -> Cells:
    """Any number of inserted turns, none included."""
    one = least([((p, p), (0, "")) for p in PLACES] + [(move, (INSERT, "I")) for role in "ua" for move in MOVES[role]])
    return joined(joined(one, one), one)


@lru_cache(1 << 16)
def turn_cells(turn: str) -> Cells:
    """Cells of one turn, given as its role's initial and its fault."""
    role, fault = turn
    cells = [((p, p), (DELETE, "D")) for p in PLACES]
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED if fault == CUT else 0
        cells += [(move, (KEEP + more, "K")) for move in MOVES.get(role, ())]
        cells += [(move, (REROLE + more, "R")) for new in "ua" for move in MOVES[new]]
    return joined(joined(insertions(), least(cells)), insertions())


def span_cells(turns: str) -> Cells:
    """Cells of a span of turns, two characters each; short spans recur and are kept."""
    return short_span(turns) if len(turns) <= 32 else _halves(turns)


def _halves(turns: str) -> Cells:
    if len(turns) == 2:
        return turn_cells(turns)
    half = 1 << ((len(turns) // 2 - 1).bit_length() - 1)
    return joined(span_cells(turns[:2 * half]), span_cells(turns[2 * half:]))


short_span = lru_cache(1 << 15)(_halves)


def marked_turns(rows: DataFrame) -> DataFrame:
    """Rows as ``_conv, _turn, _role, _text`` without nulls in the last two."""
    return rows.select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"),
                       F.coalesce("role", F.lit(" ")).alias("_role"), F.coalesce("text", F.lit(" ")).alias("_text"))


#: Turns that are equal in all of these are the same, so that their order does not matter.
ORDER = ["_conv", "_turn", "_role", "_start", "_digest"]


def with_order(turns: DataFrame) -> DataFrame:
    return turns.withColumn("_start", F.substring("_text", 1, PREFIX)).withColumn("_digest", F.sha2("_text", 256))


def turn_facts(rows: DataFrame, folder: str) -> DataFrame:
    """What parsing needs of every turn, without its text: its order and ``_turn_code``, initial and first fault."""
    turns = with_order(marked_turns(rows))
    fault = F.when(~F.col("_text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(
        ~F.col("_text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT).otherwise(SOUND)
    turns = stored(turns.select(*ORDER, fault.alias("_fault"), F.monotonically_increasing_id().alias("_row")), f"{folder}/turns")
    first = (turns.groupBy("_conv", "_role", "_digest").agg(F.min(F.struct("_turn", "_row")).alias("first"))
             .select(F.col("first._row").alias("_row"), F.lit(True).alias("_new")))
    fault = F.when((F.col("_fault") == BLANK) | F.col("_new"), F.col("_fault")).otherwise(DUPLICATE)
    initial = F.when(F.substring("_role", 1, 1).isin(*MOVES), F.substring("_role", 1, 1)).otherwise("?")
    return turns.join(first, "_row", "left").select(*ORDER, "_row", F.concat(initial, fault).alias("_turn_code"))


def _flushed(rows: Iterator[tuple], kinds: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows gathered into batches of bounded number and size."""
    out, held = [], 0
    for row in rows:
        out.append(row)
        held += sum(len(v) for v in row if isinstance(v, str))
        if len(out) == ROWS_AT_ONCE or held > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)
            out, held = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)


def by_conversation(rows: DataFrame, work: Callable[[object, Iterator[tuple]], Iterator[tuple]], fields: str) -> DataFrame:
    """What ``work`` makes of each conversation's rows, as they stream by in the order they lie in.

    The first column of ``rows`` is the conversation, as is that of the result;
    ``fields`` is the SQL schema of the others.
    """
    id_field = rows.schema[0]
    schema = T.StructType([id_field, *T.StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        made = ((conv, *out) for conv, own in groupby(each, lambda row: row[0]) for out in work(conv, own))
        return _flushed(made, arrow.types, arrow.names)

    return rows.mapInArrow(run, schema)


def _span(_: object, turns: Iterator[tuple]) -> Iterator[tuple]:
    numbers, codes, low, high, known = 0, [], None, None, 0
    for _, number, code in turns:
        codes.append(code)
        if number is not None and number != high:
            low, high, known = number if low is None else low, number, known + 1
    cells = span_cells("".join(codes))
    yield (TaskContext.get().partitionId(), "".join(codes), low, high, known,
           [len(PLACES) * a + b for a, b in cells], [cost for cost, _ in cells.values()], [audit for _, audit in cells.values()])


def parsed_spans(facts: DataFrame) -> DataFrame:
    """One row for every stretch of a conversation that lies in one task, with the cells of its span.

    Tasks take even shares of all turns in order, so a very long conversation is spread over many.
    """
    ordered = facts.repartitionByRange(*ORDER, "_row").sortWithinPartitions(*ORDER, "_row").select("_conv", "_turn", "_turn_code")
    return by_conversation(ordered, _span, "part int, codes string, low long, high long, numbers long, "
                           "pairs array<int>, costs array<long>, audits array<string>")


def _whole(_: object, spans: Iterator[tuple]) -> Iterator[tuple]:
    codes, lowest, last, numbers, cells = [], None, None, 0, insertions()
    for _, _, part_codes, low, high, known, pairs, costs, audits in spans:
        codes.append(part_codes)
        if low is not None:
            numbers += known - (low == last)
            lowest, last = low if lowest is None else lowest, high
        own = {divmod(pair, len(PLACES)): (cost, audit) for pair, cost, audit in zip(pairs, costs, audits, strict=True)}
        cells = joined(cells, own)
    turns = "".join(codes)
    roles, faults = turns[::2], turns[1::2]
    legal = sum(roles.count(pair) for pair in ("su", "ua", "au"))  # no pair overlaps itself
    cost, audit = min(cells[0, end] for end in ENDS if (0, end) in cells)
    gaps = 0 if last is None else last - lowest + 1 - numbers
    yield gaps, faults.count(BLANK), faults.count(DUPLICATE), faults.count(CUT), len(roles) - 1 - legal, cost, audit


def repair_report(rows: DataFrame) -> DataFrame:
    """Per conversation the faults found and the cheapest repair.

    Columns: ``conv_id``; ``gaps``, turn numbers missing between the first and
    the last; ``blank``, ``duplicate`` and ``truncated`` turns, each counted by
    its first fault; ``illegal`` neighbours; ``cost`` and ``audit`` of the edits.
    """
    facts = turn_facts(rows, scratch_dir(rows.sparkSession, "conversations"))
    spans = parsed_spans(facts).repartition("_conv").sortWithinPartitions("_conv", "part")
    found = by_conversation(spans, _whole, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return found.withColumnRenamed("_conv", "conv_id")


def _edited(_: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    audit = next(rows)[-1]
    at, made = 0, 0
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(rows)[2:]
        if edit != "D":
            role = role if edit == "K" else NEXT_ROLE[at]
            at = next(b for a, b in MOVES[role[0]] if a == at)
            yield made, turn, role, text
            made += 1


def repaired_turns(rows: DataFrame, report: DataFrame) -> DataFrame:
    """The turns after the edits of a report: ``conv_id``, ``place`` from 0, ``turn`` (null if inserted), ``role``, ``text``.

    A conversation's turns lie together in order.  They stream through one
    task, which holds the conversation's audit but not its texts.
    """
    audits = report.select(F.col("conv_id").alias("_conv"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_turn"),
                           F.lit("").alias("_role"), F.col("audit").alias("_text"))
    turns = marked_turns(rows).select("_conv", F.lit(1).alias("_kind"), F.col("_turn").cast("long").alias("_turn"), "_role", "_text")
    order = ["_conv", "_kind", "_turn", "_role", F.substring("_text", 1, PREFIX), F.sha2("_text", 256)]
    placed = audits.union(turns).repartition("_conv").sortWithinPartitions(*order)
    return by_conversation(placed, _edited, "place long, turn long, role string, text string").withColumnRenamed("_conv", "conv_id")


def _digest(_: object, turns: Iterator[tuple]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for _, place, _, role, text in turns:
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    yield (digest.hexdigest(),)


def repaired_conversations(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report for every id in ``conversations``, with ``repaired_sha256`` of the repaired turns, one ``role:text`` a line.

    Ids without any turn have zeros, an empty audit and the digest of no text.
    """
    report = stored(repair_report(rows), scratch_dir(rows.sparkSession, "conversation_report"))
    digests = by_conversation(repaired_turns(rows, report), _digest, "repaired_sha256 string")
    found = report.join(digests.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    every = ids.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("conv_id").withColumnRenamed("_id", "conv_id")
    numbers = [c for c, kind in found.dtypes if kind == "bigint" and c != "conv_id"]
    return every.fillna(0, numbers).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
