"""Handing rows to Arrow tasks and back in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text handled at once in a task, and results gathered before they are handed back.
BATCH_BYTES = 4_000_000


def pieces(texts: list, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Slices of a list of texts (nulls allowed) of about ``size`` characters, one text at least."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def map_texts(docs: DataFrame, id_col: str, text_col: str, work: Callable[[], Callable[[list], Iterable[tuple]]],
              fields: list[tuple[str, str, pa.DataType]]) -> DataFrame:
    """One row per document: its id, then what ``work()`` returns for a list of texts, a tuple for each.

    ``work`` is called once a task, so that it can load what it needs there.
    ``fields`` has the name, SQL type and Arrow type of every result column.
    Only the two named columns are read, whatever else ``docs`` holds.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = narrow.schema["id"].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, " + ", ".join(f"`{name}` {sql}" for name, sql, _ in fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = work()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in pieces(texts):
                rows = list(each(texts[part]))
                columns = zip(*rows, strict=True)
                ids = batch.column("id").slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c, kind) for c, (_, _, kind) in zip(columns, fields, strict=True))],
                    names=[id_col, *(name for name, _, _ in fields)])

    return narrow.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, text_col: str, work: Callable[[], Callable[[list], list[bool]]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text ``work()`` finds true."""
    column = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = work()
        for batch in batches:
            texts = batch.column(column).to_pylist()
            for part in pieces(texts):
                yield batch.slice(part.start, part.stop - part.start).filter(pa.array(each(texts[part]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
