"""Ingest whose tables gain a column when a new field first lands.

The ordinary bronze stream keeps the columns it started with and rescues later
fields.  Here every micro-batch is looked over for fields without a column yet.
They are added to the table's stored schema, with a declared type if there is
one, else the type that their values have, before the batch is written.  Rows
written earlier are neither read nor rewritten: they show null there.  The
latest state of every key gains the same columns, as part of the payload.

A batch replaces its own folder, so a stopped run can start again; the stored
schema only ever grows, in whichever order and batches the files arrive.  New
fields take only values of their own JSON kind.  All else is kept in
``_rescued_data``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.model import Feed
from tributary.sources.json_lines import RESCUED, hint_schema, parse_lines
from tributary.sources.small_files import read_settings, write_settings
from tributary.streaming.merge import BATCH, LatestStateMerge
from tributary.streaming.streams import await_all, ensure_folder


def field_types(lines: DataFrame, line_col: str = "value") -> T.StructType:
    """The top-level fields of JSON lines with the type that all their values have; string if they differ."""
    found = lines.agg(F.schema_of_variant_agg(F.try_parse_json(line_col))).first()[0] or ""
    if not found.startswith("OBJECT<"):
        return T.StructType()
    fields = T.StructType.fromDDL("line " + found.replace("OBJECT<", "STRUCT<"))["line"].dataType
    return T.StructType([T.StructField(f.name, plain_type(f.dataType)) for f in fields if not isinstance(f.dataType, T.NullType)])


def plain_type(kind: T.DataType) -> T.DataType:
    """A type for later values too: other numbers fit a double, mixed and unknown kinds are kept as text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, plain_type(f.dataType)) for f in kind])
    if isinstance(kind, (T.DecimalType, T.FloatType)):
        return T.DoubleType()
    return kind if isinstance(kind, (T.StringType, T.LongType, T.DoubleType, T.BooleanType)) else T.StringType()


@dataclass
class EvolvingFeed:
    """Raw table and latest state of one feed under ``root``; its files land under ``landing``.

    ``later`` declares fields that the feed's own hints lack, as DDL.  Its order
    decides how equal events are told apart; undeclared fields follow by name.
    """

    spark: SparkSession
    landing: str
    root: str
    feed: Feed
    later: str = ""

    def extra_fields(self) -> list[T.StructField]:
        """The columns gained so far."""
        saved = read_settings(self.spark, f"{self.root}/schema")
        found = T.StructType.fromJson(json.loads(saved["fields"])).fields if saved else []
        declared = [f.name for f in hint_schema(self.later)] if self.later else []
        return sorted(found, key=lambda f: (declared.index(f.name) if f.name in declared else len(declared), f.name))

    def _gain_fields(self, lines: DataFrame) -> None:
        known = self.extra_fields()
        taken = {c.lower() for c in (*self.feed.hinted_columns, RESCUED, BATCH, *(f.name for f in known))}
        declared = {f.name: f for f in hint_schema(self.later)} if self.later else {}
        new = []
        for f in field_types(lines):
            if f.name.lower() not in taken:  # Spark tells columns apart without regard to case
                taken.add(f.name.lower())
                new.append(declared.get(f.name, f))
        if new:
            write_settings(self.spark, f"{self.root}/schema", {"fields": T.StructType([*known, *new]).json()})

    def merge(self) -> LatestStateMerge:
        """The latest state of every key, with the columns gained so far."""
        feed, more = self.feed, [f.name for f in self.extra_fields()]
        return LatestStateMerge(self.spark, f"{self.root}/latest", [feed.key], feed.seq, [*feed.payload, *more], fold=None,
                                columns=[feed.key, feed.seq, *feed.payload, *more], evolving=True)

    def _take(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist()
        try:
            self._gain_fields(lines)
            more = self.extra_fields()
            schema = T.StructType([*hint_schema(self.feed.hints).fields, *more])
            rows = parse_lines(lines, schema, exact=[f.name for f in more])
            (rows.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(f"{self.root}/raw"))
            self.merge().apply(rows, batch_id)
        finally:
            lines.unpersist()

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Take whatever has landed since the last run, each file once."""
        folder = f"{self.landing}/{self.feed.entity}"
        ensure_folder(self.spark, folder)
        reader = self.spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        await_all([reader.load(folder).select("value").writeStream.foreachBatch(self._take)
                   .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start()])

    def read_raw(self) -> DataFrame:
        """Every landed line, with null for fields that it came too early to have."""
        schema = T.StructType([*hint_schema(self.feed.hints).fields, *self.extra_fields(), T.StructField(RESCUED, T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/raw")

    def read_latest(self, names: Sequence[str] = ()) -> DataFrame:
        """The latest state of every live key; the declared fields in ``names`` are null if none has landed."""
        rows = self.merge().read()
        declared = {f.name: f.dataType for f in hint_schema(self.later)} if self.later else {}
        return rows.withColumns({n: F.lit(None).cast(declared[n]) for n in names if n not in rows.columns})
