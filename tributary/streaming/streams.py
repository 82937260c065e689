"""Structured Streaming jobs: landing folder to bronze, bronze (or any feed) to silver.

Bronze streams read JSON-lines files incrementally (each landed file once,
tracked by the checkpoint), parse them with the feed's hints and append to a
Parquet table through the file sink, whose commit log makes the append
exactly-once across retries and restarts.

Silver streams read a feed table or folder incrementally and hand every
micro-batch to a :class:`~tributary.streaming.merge.KeyedMerge`, which is
idempotent per batch id; a restart resumes from the checkpoint and a retried
batch rewrites the same partitions.

Runs use ``availableNow``: take whatever has landed, stop when caught up, and
resume from the checkpoint next time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tributary.model import Feed
from tributary.sources.json_lines import RESCUED, hint_schema, load_or_infer_schema, parse_lines
from tributary.streaming.merge import KeyedMerge


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if missing (a stream over an empty landing folder waits for files)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(conf).mkdirs(hpath)


def bronze_columns(schema_names: list[str], feed: Feed) -> list[str]:
    """Hinted columns, ``_rescued_data``, then any inferred extra fields."""
    hinted = feed.hinted_columns
    extra = [c for c in schema_names if c not in hinted]
    return [*hinted, RESCUED, *extra]


def bronze_schema(spark: SparkSession, landing: str, feed: Feed, checkpoint: str) -> StructType:
    """Columns of a bronze table, known before it has any file."""
    parsed = load_or_infer_schema(spark, landing, f"{checkpoint}_schema.json", hint_schema(feed.hints))
    fields = {f.name: f for f in [*parsed.fields, StructField(RESCUED, StringType())]}
    return StructType([fields[c] for c in bronze_columns(parsed.fieldNames(), feed)])


def start_bronze(spark: SparkSession, landing: str, feed: Feed, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the append-only bronze stream of one feed; returns the running query."""
    ensure_folder(spark, landing)
    schema = load_or_infer_schema(spark, landing, f"{checkpoint}_schema.json",
                                  hint_schema(feed.hints))
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = parse_lines(reader.load(landing), schema)
    out = parsed.select(*[f"`{c}`" for c in bronze_columns(schema.fieldNames(), feed)])
    return (out.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .queryName(f"bronze_{feed.entity}_{abs(hash(checkpoint)) % 10**8}")
            .trigger(availableNow=True).start(table))


def start_merge_stream(source: DataFrame, merge: KeyedMerge, checkpoint: str, name: str = "silver",
                       keep_refused: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start a stream that merges every micro-batch of ``source`` into ``merge``'s table.

    ``keep_refused`` gets each batch and its id first, to store the events that
    the merge leaves out; like the merge, it must allow for repeated batches.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if keep_refused:
            keep_refused(batch, batch_id)
        merge.apply(batch, batch_id)

    return (source.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}")
            .trigger(availableNow=True).start())


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                   ) -> DataFrame:
    """Incremental reader of a Parquet folder (a file-sink table reads only committed files)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query of a run to catch up and stop; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err
