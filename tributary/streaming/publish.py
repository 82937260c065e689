"""Publishing the tables of a refresh under plain names in Spark's catalog.

Whoever reads a table by name gets exactly its rows, as Parquet files that need
no knowledge of this library: no markers, no deleted keys, no replaced versions.
A raw table is published where it lies.  The others are written as a snapshot in
a folder of their own, and the name is pointed to it once it is whole, so that
readers never see half a table.  Snapshots are named after the batches that the
refresh has taken: publishing again without new files writes nothing.
Earlier snapshots stay for readers that still use them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.model import CLAIMS
from tributary.plans import silver
from tributary.sources.small_files import exists, last_number
from tributary.streaming.refresh import BRONZE, GOLD, QUARANTINE, SILVER, Lakehouse

EVENT_LOG = "claims_event_log"
PUBLISHED = (*BRONZE.values(), *SILVER.values(), *GOLD, EVENT_LOG, QUARANTINE)


def _snapshot_name(lake: Lakehouse) -> str:
    """The last batch of every stream, as a name."""
    return "batches-" + "-".join(str(last_number(lake.spark, f"{lake.checkpoint(t)}/commits") + 1) for t in (*BRONZE.values(), *SILVER.values()))


def _point(spark: SparkSession, name: str, rows: DataFrame, path: str) -> None:
    """Let a table name stand for the Parquet files of a folder."""
    if spark.catalog.tableExists(name) and spark.table(name).schema == rows.schema:
        quoted = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet", schema=rows.schema)


def publish(lake: Lakehouse, namespace: str) -> None:
    """Publish the ten tables, the claims event log and the refused events as ``<namespace>.<table>``."""
    spark, snapshot = lake.spark, _snapshot_name(lake)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{lake.root}/published'")
    for table in PUBLISHED:
        if table in BRONZE.values() and exists(spark, lake.path(table)):
            _point(spark, f"{namespace}.{table}", lake.read(table), lake.path(table))
            continue
        rows = silver.event_log(lake.read(BRONZE["claims"]), CLAIMS) if table == EVENT_LOG else lake.read(table)
        path = f"{lake.root}/published/{table}/{snapshot}"
        if not exists(spark, f"{path}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(path)
        _point(spark, f"{namespace}.{table}", rows, path)


def column_profile(spark: SparkSession, namespace: str, tables: tuple = PUBLISHED) -> DataFrame:
    """Per published table and column its SQL type, the table's rows and the column's nulls; one pass over each table."""
    parts = []
    for table in tables:
        rows = spark.table(f"{namespace}.{table}")
        columns = [F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"), F.count(F.lit(1)).alias("row_count"),
                            F.count_if(F.col(f"`{name}`").isNull()).alias("null_count")) for name, kind in rows.dtypes]
        parts.append(rows.agg(F.array(*columns).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)
