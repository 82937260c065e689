"""Reading the stored input tables of a data root (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.model import Feed


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table; Catalyst prunes columns and pushes filters into the scan.

    Instants are in UTC and so are the months they fall in, whatever zone the
    caller's session had.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(root, name))


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as a table of their own and return the stored table."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_feed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """A typed change feed with ``event_ts`` as a UTC instant."""
    df = read_table(spark, root, feed.table)
    return df.withColumn(feed.seq, F.col(feed.seq).cast("timestamp"))


def feed_with_wave(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """A feed with the delivery wave of the file each row landed in.

    The deliveries table grows with the data, so the join is left to the
    planner: adaptive execution broadcasts it only when its measured size is
    under the broadcast threshold and shuffles it otherwise.
    """
    deliveries = read_table(spark, root, "deliveries").select(
        F.col("file_id").alias("_file_id"), "wave", "landed_at")
    return read_feed(spark, root, feed).join(deliveries, "_file_id", "left")
