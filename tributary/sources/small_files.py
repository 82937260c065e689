"""Small settings files beside stored tables, on whatever storage Spark reaches."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, name: str) -> bool:
    path, fs = _path(spark, name)
    return fs.exists(path)


def read_text(spark: SparkSession, name: str) -> str | None:
    """A file's text, or null if there is none."""
    path, fs = _path(spark, name)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, name: str, text: str) -> None:
    path, fs = _path(spark, name)
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_settings(spark: SparkSession, name: str) -> dict | None:
    """The settings last written whole by :func:`write_settings`, or null if there are none."""
    found = []
    for side in range(2):
        try:
            found.append(json.loads(read_text(spark, f"{name}-{side}.json") or "null"))
        except json.JSONDecodeError:  # a run was killed while writing it
            continue
    return max((f for f in found if f), key=lambda f: f["turn"], default=None)


def write_settings(spark: SparkSession, name: str, settings: dict) -> None:
    """Replace settings; two files take turns, so that one is always whole."""
    turn = ((read_settings(spark, name) or {}).get("turn") or 0) + 1
    write_text(spark, f"{name}-{turn % 2}.json", json.dumps(settings | {"turn": turn}))


def remove(spark: SparkSession, name: str) -> None:
    """Delete a folder; for callers that made it themselves."""
    path, fs = _path(spark, name)
    fs.delete(path, True)


def last_number(spark: SparkSession, folder: str) -> int:
    """The greatest number that names a file in a folder; -1 if there is none."""
    path, fs = _path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(name) for name in names if name.isdigit()), default=-1)
