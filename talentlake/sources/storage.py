"""Versioned Parquet tables on any Hadoop file system.

A table replaced in full (a mart, silver after an upsert) is written as a new
version folder ``<path>/v=<stamp>-<id>`` next to the older ones.  Readers take
the newest version that carries Spark's ``_SUCCESS`` marker, so a reader
never sees a half-written table and a failed writer leaves the previous
version in place.  Old versions are left for retention tooling; nothing here
deletes data.  One writer per table is assumed.

Append-only tables (bronze, quarantine) are plain Parquet folders written
with ``mode("append")``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files under ``path``, recursively."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        found.append(it.next().getPath().toString())
    return found


def versions(spark: SparkSession, path: str) -> list[str]:
    """Complete versions of a table, oldest first."""
    complete = []
    for name in sorted(n for n in list_names(spark, path) if n.startswith(VERSION_PREFIX)):
        if exists(spark, f"{path}/{name}/{SUCCESS_MARKER}"):
            complete.append(name)
    return complete


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version, or None if there is none."""
    done = versions(spark, path)
    return f"{path}/{done[-1]}" if done else None


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the table at ``path``; returns its folder."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{path}/{VERSION_PREFIX}{stamp}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest complete version of the table at ``path``; None if absent.

    With ``schema`` given, an absent table reads as an empty DataFrame.
    """
    folder = latest_version(spark, path)
    if folder is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(folder)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``df`` and return the new version."""
    folder = write_version(df, path)
    return spark.read.schema(df.schema).parquet(folder)


def rename_replacing(spark: SparkSession, source: str, target: str) -> None:
    """Move the file ``source`` to ``target``, atomically replacing a file
    already at ``target`` (used to land a batch file at its final name)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    fc.mkdir(dst.getParent(), jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault(), True)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    gateway = spark.sparkContext._gateway
    options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = overwrite
    fc.rename(src, dst, options)
