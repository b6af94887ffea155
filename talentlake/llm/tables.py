"""Intermediate tables of the corpus operators, written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.config import fresh_workspace


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000

#: The only language or domain where no row is labelled.
UNKNOWN = "unknown"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    This cuts the lineage: later steps survive lost executors without computing
    ``df`` again. While it is written, Python gets at most ``BATCH_ROWS`` rows at once, since
    texts are long and every batch is held in memory several times.
    """
    conf = df.sparkSession.conf
    path = fresh_workspace(df.sparkSession, label)
    rows = conf.get(BATCH_SETTING)
    conf.set(BATCH_SETTING, str(BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        conf.set(BATCH_SETTING, rows)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
