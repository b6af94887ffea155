"""Bounded-memory heavy-hitter summaries of a stream of counts.

A summary keeps at most ``capacity`` ``(skill, count)`` counters, merged by
the Misra-Gries rule for mergeable summaries: add the new counts to the
counters, and when more than ``capacity`` keys remain, subtract the
``capacity + 1``-th largest count from every counter and drop those that
reach zero.  Every kept counter then underestimates its key's true count by
at most ``M / (capacity + 1)``, where ``M`` is the total of all counts seen,
and every key whose count exceeds that bound is kept.

Each micro-batch's counts are aggregated by Spark first (a map-side
combined ``groupBy``), so only the distinct keys of one batch meet the
summary, and the threshold is a single ordered scalar.  The summary after
batch ``b`` is written as a new version under its own folder ``batch=<b>``;
folding a batch reads the newest summary of an earlier batch, so replaying a
batch after a crash writes the same summary again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.sources import storage

# Counters kept: the estimate error is at most M / (DEFAULT_CAPACITY + 1).
DEFAULT_CAPACITY = 2000

SUMMARY_SCHEMA = "skill string, count bigint"
_PREFIX = "batch="


def _batches(spark: SparkSession, root: str) -> list[int]:
    done = []
    for name in storage.list_names(spark, root):
        if name.startswith(_PREFIX) and storage.latest_version(spark, f"{root}/{name}"):
            done.append(int(name[len(_PREFIX):]))
    return sorted(done)


def _folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{batch_id:012d}"


def read_summary(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest summary (of a batch before ``before``, when given); empty
    when there is none."""
    ids = [b for b in _batches(spark, root) if before is None or b < before]
    if not ids:
        return spark.range(0).selectExpr("cast(null as string) as skill", "id as count")
    return storage.read_latest(spark, _folder(root, ids[-1]))


def merge(summary: DataFrame, counts: DataFrame, capacity: int) -> DataFrame:
    """Misra-Gries merge of a summary with new ``skill, count`` rows."""
    combined = summary.unionByName(counts.select("skill", F.col("count").cast("long"))).groupBy("skill").agg(
        F.sum("count").alias("count")
    )
    cut = combined.select("count").orderBy(F.col("count").desc()).offset(capacity).limit(1).collect()
    if not cut:
        return combined
    threshold = int(cut[0]["count"])
    return combined.select("skill", (F.col("count") - F.lit(threshold)).alias("count")).where(F.col("count") > 0)


def fold_counts(spark: SparkSession, root: str, counts: DataFrame, batch_id: int, capacity: int) -> None:
    """Write the summary after ``batch_id``: the previous one merged with
    ``counts``, which are kept meanwhile, as the merge reads them twice."""
    counts = counts.coalesce(spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged = merge(read_summary(spark, root, before=batch_id), counts, capacity)
        storage.write_version(merged.coalesce(1), _folder(root, batch_id))
    finally:
        counts.unpersist()


def top(summary: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest counters as ``skill, est_count`` (ties by skill)."""
    return summary.orderBy(F.col("count").desc(), F.col("skill")).limit(k).select(
        "skill", F.col("count").alias("est_count")
    )
