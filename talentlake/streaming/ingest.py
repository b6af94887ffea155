"""Streaming ingestion of landed envelope files.

The landing folder (``year=YYYY/month=MM/day=DD/HHMM.json``) is read with
Spark's file stream source, which records every file it has handed out in
the query's checkpoint.  A stopped query restarted on the same checkpoint
reads no file twice and picks up the files landed meanwhile.

* :func:`start_bronze_load` appends every micro-batch to bronze (and the
  invalid records to quarantine) with the batch loader of the daily job.  A
  micro-batch replayed after a crash skips the files its first attempt
  already recorded as loaded.
* :func:`start_posting_dedup` emits each posting version ``(id, batch
  instant)`` once, with Spark's streaming de-duplication: the seen versions
  live in the state store, partitioned by key across the cluster, and are
  never expired, so a version that lands late is still recognised.
* :func:`start_top_skills` keeps a bounded summary of the most listed
  structured skills (see :mod:`talentlake.streaming.sketches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talentlake.functions.skills import key_skill_names
from talentlake.functions.time import instant
from talentlake.plans.ingest import load_envelopes
from talentlake.plans.layout import Layout
from talentlake.schemas import ENVELOPE_SCHEMA
from talentlake.sources import bronze as B
from talentlake.sources.envelopes import literal_pattern, scan_envelopes
from talentlake.streaming import sketches

ENVELOPE_TABLE_SCHEMA = "object_key string, fetched_at string, data array<string>"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def envelope_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming envelope rows ``object_key, fetched_at, data`` of the JSON
    files landed under ``landing``; ``object_key`` is the path below it."""
    reader = (
        spark.readStream.schema(ENVELOPE_SCHEMA)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.json(landing)
    base = landing.rstrip("/") + "/"
    key = F.regexp_replace(F.col("_metadata.file_path"), "^.*?" + literal_pattern(base.split("://")[-1]), "")
    return df.select(key.alias("object_key"), "fetched_at",
                     F.coalesce("data", F.array().cast("array<string>")).alias("data"))


def envelope_table_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming envelope rows of Parquet files that already hold
    ``object_key, fetched_at, data`` (an archived envelope table)."""
    reader = spark.readStream.schema(ENVELOPE_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder).select(
        "object_key", "fetched_at", F.coalesce("data", F.array().cast("array<string>")).alias("data")
    )


def _run(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_bronze_load(spark: SparkSession, envelopes: DataFrame, layout: Layout, name: str = "bronze_load",
                      trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch of streamed envelopes to bronze, quarantining
    invalid records; progress is kept under the layout's checkpoints."""

    def load(batch: DataFrame, batch_id: int) -> None:
        load_envelopes(batch.sparkSession, batch, layout, skip_loaded=True)

    writer = envelopes.writeStream.foreachBatch(load).option("checkpointLocation", layout.checkpoint(name))
    return _run(writer, trigger)


def posting_versions(envelopes: DataFrame) -> DataFrame:
    """``id, fetched_ts, fetched_at, record`` of the valid records."""
    valid = B.classify_records(scan_envelopes(envelopes)).where(F.col("reason").isNull())
    return valid.select(
        F.try_variant_get(F.col("_v"), "$.id", "string").alias("id"),
        instant(F.col("fetched_at")).alias("fetched_ts"),
        "fetched_at",
        "record",
    )


def start_posting_dedup(spark: SparkSession, envelopes: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Write each posting version once to the Parquet folder ``output``.

    The seen versions are kept in ``partitions`` parts, by default one for each core of the cluster. Every
    micro-batch saves all parts and writes a file for each, whatever it holds, so many small ones
    cost more than the postings. The first start on a checkpoint fixes their number.
    """
    unique = posting_versions(envelopes).dropDuplicates(["id", "fetched_ts"])
    writer = (
        unique.writeStream.format("parquet").outputMode("append")
        .option("path", output).option("checkpointLocation", checkpoint)
    )
    before = spark.conf.get(PARTITIONS_SETTING)
    spark.conf.set(PARTITIONS_SETTING, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        return _run(writer, trigger)  # a query keeps the settings it was started with
    finally:
        spark.conf.set(PARTITIONS_SETTING, before)


def skill_mentions(envelopes: DataFrame) -> DataFrame:
    """One row per structured key-skill name of each valid record (``skill``)."""
    valid = B.classify_records(scan_envelopes(envelopes)).where(F.col("reason").isNull())
    names = key_skill_names(B.field_text(F.col("_v"), "key_skills"))
    return valid.select(names.alias("names")).select(F.explode("names").alias("skill"))


def start_top_skills(spark: SparkSession, envelopes: DataFrame, summary_root: str, checkpoint: str,
                     capacity: int = sketches.DEFAULT_CAPACITY, trigger: dict | None = None) -> StreamingQuery:
    """Fold each micro-batch's skill counts into the bounded summary kept
    under ``summary_root``."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        counts = skill_mentions(batch).groupBy("skill").agg(F.count(F.lit(1)).alias("count"))
        sketches.fold_counts(batch.sparkSession, summary_root, counts, batch_id, capacity)

    writer = envelopes.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    return _run(writer, trigger)
