"""Landed envelope files: ``{fetched_at, data: [posting, ...]}``.

An envelope is one landed batch file.  The scan gives one row per element of
``data`` with the file it came from, its position and the element text,
unparsed, so that records with unknown fields, and broken ones, still read.
The file schema is fixed (batch time text plus a list of texts), so no
schema inference runs over landed data.

Envelope files are written one per batch at
``<root>/year=YYYY/month=MM/day=DD/HHMM.json``.  A batch is streamed to its
file as lines (the opening, one line per posting, the closing), by a single
task, so a batch of any size is never collected into one row or onto the
driver; the file is still one JSON object.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.schemas import ENVELOPE_SCHEMA
from talentlake.sources import storage


def scan_envelopes(envelopes: DataFrame) -> DataFrame:
    """``object_key, fetched_at, position, record`` from envelope rows
    (``object_key, fetched_at, data``); an empty ``data`` gives no rows."""
    exploded = envelopes.select(
        "object_key", "fetched_at", F.posexplode_outer("data").alias("position", "record")
    )
    return exploded.where(F.col("position").isNotNull()).select(
        "object_key", "fetched_at", F.col("position").cast("int").alias("position"), "record"
    )


def read_envelope_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Envelope rows ``object_key, fetched_at, data`` read from landed files
    under ``path``; ``object_key`` is the file path relative to ``root``
    (default: ``path``)."""
    base = (root or path).rstrip("/") + "/"
    df = (
        spark.read.schema(ENVELOPE_SCHEMA)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .json(path)
    )
    file_path = F.col("_metadata.file_path")
    key = F.regexp_replace(file_path, "^.*?" + literal_pattern(base.split("://")[-1]), "")
    return df.select(key.alias("object_key"), "fetched_at", F.coalesce("data", F.array().cast("array<string>")).alias("data"))


def literal_pattern(text: str) -> str:
    """A Java regular expression matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def envelope_lines(postings: DataFrame, batch_key: str = "object_key") -> DataFrame:
    """Text lines of each batch's envelope file: ``batch_key, _seq, value``.

    ``postings`` has ``batch_key``, ``fetched_at``, ``_order`` (position in
    the batch) and ``posting`` (JSON object text, or NULL for a batch row
    that carries no posting, so that empty batches still get a file).
    """
    real = postings.where(F.col("posting").isNotNull())
    numbered = real.withColumn(
        "_seq", F.row_number().over(Window.partitionBy(batch_key).orderBy("_order")).cast("long")
    )
    body = numbered.select(
        batch_key, "_seq",
        F.concat(F.when(F.col("_seq") > 1, F.lit(",")).otherwise(F.lit("")), F.col("posting")).alias("value"),
    )
    batches = postings.groupBy(batch_key).agg(F.first("fetched_at", ignorenulls=True).alias("fetched_at"))
    # to_json of a one-field struct escapes the batch time as a JSON string.
    escaped = F.expr("substring(_j, 6, length(_j) - 6)")
    head = batches.select(batch_key, F.to_json(F.struct(F.col("fetched_at").alias("v"))).alias("_j")).select(
        batch_key, F.lit(0).cast("long").alias("_seq"),
        F.concat(F.lit('{"fetched_at": '), escaped, F.lit(', "data": [')).alias("value"),
    )
    tail = batches.select(batch_key, F.lit(1 << 62).cast("long").alias("_seq"), F.lit("]}").alias("value"))
    return head.unionByName(body).unionByName(tail)


def write_envelope_files(spark: SparkSession, postings: DataFrame, root: str, batch_key: str = "object_key") -> DataFrame:
    """Write one envelope file per batch at ``<root>/<batch_key value>``.

    A file already landed at that location is replaced; other files stay.
    Returns ``batch_key, location`` of the written files.  Each batch's
    lines are hash-partitioned to one task and sorted, then the part file is
    moved to its final name.
    """
    lines = envelope_lines(postings, batch_key)
    staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    # The staging partition value is the hex of the final location, so that
    # any location text survives the partition-folder naming.
    # Sorting on the partition column first keeps the writer from re-sorting
    # (which would not keep the line order).
    (
        lines.withColumn("_batch", F.hex(F.encode(F.col(batch_key), "UTF-8")))
        .repartition("_batch")
        .sortWithinPartitions("_batch", "_seq")
        .select("_batch", "value")
        .write.partitionBy("_batch")
        .text(staging)
    )
    written = []
    for part in storage.list_files(spark, staging):
        name = part.rsplit("/", 1)[-1]
        if not name.startswith("part-"):
            continue
        folder = part.rsplit("/", 2)[-2]
        batch = bytes.fromhex(folder.split("=", 1)[1]).decode("utf-8")
        target = f"{root.rstrip('/')}/{batch}"
        storage.rename_replacing(spark, part, target)
        written.append((batch, target))
    return spark.createDataFrame(written, f"{batch_key} string, location string")
