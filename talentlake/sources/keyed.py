"""Keyed Parquet tables that are updated in part.

Rows are dealt into folders by a hash of their key. An upsert reads and rewrites only the folders that hold
changed keys, with Spark's dynamic partition overwrite, so its cost follows the change and not
the table. Removed keys stay as marked rows until their folder is rewritten. New contents are written aside
first: a run that stops leaves each folder as it was, new, or empty, so a job has to look for missing keys when it is run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talentlake.sources import storage

PART, GONE = "_part", "_gone"
PARTS = 64


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``; empty before the first upsert."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return _stored(spark, path, schema).where(~F.col(GONE)).select(schema.names)


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType(list(schema)).add(GONE, "boolean").add(PART, "integer")).parquet(path)


def upsert(spark: SparkSession, path: str, updates: DataFrame, key: str, removals: DataFrame | None = None, parts: int = PARTS) -> list[int]:
    """Replace or add the rows of ``updates`` and drop the keys in ``removals``; returns the rewritten parts, ``parts`` numbers at most.

    ``parts`` has to stay the same for the table's life.
    """
    aside = f"{path.rstrip('/')}_updates/{uuid.uuid4().hex}"
    changed = updates.withColumn(GONE, F.lit(False))
    if removals is not None:
        changed = changed.unionByName(removals.select(key, F.lit(True).alias(GONE)), allowMissingColumns=True)
    changed.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).write.parquet(f"{aside}/changed")
    changed = _stored(spark, f"{aside}/changed", updates.schema)
    touched = sorted(r[PART] for r in changed.select(PART).distinct().collect())
    if not touched:
        return []
    whole = changed
    if storage.exists(spark, path):
        kept = _stored(spark, path, updates.schema).where(F.col(PART).isin(touched) & ~F.col(GONE))
        whole = kept.join(changed.select(key), key, "left_anti").unionByName(changed)
    whole.write.parquet(f"{aside}/whole")
    whole = _stored(spark, f"{aside}/whole", updates.schema).repartition(PART)
    whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)
    return touched
