"""Bronze: the append-only history of every fetched posting version.

Landed records are validated, flattened to one column per top-level key
(nested objects and lists kept as JSON text) and appended.  Bronze is a
Parquet folder partitioned by ``fetch_date`` (the UTC date of the batch
instant), so incremental refreshes read only the dates at or after their
watermark.  A key that no earlier batch had becomes a new string column;
columns a batch lacks are NULL.  The columns of all batches are kept beside the
table, so that a read opens no file only to learn them.  Appending the same envelope twice appends
its rows twice, as the history of loads is kept.  Each stored row also names
the envelope it came from, so that a load that was stopped can be completed.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.functions import json as J
from talentlake.functions.time import instant, utc_wall_clock
from talentlake.schemas import BRONZE_COLUMNS, BRONZE_TYPED
from talentlake.sources import storage

PARTITION_COLUMN = "fetch_date"
ENVELOPE_COLUMN = "_envelope"

# Reasons a landed record cannot be loaded.
NOT_JSON, NOT_OBJECT, MISSING_ID = "not_json", "not_object", "missing_id"


def classify_records(records: DataFrame) -> DataFrame:
    """Adds ``_v`` (the parsed record) and ``reason`` (NULL for a valid record).

    Valid: the text parses as a JSON object whose ``id`` is a non-null JSON
    string.  Otherwise the reason is ``not_json``, ``not_object`` or
    ``missing_id``, tested in that order. Where a record repeats a key, its last value
    counts; this is a setting of the session, which is changed here.

    ``_v`` comes from a generator, so that a filter on ``reason`` reads the parsed record; an
    expression would be put into the filter and parse the text again for each of its uses.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = records.select("*", F.explode(F.array(J.parse(F.col("record")))).alias("_v"))
    kind = J.json_type(F.col("_v"))
    id_kind = J.json_type(J.field(F.col("_v"), "$.id"))
    reason = (
        F.when(F.col("_v").isNull(), F.lit(NOT_JSON))
        .when(~F.coalesce(kind.startswith("OBJECT"), F.lit(False)), F.lit(NOT_OBJECT))
        .when(~F.coalesce(id_kind == "STRING", F.lit(False)), F.lit(MISSING_ID))
    )
    return parsed.withColumn("reason", reason)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """``object_key, position, record, reason`` of the invalid records."""
    return classified.where(F.col("reason").isNotNull()).select("object_key", "position", "record", "reason")


def record_keys(valid: DataFrame) -> list[str]:
    """Distinct top-level keys of the valid records (field names only reach
    the driver)."""
    keys = valid.select(F.explode(F.json_object_keys(F.col("record"))).alias("k")).distinct()
    return sorted(r["k"] for r in keys.collect())


def _value(parsed: Column, key: str) -> Column:
    """The variant of a top-level key of any spelling.  Variant paths have no
    escapes, so a key they cannot name is looked up in a map of all values."""
    if re.fullmatch(r"[^'?\\]+", key):
        return J.field(parsed, f"$['{key}']")
    return F.from_json(F.to_json(parsed), "map<string,variant>")[key]


def column_names(keys: list[str], known: list[str]) -> dict[str, str]:
    """The bronze column of each key.

    A key names its own column.  Column names ignore case, so a key that
    differs from another column only in case, is empty or equals a name that
    storage uses gets a digest of the key appended, the same in every load.
    """
    taken = {c.lower() for c in [*known, PARTITION_COLUMN, ENVELOPE_COLUMN, ""]}
    names = {}
    for key in keys:
        free = key in known or key.lower() not in taken
        names[key] = key if free else f"{key}_{hashlib.md5(key.encode()).hexdigest()[:8]}"
        taken.add(names[key].lower())
    return names


def field_text(parsed: Column, key: str) -> Column:
    """A top-level value as bronze text: strings as they are, objects and
    lists as JSON text, other scalars as written; JSON null or a missing key
    gives NULL."""
    value = _value(parsed, key)
    kind = J.json_type(value)
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return F.when(kind == "VOID", F.lit(None).cast("string")).when(nested, F.to_json(value)).otherwise(
        F.try_variant_get(value, "$", "string")
    )


def field_boolean(parsed: Column, key: str) -> Column:
    """A top-level JSON boolean; NULL for anything else."""
    value = _value(parsed, key)
    return F.when(J.json_type(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def to_bronze_rows(valid: DataFrame, keys: list[str], known: list[str] | None = None) -> DataFrame:
    """Flat bronze rows of valid classified records (``_v``, ``fetched_at``).

    Columns are the known bronze columns, then keys not seen before (see
    :func:`column_names`); the envelope's ``fetched_at`` text is the batch time.
    """
    known = list(known or BRONZE_COLUMNS)
    key_of = {column: key for key, column in column_names(keys, known).items()}
    out = []
    for name in known + [c for c in key_of if c not in known]:
        if name == "fetched_at":
            out.append(F.col("fetched_at").cast("string").alias(name))
        elif BRONZE_TYPED.get(name) == T.BooleanType():
            out.append(field_boolean(F.col("_v"), name).alias(name))
        elif name in key_of:
            out.append(field_text(F.col("_v"), key_of[name]).alias(name))
        else:
            out.append(F.lit(None).cast("string").alias(name))
    return valid.select(*out, *[F.col(c) for c in valid.columns if c == ENVELOPE_COLUMN])


def with_partition(bronze_rows: DataFrame) -> DataFrame:
    """Adds ``fetch_date``, the UTC date of the batch instant (NULL when the
    stamp does not parse)."""
    return bronze_rows.withColumn(PARTITION_COLUMN, utc_wall_clock(instant(F.col("fetched_at"))).cast("date"))


def _columns_path(path: str) -> str:
    return f"{path.rstrip('/')}_columns"


def _stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The columns of all batches in the bronze folder; None where it does not exist yet."""
    kept = storage.read_latest(spark, _columns_path(path))
    if kept is not None:
        return kept.schema
    return spark.read.option("mergeSchema", True).parquet(path).schema if storage.exists(spark, path) else None


def append_bronze(rows: DataFrame, path: str) -> None:
    """Append flat bronze rows to the bronze folder at ``path``.

    New columns are noted before the rows are written, so a load that stops in between leaves none out.
    """
    spark, rows = rows.sparkSession, with_partition(rows)
    before = _stored_schema(spark, path)
    known = [] if before is None else before.fields
    names = {f.name for f in known}
    schema = T.StructType([*known, *[f for f in rows.schema if f.name not in names]])
    if storage.latest_version(spark, _columns_path(path)) is None or len(schema) > len(known):
        nothing = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        storage.write_version(nothing, _columns_path(path))
    rows.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def _within(start: int, end: int) -> Column:
    """Whether a row's batch instant lies from ``start`` up to ``end``, in epoch microseconds."""
    at = F.unix_micros(instant(F.col("fetched_at")))
    return F.coalesce((at >= start) & (at < end), F.lit(False))


def _withdrawn(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """The withdrawn periods, one for each call of :func:`withdraw`."""
    noted = storage.read_latest(spark, f"{path.rstrip('/')}_withdrawn")
    return [] if noted is None else [(r["start"], r["end"]) for r in noted.collect()]


def withdraw(spark: SparkSession, path: str, start: int, end: int) -> None:
    """Take all batches from ``start`` up to ``end`` (epoch microseconds) out of the bronze table at ``path``.

    The period is noted beside the table and no read returns its rows any more. No file is rewritten, and the batches'
    envelopes still count as loaded, so a later load doesn't bring them back. Streams read the files themselves and still see them.
    """
    periods = _withdrawn(spark, path)
    if (start, end) not in periods:
        noted = spark.createDataFrame([*periods, (start, end)], "start long, end long").coalesce(1)
        storage.write_version(noted, f"{path.rstrip('/')}_withdrawn")


def read_withdrawn(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """The rows that :func:`withdraw` takes out for this period."""
    return spark.read.schema(_stored_schema(spark, path)).parquet(path).where(_within(start, end)).drop(PARTITION_COLUMN, ENVELOPE_COLUMN)


def _batches(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.schema(_stored_schema(spark, path)).parquet(path)
    for start, end in _withdrawn(spark, path):
        rows = rows.where(~_within(start, end))
    return rows


def read_bronze(spark: SparkSession, path: str, since_date=None) -> DataFrame:
    """All appended batches as one relation, without the columns that storage adds;
    with ``since_date`` only partitions on or after it are read."""
    df = _batches(spark, path)
    if since_date is not None:
        df = df.where(F.col(PARTITION_COLUMN) >= F.lit(since_date).cast("date"))
    return df.drop(PARTITION_COLUMN, ENVELOPE_COLUMN)


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The bronze rows that came from landed envelopes, without those of an earlier history that bronze started from."""
    return _batches(spark, path).where(F.col(ENVELOPE_COLUMN).isNotNull()).drop(PARTITION_COLUMN, ENVELOPE_COLUMN)


def stored_envelopes(spark: SparkSession, path: str, dates: list) -> DataFrame:
    """``object_key`` of the envelopes that have rows in the bronze partitions of ``dates``."""
    rows = spark.read.schema(f"{ENVELOPE_COLUMN} string, {PARTITION_COLUMN} date").parquet(path)
    day = F.col(PARTITION_COLUMN)
    here = day.isin([d for d in dates if d is not None]) | (day.isNull() if None in dates else F.lit(False))
    return rows.where(here & F.col(ENVELOPE_COLUMN).isNotNull()).select(F.col(ENVELOPE_COLUMN).alias("object_key")).distinct()


def bronze_columns(spark: SparkSession, path: str) -> list[str]:
    """Columns of the bronze folder (the core columns when it is absent)."""
    if not storage.exists(spark, path):
        return list(BRONZE_COLUMNS)
    return [c for c in _stored_schema(spark, path).names if c not in (PARTITION_COLUMN, ENVELOPE_COLUMN)]
