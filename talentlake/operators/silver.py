"""Silver vacancies: newest version per posting, active only, flattened.

Bronze keeps every fetch of every posting.  Silver holds one row per
``vacancy_id``: the version with the latest batch instant, kept only when
``archived`` is false, flattened to 21 typed columns.

Refresh modes:

* full – rebuild from the whole bronze history;
* incremental – take bronze rows strictly after silver's high watermark, keep
  the newest per id, drop inactive ones and upsert the rest; an id whose
  newest incoming version is archived keeps its old silver row;
* retire archived – as incremental, but an id whose newest incoming version
  is not active loses its silver row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import json as J
from talentlake.functions.time import instant
from talentlake.schemas import SILVER_COLUMNS


def _earliest() -> Column:
    """Ordering floor for "latest": unparseable batch stamps sort last."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def fetched_instant(df: DataFrame, column: str = "fetched_at") -> Column:
    """The batch instant of each row (offset respected)."""
    return instant(F.col(column))


# What tells apart rows of one id at the same instant where they don't come straight from files; NULL sorts last.
CONTENTS = ["name", "employer", "salary", "experience", "employment_form", "area", "key_skills",
            "description", "published_at", "alternate_url", "_query"]


def _tie_break(df: DataFrame) -> list[Column]:
    """An order of tied rows that is the same on every run.

    Rows of Parquet files have a place there, which costs no column to read; others are told apart by their contents.
    """
    try:
        df.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return [F.col(c).asc_nulls_last() for c in CONTENTS if c in df.columns]
    return [F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")]


def latest_per_key(df: DataFrame, key: str = "id", order: str = "fetched_at") -> DataFrame:
    """The row with the latest ``order`` instant for each ``key``.

    Of several at that instant an active one (``archived`` false) wins, then any one, the same on every run.  Planned
    as a top-1 window, which Spark limits per key before the shuffle, so a
    hot key does not move all of its rows.
    """
    ordering = [F.coalesce(instant(F.col(order)), _earliest()).desc()]
    if "archived" in df.columns:
        ordering.append(F.col("archived").eqNullSafe(F.lit(False)).desc())
    window = Window.partitionBy(key).orderBy(*ordering, *_tie_break(df))
    return df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") == 1).drop("_rn")


def active_only(df: DataFrame, column: str = "archived") -> DataFrame:
    """Rows whose ``archived`` is false; true and NULL are dropped."""
    return df.where(F.col(column) == F.lit(False))


def flatten(bronze: DataFrame) -> DataFrame:
    """The 21 silver columns of each bronze row.

    JSON fields give their unquoted text; a missing key, JSON null, NULL or
    unparseable JSON gives NULL.  Salary bounds are rounded half away from
    zero and NULL outside the 32-bit range; the gross flag is a JSON boolean
    or NULL.  Plain text columns are unchanged.
    """
    parsed = bronze.select(
        "*",
        J.parse(F.col("employer")).alias("_employer"),
        J.parse(F.col("salary")).alias("_salary"),
        J.parse(F.col("experience")).alias("_experience"),
        J.parse(F.col("employment_form")).alias("_employment"),
        J.parse(F.col("area")).alias("_area"),
    )
    return parsed.select(
        F.col("id").cast("string").alias("vacancy_id"),
        F.col("name").alias("title"),
        J.json_str(F.col("_employer"), "$.name").alias("employer_name"),
        J.json_str(F.col("_employer"), "$.url").alias("employer_url"),
        J.json_int(F.col("_salary"), "$.from").alias("salary_from"),
        J.json_int(F.col("_salary"), "$.to").alias("salary_to"),
        J.json_str(F.col("_salary"), "$.currency").alias("currency"),
        J.json_bool(F.col("_salary"), "$.gross").alias("salary_is_gross"),
        J.json_str(F.col("_experience"), "$.id").alias("experience_id"),
        J.json_str(F.col("_experience"), "$.name").alias("experience_name"),
        J.json_str(F.col("_employment"), "$.id").alias("employment_id"),
        J.json_str(F.col("_employment"), "$.name").alias("employment_name"),
        J.json_str(F.col("_area"), "$.name").alias("area_name"),
        J.json_str(F.col("_area"), "$.id").alias("area_id"),
        F.col("key_skills"),
        F.col("description"),
        F.col("published_at"),
        F.col("fetched_at"),
        F.col("_query"),
        F.col("alternate_url").alias("vacancy_url"),
        F.col("archived").cast("boolean").alias("archived"),
    )


def refresh_full(bronze: DataFrame) -> DataFrame:
    """Silver rebuilt from the whole bronze history."""
    return flatten(active_only(latest_per_key(bronze)))


def high_watermark(silver: DataFrame) -> DataFrame:
    """One row: ``watermark`` (latest silver batch instant, NULL when silver is
    empty), ``silver_rows`` and ``rows_at_watermark``."""
    # Count rows per batch instant first (one row per batch), then reduce the
    # batches to the maximum and the count at it.
    per_batch = silver.groupBy(instant(F.col("fetched_at")).alias("_ts")).agg(F.count(F.lit(1)).alias("_n"))
    return per_batch.agg(
        F.max("_ts").alias("watermark"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("silver_rows"),
        F.coalesce(F.max_by(F.col("_n"), F.col("_ts")), F.lit(0)).cast("long").alias("rows_at_watermark"),
    )


def watermark_value(silver: DataFrame) -> int | None:
    """Silver's high watermark in epoch microseconds (None when silver is
    empty): a single scalar, taken as a number so that no time zone is
    involved on its way through the driver."""
    return silver.select(F.max(F.unix_micros(instant(F.col("fetched_at")))).alias("w")).first()["w"]


def newer_than(bronze: DataFrame, watermark: int | None) -> DataFrame:
    """Bronze rows strictly after ``watermark`` (epoch microseconds); all rows
    when it is None."""
    if watermark is None:
        return bronze
    return bronze.where(F.unix_micros(instant(F.col("fetched_at"))) > F.lit(int(watermark)))


def upsert(target: DataFrame, updates: DataFrame, key: str = "vacancy_id", removals: DataFrame | None = None) -> DataFrame:
    """``target`` with ``updates`` replacing rows of the same key and new keys
    added; keys in ``removals`` (a one-column frame of ``key``) are dropped.
    Other rows stay unchanged."""
    changed = updates.select(key)
    if removals is not None:
        changed = changed.unionByName(removals.select(key))
    kept = target.join(changed, key, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def incremental_changes(bronze: DataFrame, watermark) -> tuple[DataFrame, DataFrame]:
    """``(active_updates, inactive_ids)`` from bronze rows after ``watermark``:
    the flattened newest active row per changed id, and the ids whose newest
    new row is archived or NULL."""
    newest = latest_per_key(newer_than(bronze, watermark))
    updates = flatten(active_only(newest))
    inactive = newest.where(~F.coalesce(F.col("archived") == F.lit(False), F.lit(False))).select(
        F.col("id").cast("string").alias("vacancy_id")
    )
    return updates, inactive


def refresh_incremental(silver: DataFrame, bronze: DataFrame, watermark, retire_archived: bool = False) -> DataFrame:
    """Silver after one incremental run over ``bronze``.

    ``watermark`` is silver's high watermark (see :func:`watermark_value`);
    rows at or before it change nothing.  With ``retire_archived`` an id whose
    newest new row is not active loses its silver row.
    """
    updates, inactive = incremental_changes(bronze, watermark)
    return upsert(silver.select(*SILVER_COLUMNS), updates, "vacancy_id", inactive if retire_archived else None)


def drift(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """``vacancy_id, drift, kept_fetched_at, rebuilt_fetched_at``: where ``kept`` silver differs from ``rebuilt`` silver.

    A vacancy is ``lingering`` when only ``kept`` has it, ``missing`` when only ``rebuilt`` has it, and ``outdated`` when
    the two hold versions of different instants.
    """
    side = lambda silver, name: silver.select("vacancy_id", F.col("fetched_at").alias(f"{name}_fetched_at"))
    both = side(kept, "kept").join(side(rebuilt, "rebuilt"), "vacancy_id", "full_outer")
    old, new = F.col("kept_fetched_at"), F.col("rebuilt_fetched_at")
    kind = F.when(new.isNull(), "lingering").when(old.isNull(), "missing").when(~instant(old).eqNullSafe(instant(new)), "outdated")
    return both.select("vacancy_id", kind.alias("drift"), old, new).where("drift is not null")
