"""Bronze history: exact-copy removal, per-vacancy change log, lifecycle
summaries and vacancies that recent batches no longer see.

Per-vacancy work first collapses rows to one per ``(id, batch instant)`` with
a partial aggregate, so a vacancy contributes at most one row per batch to
any later window, however many copies the history holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import json as J
from talentlake.functions.time import instant

# Fields compared between consecutive versions, in report order; the JSON
# ones compare as parsed values.
CHANGE_FIELDS = ["name", "employer", "salary", "experience", "employment_form", "area",
                 "key_skills", "description", "archived"]
JSON_FIELDS = {"employer", "salary", "experience", "employment_form", "area", "key_skills"}


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (all columns equal, NULLs equal)."""
    return df.distinct()


def canonical_json(text):
    """A comparison form of JSON text: parsed and re-serialised (sorted keys,
    no spacing); text that does not parse is compared as it is."""
    return F.coalesce(F.to_json(J.parse(text)), text)


def versions(bronze: DataFrame) -> DataFrame:
    """One row per ``(id, instant)`` holding that version's fields (of tied
    rows at one instant, any one) plus whether any of them is archived."""
    fields = F.struct(*[F.col(c) for c in CHANGE_FIELDS], F.col("fetched_at"))
    return (
        bronze.select("id", instant(F.col("fetched_at")).alias("ts"), fields.alias("v"), "archived")
        .groupBy("id", "ts")
        .agg(F.any_value("v").alias("v"), F.max("archived").alias("any_archived"))
    )


def change_log(bronze: DataFrame) -> DataFrame:
    """``vacancy_id, fetched_at, prev_fetched_at, changed`` for each version
    whose fields differ from the previous version of the same id."""
    per_version = versions(bronze).where(F.col("ts").isNotNull())
    window = Window.partitionBy("id").orderBy("ts")
    with_prev = per_version.select("id", "ts", "v", F.lag("v").over(window).alias("p"))
    diffs = []
    for name in CHANGE_FIELDS:
        cur, prev = F.col(f"v.{name}"), F.col(f"p.{name}")
        if name in JSON_FIELDS:
            cur, prev = canonical_json(cur), canonical_json(prev)
        diffs.append(F.when(~cur.eqNullSafe(prev), F.lit(name)))
    changed = F.array_compact(F.array(*diffs))
    out = with_prev.where(F.col("p").isNotNull()).select(
        F.col("id").alias("vacancy_id"), F.col("v.fetched_at").alias("fetched_at"),
        F.col("p.fetched_at").alias("prev_fetched_at"), changed.alias("changed"),
    )
    return out.where(F.size("changed") > 0)


def lifecycle(bronze: DataFrame) -> DataFrame:
    """``vacancy_id, first_seen, last_seen, versions, first_archived, status,
    employer_name`` per distinct id."""
    per_version = versions(bronze)
    summary = per_version.groupBy("id").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count("ts").alias("versions"),
        F.min(F.when(F.col("any_archived"), F.col("ts"))).alias("first_archived"),
        F.max_by(F.col("v"), F.col("ts")).alias("last"),
    )
    status = (
        F.when(F.col("last.archived").isNull(), F.lit("unknown"))
        .when(F.col("last.archived"), F.lit("archived"))
        .otherwise(F.lit("active"))
    )
    return summary.select(
        F.col("id").alias("vacancy_id"), "first_seen", "last_seen", F.col("versions").cast("long"),
        "first_archived", status.alias("status"),
        J.json_str(J.parse(F.col("last.employer")), "$.name").alias("employer_name"),
    )


def stale_active(silver: DataFrame, bronze: DataFrame, days: int = 14) -> DataFrame:
    """``vacancy_id, title, employer_name, last_seen, days_unseen`` for silver
    vacancies whose last bronze sighting is more than ``days`` days before
    the newest batch."""
    seen = bronze.select("id", instant(F.col("fetched_at")).alias("ts"))
    # The newest batch instant is one scalar, taken as epoch microseconds so
    # no time zone is involved on the way through the driver.
    latest_us = seen.agg(F.max(F.unix_micros("ts"))).first()[0]
    last_seen = seen.groupBy("id").agg(F.max("ts").alias("last_seen"))
    joined = silver.join(last_seen, silver["vacancy_id"] == last_seen["id"])
    if latest_us is None:
        joined = joined.limit(0)
        latest_us = 0
    gap = F.lit(latest_us) - F.unix_micros(F.col("last_seen"))
    day_us = 86_400_000_000
    out = joined.where(gap > F.lit(int(days) * day_us)).select(
        "vacancy_id", "title", "employer_name", "last_seen",
        F.floor(gap / F.lit(day_us)).cast("int").alias("days_unseen"),
    )
    return out.orderBy(F.col("days_unseen").desc(), "vacancy_id")
