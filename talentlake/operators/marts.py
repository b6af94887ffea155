"""Skill demand marts over tagged vacancies.

``tagged`` is one row per silver vacancy with its ``skills`` list (ordered,
duplicate-free, possibly empty) and the silver attributes a mart groups by.
Tagging keeps the silver attributes on the same row, so no mart needs to join
skills back to vacancies.

Because every list is duplicate-free and there is one row per vacancy, a plain
``count`` equals the distinct-vacancy count and costs one exchange instead of
two.  Every aggregate is partial (combined map-side) before its shuffle, so a
hot employer or skill reaches the reducers as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.numeric import pct
from talentlake.functions.time import instant, week_start_utc


def explode_skills(tagged: DataFrame, *keep: str) -> DataFrame:
    """One ``(vacancy_id, *keep, skill)`` row per list element; an empty list
    gives none.  ``explode_outer`` plus a NULL filter keeps Catalyst from
    copying the tagging expressions into an inferred size filter."""
    cols = ["vacancy_id", *[c for c in keep if c != "vacancy_id"]]
    exploded = tagged.select(*cols, F.explode_outer("skills").alias("skill"))
    return exploded.where(F.col("skill").isNotNull())


def total_vacancies(tagged: DataFrame) -> int:
    """Number of tagged vacancies, those with empty lists included (a scalar)."""
    return tagged.count()


def skill_frequency(tagged: DataFrame, total: int | None = None) -> DataFrame:
    """``skill, vacancy_count, pct_of_vacancies``, highest count first."""
    total = total_vacancies(tagged) if total is None else total
    counts = explode_skills(tagged).groupBy("skill").agg(F.count(F.lit(1)).alias("vacancy_count"))
    return counts.select(
        "skill", "vacancy_count", pct(F.col("vacancy_count"), F.lit(total)).alias("pct_of_vacancies")
    ).orderBy(F.col("vacancy_count").desc(), F.col("skill"))


def skill_by_experience(tagged: DataFrame) -> DataFrame:
    """``experience_name, skill, vacancy_count``; a NULL level is its own group,
    ordered last."""
    counts = (
        explode_skills(tagged, "experience_name")
        .groupBy("experience_name", "skill")
        .agg(F.count(F.lit(1)).alias("vacancy_count"))
    )
    return counts.orderBy(F.col("experience_name").asc_nulls_last(), F.col("vacancy_count").desc(), F.col("skill"))


def employer_totals(tagged: DataFrame) -> DataFrame:
    """``employer_name, total_vacancies, with_skills`` per exact employer name,
    NULL included as one group."""
    return tagged.groupBy("employer_name").agg(
        F.count(F.lit(1)).alias("total_vacancies"),
        F.count_if(F.size("skills") > 0).alias("with_skills"),
    )


def skill_by_employer(tagged: DataFrame) -> DataFrame:
    """``employer_name, skill, vacancy_count, total_vacancies,
    pct_within_company`` for non-NULL names; both sides are aggregated before
    they are joined."""
    named = tagged.where(F.col("employer_name").isNotNull())
    totals = named.groupBy("employer_name").agg(F.count(F.lit(1)).alias("total_vacancies"))
    counts = (
        explode_skills(named, "employer_name")
        .groupBy("employer_name", "skill")
        .agg(F.count(F.lit(1)).alias("vacancy_count"))
    )
    joined = counts.join(totals, "employer_name")
    return joined.select(
        "employer_name", "skill", "vacancy_count", "total_vacancies",
        pct(F.col("vacancy_count"), F.col("total_vacancies")).alias("pct_within_company"),
    ).orderBy("employer_name", F.col("pct_within_company").desc(), F.col("skill"))


def skill_pairs(tagged: DataFrame) -> DataFrame:
    """``vacancy_id, skill_a, skill_b``: each unordered pair of a vacancy's
    skills once, ``skill_a < skill_b`` by code point.  Built per row from the
    sorted list, so no self-join or shuffle is needed."""
    sorted_skills = tagged.select("vacancy_id", F.array_sort(F.array_distinct("skills")).alias("_s"))
    firsts = sorted_skills.select("vacancy_id", "_s", F.posexplode_outer("_s").alias("_i", "skill_a"))
    firsts = firsts.where(F.col("skill_a").isNotNull())
    # Partners of the element at index i are the elements after it.
    rest = F.slice(F.col("_s"), F.col("_i") + 2, F.size("_s") - F.col("_i") - 1)
    pairs = firsts.select("vacancy_id", "skill_a", F.explode_outer(rest).alias("skill_b"))
    return pairs.where(F.col("skill_b").isNotNull())


def skill_combinations(tagged: DataFrame) -> DataFrame:
    """``skill_a, skill_b, co_occurrence_count``, highest count first."""
    counts = skill_pairs(tagged).groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("co_occurrence_count"))
    return counts.orderBy(F.col("co_occurrence_count").desc(), "skill_a", "skill_b")


def group_demand(tagged: DataFrame, key: str, total_name: str, pct_name: str,
                 label: str | None = None) -> DataFrame:
    """Demand per ``(key, skill)`` with the group's vacancy total and share.

    A NULL ``key`` is a group of its own.  ``label`` is a descriptive column
    carried per group (any of its values).  Totals count the group's
    vacancies, those without skills included; the counts and totals are both
    aggregated before a null-safe join on the key.
    """
    label_cols = [label] if label else []
    totals_aggs = [F.count(F.lit(1)).alias(total_name)]
    if label:
        totals_aggs.append(F.any_value(label, True).alias(label))
    totals = tagged.groupBy(key).agg(*totals_aggs).withColumnRenamed(key, "_key")
    counts = explode_skills(tagged, key).groupBy(key, "skill").agg(F.count(F.lit(1)).alias("vacancy_count"))
    joined = counts.join(totals, counts[key].eqNullSafe(totals["_key"]))
    return joined.select(
        key, *label_cols, "skill", "vacancy_count", total_name,
        pct(F.col("vacancy_count"), F.col(total_name)).alias(pct_name),
    )


def skill_demand_by_area(tagged: DataFrame) -> DataFrame:
    """``area_id, area_name, skill, vacancy_count, area_total, pct_of_area``."""
    return group_demand(tagged, "area_id", "area_total", "pct_of_area", label="area_name").orderBy(
        F.col("area_id").asc_nulls_last(), F.col("vacancy_count").desc(), "skill"
    )


def skill_demand_by_employment(tagged: DataFrame) -> DataFrame:
    """``employment_id, employment_name, skill, vacancy_count, form_total,
    pct_of_form``."""
    return group_demand(tagged, "employment_id", "form_total", "pct_of_form", label="employment_name").orderBy(
        F.col("employment_id").asc_nulls_last(), F.col("vacancy_count").desc(), "skill"
    )


def normalize_query(query):
    """Search text trimmed of white space at both ends and lower-cased."""
    return F.lower(F.regexp_replace(query, r"(?U)^\s+|\s+$", ""))


def skill_demand_by_search_query(tagged: DataFrame) -> DataFrame:
    """``query, skill, vacancy_count, query_total, pct_of_query``; search texts
    differing only in case or surrounding spaces join one group."""
    keyed = tagged.withColumn("query", normalize_query(F.col("_query")))
    return group_demand(keyed, "query", "query_total", "pct_of_query").orderBy(
        F.col("query").asc_nulls_last(), F.col("vacancy_count").desc(), "skill"
    )


def weekly_skill_trend(tagged: DataFrame) -> DataFrame:
    """``week_start, skill, vacancy_count, week_total, pct_of_week`` by the UTC
    Monday of each vacancy's publication instant; unparseable times are left
    out."""
    dated = tagged.withColumn("week_start", week_start_utc(instant(F.col("published_at"))))
    dated = dated.where(F.col("week_start").isNotNull())
    return group_demand(dated, "week_start", "week_total", "pct_of_week").orderBy(
        "week_start", F.col("vacancy_count").desc(), "skill"
    )


def rank_within(mart: DataFrame, group: str, measure: str, name: str = "skill_rank") -> DataFrame:
    """Adds ``name``: 1 plus the number of rows of the same group with a
    greater ``measure``, so equal values share a rank.  The window partitions
    aggregated mart rows, at most one per skill in a group."""
    window = Window.partitionBy(group).orderBy(F.col(measure).desc())
    return mart.withColumn(name, F.rank().over(window).cast("int"))


def skill_rank_by_experience(by_experience: DataFrame) -> DataFrame:
    """``experience_name, skill, vacancy_count, skill_rank``."""
    return rank_within(by_experience, "experience_name", "vacancy_count").orderBy(
        F.col("experience_name").asc_nulls_last(), "skill_rank", "skill"
    )


def top_k(mart: DataFrame, measure: str, k: int, key: str = "skill") -> DataFrame:
    """The first ``k`` rows by ``measure`` descending, then ``key`` ascending,
    numbered from 1 in ``rank``.  Planned as a distributed top-k
    (``TakeOrderedAndProject``); only ``k`` rows are numbered."""
    top = mart.orderBy(F.col(measure).desc(), F.col(key)).limit(k)
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(measure).desc(), F.col(key))).cast("int"))
    return numbered.select("rank", *mart.columns).orderBy("rank")


def top_k_per_group(mart: DataFrame, group: str, measure: str, k: int, key: str = "skill") -> DataFrame:
    """The first ``k`` rows of each group by ``measure`` descending, then
    ``key``, numbered in ``rank`` from 1."""
    window = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(key))
    ranked = mart.withColumn("rank", F.row_number().over(window).cast("int")).where(F.col("rank") <= k)
    return ranked.select(group, "rank", *[c for c in mart.columns if c != group])


def employer_top_skills(by_employer: DataFrame, k: int = 3) -> DataFrame:
    """``employer_name, rank, skill, vacancy_count, pct_within_company``."""
    top = top_k_per_group(by_employer, "employer_name", "vacancy_count", k)
    return top.select("employer_name", "rank", "skill", "vacancy_count", "pct_within_company").orderBy(
        "employer_name", "rank"
    )


def tag_totals(tagged: DataFrame) -> DataFrame:
    """One row: ``total, with_skills, without_skills, skill_mentions``."""
    return tagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.size("skills") > 0).alias("with_skills"),
        F.count_if(F.size("skills") == 0).alias("without_skills"),
        F.coalesce(F.sum(F.size("skills").cast("long")), F.lit(0)).cast("long").alias("skill_mentions"),
    )
