"""Demand queries over a folder of tables.

Each function takes ``(spark, folder)``: it reads the bronze history and the
skill dictionary from ``folder``, builds silver by a full refresh, tags every
vacancy and returns the requested demand table.  Mart queries also replace
their mart at its fixed place under the session's work root (see ``plans.layout``) and return the
mart as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators import association as A
from talentlake.operators import marts as M
from talentlake.plans import marts as PM
from talentlake.plans.context import Inputs
from talentlake.sources import storage


def _mart_job(spark: SparkSession, folder: str, name: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return PM.write_mart(spark, PM.build_mart(inputs.tagged(), name), inputs.layout.gold, name)


def skill_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Overall demand: active vacancies per skill and their share of all
    active vacancies, highest count first; replaces the frequency mart."""
    return _mart_job(spark, folder, PM.FREQUENCY)


def skill_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Active vacancies per experience level name and skill; replaces the
    experience mart."""
    return _mart_job(spark, folder, PM.BY_EXPERIENCE)


def skill_by_employer(spark: SparkSession, folder: str) -> DataFrame:
    """Vacancies per employer name and skill with the share of the employer's
    vacancies; replaces the employer mart."""
    return _mart_job(spark, folder, PM.BY_EMPLOYER)


def skill_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Active vacancies per unordered skill pair; replaces the pair mart."""
    return _mart_job(spark, folder, PM.COMBINATIONS)


def skill_rank_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Skills ranked within each experience level; equal counts share a rank."""
    return M.skill_rank_by_experience(M.skill_by_experience(Inputs(spark, folder).tagged()))


def top_k_skills(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most demanded skills, ties by skill name."""
    return M.top_k(M.skill_frequency(Inputs(spark, folder).tagged()), "vacancy_count", k)


def total_active_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged vacancies, those with and without skills, and summed list lengths."""
    return M.tag_totals(Inputs(spark, folder).tagged())


def employer_vacancy_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Silver vacancies per employer name (NULL included) and those with skills."""
    return M.employer_totals(Inputs(spark, folder).tagged()).orderBy(F.col("employer_name").asc_nulls_last())


def employer_top_skills(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each employer's ``k`` most demanded skills with their share."""
    return M.employer_top_skills(M.skill_by_employer(Inputs(spark, folder).tagged()), k)


def skill_demand_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per area and skill with the share of the area's vacancies."""
    return M.skill_demand_by_area(Inputs(spark, folder).tagged())


def skill_demand_by_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per employment form and skill with the form's share."""
    return M.skill_demand_by_employment(Inputs(spark, folder).tagged())


def skill_demand_by_search_query(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per normalised search text and skill."""
    return M.skill_demand_by_search_query(Inputs(spark, folder).tagged())


def weekly_skill_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per publication week (UTC Monday) and skill."""
    return M.weekly_skill_trend(Inputs(spark, folder).tagged())


def rebuild_skill_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Tag silver once (written as the vacancy skills table) and replace all
    four marts from it; returns ``mart, rows``."""
    inputs = Inputs(spark, folder)
    tagged = storage.replace_table(spark, inputs.tagged(), inputs.layout.tagged)
    marts = PM.rebuild_marts(spark, tagged, inputs.layout.gold)
    return PM.mart_row_counts(spark, marts)


def skill_pair_association(spark: SparkSession, folder: str) -> DataFrame:
    """Support, confidence and lift of each ordered skill pair."""
    tagged = Inputs(spark, folder).tagged()
    total = tagged.count()
    return A.pair_association(M.skill_frequency(tagged, total), M.skill_combinations(tagged), total)


def skill_jaccard_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard similarity of the vacancy sets of each co-occurring pair."""
    tagged = Inputs(spark, folder).tagged()
    total = tagged.count()
    return A.pair_jaccard(M.skill_frequency(tagged, total), M.skill_combinations(tagged))
