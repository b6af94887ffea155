"""Recommendation queries over a folder of tables: skill gaps, gaps at the
target level, next skills by co-occurrence, and the batch job writing all
three for every user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlake.operators import marts as M
from talentlake.operators import matches
from talentlake.operators import recommend as R
from talentlake.plans.context import Inputs
from talentlake.sources import storage

K = 5


def skill_gaps(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """For every user, the ``k`` most demanded skills they do not know."""
    inputs = Inputs(spark, folder)
    return R.skill_gaps(inputs.profiles, M.skill_frequency(inputs.tagged()), k).orderBy("user_id", "rank")


def level_skill_gaps(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """For every user, the ``k`` most demanded unknown skills at the target level."""
    inputs = Inputs(spark, folder)
    return R.level_skill_gaps(inputs.profiles, M.skill_by_experience(inputs.tagged()), k).orderBy("user_id", "rank")


def next_skills(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """For every user, the ``k`` unknown skills co-occurring most with known ones."""
    inputs = Inputs(spark, folder)
    return R.next_skills(inputs.profiles, M.skill_combinations(inputs.tagged()), k).orderBy("user_id", "rank")


def _advice(spark: SparkSession, folder: str, k: int) -> tuple[DataFrame, Inputs, tuple[DataFrame, DataFrame, DataFrame]]:
    """The advice for every user, written as the recommendations table, and the marts it was read from."""
    inputs = Inputs(spark, folder)
    tagged = storage.replace_table(spark, inputs.tagged().select(
        "vacancy_id", "skills", "experience_name", "employer_name"), inputs.layout.tagged)
    marts = M.skill_frequency(tagged), M.skill_by_experience(tagged), M.skill_combinations(tagged)
    advice = R.all_advice(
        R.skill_gaps(inputs.profiles, marts[0], k), R.level_skill_gaps(inputs.profiles, marts[1], k), R.next_skills(inputs.profiles, marts[2], k))
    return storage.replace_table(spark, advice, inputs.layout.recommendations), inputs, marts


def recommend_for_all_users(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """All three kinds of advice for every user, written as the
    recommendations table (replaced in full)."""
    return _advice(spark, folder, k)[0].orderBy("user_id", "kind", "rank")


def skill_advice_explanations(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """The evidence behind every advised skill: its demand, and the known skills it goes with."""
    advice, inputs, marts = _advice(spark, folder, k)
    return R.explain_advice(advice, inputs.profiles, *marts)


def vacancy_matches_for_users(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """For every user, the ``k`` vacancies at their level that ask for most of what they know."""
    inputs = Inputs(spark, folder)
    return matches.vacancy_matches(inputs.profiles, inputs.tagged(), k)
