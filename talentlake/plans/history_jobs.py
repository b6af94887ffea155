"""Bronze-history queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlake.operators import demand_history as D
from talentlake.operators import history as H
from talentlake.plans.context import Inputs
from talentlake.sources import storage, tables
from talentlake.sources.dictionary import load_dictionary


def dedupe_bronze_history(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze without exact repeated rows, written as the new bronze version."""
    inputs = Inputs(spark, folder)
    deduped = H.dedupe_rows(inputs.bronze)
    return storage.replace_table(spark, deduped, inputs.layout.history)


def vacancy_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Versions whose content changed against the previous fetch."""
    return H.change_log(Inputs(spark, folder).bronze).orderBy("vacancy_id", "fetched_at")


def vacancy_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """First and last fetch, versions, first archiving and status per id."""
    return H.lifecycle(Inputs(spark, folder).bronze).orderBy("vacancy_id")


def stale_active_vacancies(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """Active silver vacancies not seen in the last ``days`` days of batches."""
    inputs = Inputs(spark, folder)
    return H.stale_active(inputs.silver, inputs.bronze, days)


def skill_demand_history(spark: SparkSession, folder: str) -> DataFrame:
    """Overall skill demand at the end of every month."""
    inputs = Inputs(spark, folder)
    return D.skill_demand_history(inputs.bronze, inputs.dictionary)


def dictionary_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Skills whose counts change with the next edition of the dictionary."""
    inputs = Inputs(spark, folder)
    return D.dictionary_impact(inputs.silver, inputs.dictionary, load_dictionary(inputs.table(tables.NEXT_SKILL_TERMS)))
