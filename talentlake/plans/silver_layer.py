"""Silver-layer queries over a folder of tables: refresh, flattening,
versions, the watermark, the quality gate, and the tagging steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlake.operators import quality as Q
from talentlake.operators import salary as SAL
from talentlake.operators import silver as S
from talentlake.operators import tagging
from talentlake.operators.association import term_usage, unmatched_structured
from talentlake.plans.context import Inputs
from talentlake.plans.refresh import update_tags
from talentlake.schemas import BRONZE_COLUMNS
from talentlake.sources import storage


def refresh_silver_full(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver from the whole bronze history, replace the silver table
    and check it; returns silver as written."""
    inputs = Inputs(spark, folder)
    written = storage.replace_table(spark, inputs.silver, inputs.layout.silver)
    Q.record_quality(spark, written, inputs.layout.quality)
    return written.orderBy("vacancy_id")


def flatten_bronze_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze row, repeats and archived ones included, in the 21 silver
    columns."""
    return S.flatten(Inputs(spark, folder).bronze)


def latest_version_per_vacancy(spark: SparkSession, folder: str) -> DataFrame:
    """The newest bronze row of each id, archived or not, columns unchanged."""
    bronze = Inputs(spark, folder).bronze
    return S.latest_per_key(bronze).select(*[c for c in BRONZE_COLUMNS if c in bronze.columns])


def silver_high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Silver's latest batch instant, its row count and the rows at it."""
    return S.high_watermark(Inputs(spark, folder).silver)


def silver_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The declared silver tests (unique and not-null keys), one row each;
    failing values are recorded next to the results."""
    inputs = Inputs(spark, folder)
    return Q.record_quality(spark, inputs.silver, f"{inputs.workspace('quality')}")


def parse_salary_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct salary JSON text decoded into typed fields."""
    return SAL.parse_salary_texts(Inputs(spark, folder).bronze)


def clean_description_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each silver vacancy's description as lower-cased plain text."""
    return tagging.clean_descriptions(Inputs(spark, folder).silver)


def structured_key_skill_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each silver vacancy's structured key skills as a lower-cased list."""
    return tagging.structured_names(Inputs(spark, folder).silver)


def description_skill_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary terms found in each silver vacancy's cleaned description."""
    inputs = Inputs(spark, folder)
    return tagging.description_hits(inputs.silver, inputs.dictionary)


def tag_vacancy_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Skills of every silver vacancy; upserts the vacancy skills table."""
    inputs = Inputs(spark, folder)
    return update_tags(spark, inputs.layout.keyed_tags, inputs.silver, inputs.dictionary).drop("retagged")


def vacancy_skill_long_view(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged skills in long form, one row per vacancy and skill."""
    inputs = Inputs(spark, folder)
    return tagging.long_view(tagging.vacancy_skills(inputs.silver, inputs.dictionary))


def load_skill_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary in match order with each term's matching rule."""
    return Inputs(spark, folder).dictionary


def unmatched_structured_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Structured skill names that no dictionary term equals, by use."""
    inputs = Inputs(spark, folder)
    return unmatched_structured(tagging.structured_names(inputs.silver), inputs.dictionary)


def dictionary_term_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per dictionary term: vacancies mentioning it in text, listing it as a
    structured skill, or carrying it at all."""
    inputs = Inputs(spark, folder)
    parts = inputs.tagged(with_parts=True).select("vacancy_id", "names", "hits", "skills")
    return term_usage(parts, inputs.dictionary)


def posting_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empty strings and distinct values of every bronze column."""
    return Q.field_profile(Inputs(spark, folder).bronze)


def duplicate_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze batches holding exact repeated rows."""
    return Q.duplicate_batches(Inputs(spark, folder).bronze)


def salary_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Offered pay per experience level and currency."""
    return SAL.salary_by_experience(Inputs(spark, folder).silver)


def employer_salary_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Offered pay per employer name and currency."""
    return SAL.employer_salary_summary(Inputs(spark, folder).silver)


def salary_by_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Offered pay per skill and currency."""
    return SAL.salary_by_skill(Inputs(spark, folder).tagged())

