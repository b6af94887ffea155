"""Named input tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BRONZE = "bronze_vacancies"
ENVELOPES = "raw_envelopes"
SEARCH_PAGES = "search_pages"
POSTING_DETAILS = "posting_details"
SKILL_TERMS = "skill_terms"
NEXT_SKILL_TERMS = "skill_terms_next"
USER_PROFILES = "user_profiles"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
