"""Declared schemas and column lists of each layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze core columns, in stored order.  Nested API objects are JSON text.
BRONZE_COLUMNS: list[str] = [
    "id", "name", "employer", "salary", "experience", "employment_form", "area",
    "key_skills", "description", "published_at", "alternate_url", "archived",
    "_query", "fetched_at", "schedule",
]

# Bronze columns with a non-string type; every other bronze column is text.
BRONZE_TYPED: dict[str, T.DataType] = {"archived": T.BooleanType()}

# Silver vacancy columns, in output order.
SILVER_SCHEMA = T.StructType([
    T.StructField("vacancy_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("employer_name", T.StringType()),
    T.StructField("employer_url", T.StringType()),
    T.StructField("salary_from", T.IntegerType()),
    T.StructField("salary_to", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("salary_is_gross", T.BooleanType()),
    T.StructField("experience_id", T.StringType()),
    T.StructField("experience_name", T.StringType()),
    T.StructField("employment_id", T.StringType()),
    T.StructField("employment_name", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("area_id", T.StringType()),
    T.StructField("key_skills", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("_query", T.StringType()),
    T.StructField("vacancy_url", T.StringType()),
    T.StructField("archived", T.BooleanType()),
])
SILVER_COLUMNS: list[str] = SILVER_SCHEMA.fieldNames()

# One row per vacancy: its ordered, duplicate-free skill list.
VACANCY_SKILLS_SCHEMA = T.StructType([
    T.StructField("vacancy_id", T.StringType()),
    T.StructField("skills", T.ArrayType(T.StringType())),
])

# A landed envelope file: the batch time and one JSON text per posting.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.StringType()),
    T.StructField("data", T.ArrayType(T.StringType())),
])

# Quarantined landed records.
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("record", T.StringType()),
    T.StructField("reason", T.StringType()),
])
