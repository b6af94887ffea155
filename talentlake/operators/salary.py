"""Offered pay: decoding salary JSON and pay summaries per group.

No currency conversion is done, and gross and net offers are not separated.
Medians are exact (``median`` interpolates the two middle values of an even
count); the aggregate keeps value counts, so a hot group costs memory in its
distinct salaries, not in its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import json as J


def parse_salary_texts(bronze: DataFrame) -> DataFrame:
    """``salary, salary_from, salary_to, currency, salary_is_gross`` for each
    distinct non-null salary text."""
    texts = bronze.select("salary").where(F.col("salary").isNotNull()).distinct()
    parsed = texts.select("salary", J.parse(F.col("salary")).alias("_v"))
    return parsed.select(
        "salary",
        J.json_int(F.col("_v"), "$.from").alias("salary_from"),
        J.json_int(F.col("_v"), "$.to").alias("salary_to"),
        J.json_str(F.col("_v"), "$.currency").alias("currency"),
        J.json_bool(F.col("_v"), "$.gross").alias("salary_is_gross"),
    )


def _with_pay(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("currency").isNotNull() & (F.col("salary_from").isNotNull() | F.col("salary_to").isNotNull())
    )


def _pay_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("vacancies"),
        F.avg("salary_from").alias("avg_from"),
        F.avg("salary_to").alias("avg_to"),
        F.median("salary_from").cast("double").alias("median_from"),
    ]


def salary_by_experience(silver: DataFrame) -> DataFrame:
    """``experience_name, currency, vacancies, avg_from, avg_to, median_from,
    min_from, max_to``; a NULL level is its own group."""
    out = _with_pay(silver).groupBy("experience_name", "currency").agg(
        *_pay_aggs(), F.min("salary_from").alias("min_from"), F.max("salary_to").alias("max_to")
    )
    return out.orderBy(F.col("experience_name").asc_nulls_last(), "currency")


def employer_salary_summary(silver: DataFrame) -> DataFrame:
    """``employer_name, currency, vacancies, with_from, avg_from, avg_to,
    median_from, median_to`` for named employers."""
    named = _with_pay(silver).where(F.col("employer_name").isNotNull())
    out = named.groupBy("employer_name", "currency").agg(
        F.count(F.lit(1)).alias("vacancies"),
        F.count("salary_from").alias("with_from"),
        F.avg("salary_from").alias("avg_from"),
        F.avg("salary_to").alias("avg_to"),
        F.median("salary_from").cast("double").alias("median_from"),
        F.median("salary_to").cast("double").alias("median_to"),
    )
    return out.orderBy("employer_name", "currency")


def salary_by_skill(tagged: DataFrame) -> DataFrame:
    """``skill, currency, vacancies, avg_from, avg_to, median_from`` over the
    vacancies listing each skill and stating a salary."""
    paid = _with_pay(tagged).select("vacancy_id", "skills", "currency", "salary_from", "salary_to")
    exploded = paid.select("*", F.explode_outer("skills").alias("skill")).where(F.col("skill").isNotNull())
    out = exploded.groupBy("skill", "currency").agg(*_pay_aggs())
    return out.orderBy("skill", "currency")
