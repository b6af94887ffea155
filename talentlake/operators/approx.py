"""Approximate demand and pay statistics that stay cheap at any scale.

* distinct skills per employer: HyperLogLog++ sketches
  (``approx_count_distinct``), merged map-side, so a large employer costs one
  small sketch per task, not its set of skills;
* salary quartiles: Greenwald-Khanna quantile summaries
  (``percentile_approx``), also merged map-side; every returned value is an
  observed value;
* frequent skill pairs: a-priori pruning (a pair can only reach the support
  threshold if both of its skills do), so the pair shuffle only carries
  pairs of frequent skills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.operators.marts import skill_pairs

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_skills_by_employer(tagged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``employer_name, vacancies, approx_distinct_skills`` per employer name
    (NULL is a group of its own); an employer with no skills gets 0."""
    exploded = tagged.select("employer_name", F.posexplode_outer("skills").alias("_pos", "skill"))
    first_row = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return exploded.groupBy("employer_name").agg(
        F.count_if(first_row).alias("vacancies"),
        F.approx_count_distinct("skill", rsd).cast("double").alias("approx_distinct_skills"),
    )


def salary_quartiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``currency, n, p25, p50, p75`` of ``salary_from`` per non-NULL currency."""
    stated = silver.where(F.col("currency").isNotNull() & F.col("salary_from").isNotNull())
    quartiles = F.percentile_approx("salary_from", [0.25, 0.5, 0.75], accuracy)
    agg = stated.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), quartiles.alias("_q"))
    return agg.select(
        "currency", "n",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75"])],
    )


def frequent_pairs(tagged: DataFrame, frequency: DataFrame, total: int, min_support: float) -> DataFrame:
    """``skill_a, skill_b, est_count`` for pairs listed by at least
    ``min_support * total`` vacancies.

    Skills below the threshold are removed from every list before pairs are
    formed; the remaining skills are few (at most the mean list length over
    ``min_support``), so every task gets them as one list.
    """
    threshold = min_support * total
    frequent = frequency.where(F.col("vacancy_count") >= F.lit(threshold)).agg(F.collect_set("skill").alias("_frequent"))
    pruned = tagged.crossJoin(F.broadcast(frequent)).select("vacancy_id", F.array_intersect("skills", "_frequent").alias("skills"))
    counts = skill_pairs(pruned).groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(threshold))
