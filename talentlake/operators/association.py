"""Association measures over the frequency and pair marts, and dictionary
coverage of structured and text skills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_directions(combinations: DataFrame) -> DataFrame:
    """``antecedent, consequent, pair_count``: each pair in both orders."""
    forward = combinations.select(
        F.col("skill_a").alias("antecedent"), F.col("skill_b").alias("consequent"),
        F.col("co_occurrence_count").alias("pair_count"),
    )
    backward = combinations.select(
        F.col("skill_b").alias("antecedent"), F.col("skill_a").alias("consequent"),
        F.col("co_occurrence_count").alias("pair_count"),
    )
    return forward.unionByName(backward)


def pair_association(frequency: DataFrame, combinations: DataFrame, total: int) -> DataFrame:
    """``antecedent, consequent, pair_count, support, confidence, lift`` for
    every ordered pair of co-occurring skills, as unrounded doubles."""
    n = frequency.select("skill", F.col("vacancy_count").cast("double").alias("_n"))
    ant = n.withColumnRenamed("skill", "antecedent").withColumnRenamed("_n", "_n_ant")
    cons = n.withColumnRenamed("skill", "consequent").withColumnRenamed("_n", "_n_cons")
    pairs = _both_directions(combinations).join(ant, "antecedent").join(cons, "consequent")
    big_n = F.lit(float(total))
    confidence = F.col("pair_count") / F.col("_n_ant")
    return pairs.select(
        "antecedent", "consequent", "pair_count",
        (F.col("pair_count") / big_n).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("_n_cons") / big_n)).alias("lift"),
    ).orderBy(F.col("pair_count").desc(), "antecedent", "consequent")


def pair_jaccard(frequency: DataFrame, combinations: DataFrame) -> DataFrame:
    """``skill_a, skill_b, co_occurrence_count, jaccard`` where jaccard is
    n(a,b) / (n(a) + n(b) - n(a,b))."""
    n = frequency.select("skill", F.col("vacancy_count").cast("double").alias("_n"))
    a = n.withColumnRenamed("skill", "skill_a").withColumnRenamed("_n", "_na")
    b = n.withColumnRenamed("skill", "skill_b").withColumnRenamed("_n", "_nb")
    joined = combinations.join(a, "skill_a").join(b, "skill_b")
    nab = F.col("co_occurrence_count").cast("double")
    return joined.select(
        "skill_a", "skill_b", "co_occurrence_count",
        (nab / (F.col("_na") + F.col("_nb") - nab)).alias("jaccard"),
    ).orderBy(F.col("jaccard").desc(), "skill_a", "skill_b")


def unmatched_structured(parts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``skill, vacancy_count``: structured names equal to no dictionary term,
    by how many vacancies list them.  ``parts`` has ``vacancy_id, names``."""
    names = parts.select("vacancy_id", F.explode_outer("names").alias("skill")).where(F.col("skill").isNotNull())
    per_vacancy = names.distinct()
    terms = dictionary.select(F.col("term").alias("skill")).where(F.col("skill").isNotNull()).distinct()
    unmatched = per_vacancy.join(terms, "skill", "left_anti")
    return unmatched.groupBy("skill").agg(F.count(F.lit(1)).alias("vacancy_count")).orderBy(
        F.col("vacancy_count").desc(), "skill"
    )


def term_usage(parts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``term_no, term, text_count, structured_count, any_count`` for every
    distinct dictionary term (zeros when unused).  ``parts`` has
    ``vacancy_id, names, hits, skills``."""
    def counted(column: str, alias: str) -> DataFrame:
        exploded = parts.select("vacancy_id", F.explode_outer(F.array_distinct(column)).alias("term"))
        return exploded.where(F.col("term").isNotNull()).groupBy("term").agg(F.count(F.lit(1)).alias(alias))

    terms = dictionary.groupBy("term").agg(F.min("term_no").alias("term_no")).where(F.col("term").isNotNull())
    out = (
        terms.join(counted("hits", "text_count"), "term", "left")
        .join(counted("names", "structured_count"), "term", "left")
        .join(counted("skills", "any_count"), "term", "left")
    )
    return out.select(
        F.col("term_no").cast("int").alias("term_no"), "term",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("text_count", "structured_count", "any_count")],
    ).orderBy("term_no")
