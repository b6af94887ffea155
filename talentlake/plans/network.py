"""Skill network, approximate statistics, reposts and analytics views.

Each function takes ``(spark, folder)`` and builds on the same silver and
skill tags as the demand marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.config import checkpoint_dir
from talentlake.operators import approx as AP
from talentlake.operators import association as A
from talentlake.operators import graph as G
from talentlake.operators import marts as M
from talentlake.operators import reposts as RP
from talentlake.operators import tagging
from talentlake.plans.context import Inputs

# Skills whose vacancy sets are at least this alike (Jaccard) are linked.
CLUSTER_THRESHOLD = 0.2

# Pairs listed by at least this share of vacancies are reported.
PAIR_SUPPORT = 0.001

# Near-duplicate texts: Jaccard of three-word shingle sets.
REPOST_THRESHOLD = 0.8


def approx_distinct_skills_by_employer(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct skills asked for by each employer's vacancies."""
    return AP.distinct_skills_by_employer(Inputs(spark, folder).tagged())


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the lower salary bound per currency."""
    return AP.salary_quartiles(Inputs(spark, folder).silver)


def approx_skill_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Co-occurrence counts of the frequent skill pairs."""
    checkpoint_dir(spark)
    tagged = Inputs(spark, folder).tagged().select("vacancy_id", "skills").checkpoint()  # read twice, tagged once
    total = tagged.count()
    return AP.frequent_pairs(tagged, M.skill_frequency(tagged, total), total, PAIR_SUPPORT)


def _skill_graph(spark: SparkSession, folder: str):
    tagged = Inputs(spark, folder).tagged()
    total = tagged.count()
    frequency = M.skill_frequency(tagged, total)
    combinations = M.skill_combinations(tagged)
    nodes = frequency.select(F.col("skill").alias("node"))
    return frequency, combinations, nodes


def skill_cluster_components(spark: SparkSession, folder: str, threshold: float = CLUSTER_THRESHOLD) -> DataFrame:
    """Clusters of skills linked by a Jaccard similarity of at least
    ``threshold``; a skill without links is a cluster of one."""
    frequency, combinations, nodes = _skill_graph(spark, folder)
    similar = A.pair_jaccard(frequency, combinations).where(F.col("jaccard") >= F.lit(threshold))
    edges = similar.select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"))
    components = G.connected_components(nodes, edges)
    return components.select(
        F.col("node").alias("skill"), F.col("component").alias("cluster"), F.col("component_size").alias("cluster_size")
    )


def skill_centrality_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of each skill in the co-occurrence network, weighted by the
    number of vacancies listing both skills."""
    _, combinations, nodes = _skill_graph(spark, folder)
    edges = combinations.select(
        F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"), F.col("co_occurrence_count").alias("weight")
    )
    return G.pagerank(nodes, edges).select(F.col("node").alias("skill"), "score")


def repost_groups(spark: SparkSession, folder: str, threshold: float = REPOST_THRESHOLD) -> DataFrame:
    """Groups of one employer's active vacancies with near-identical text."""
    cleaned = tagging.clean_descriptions(Inputs(spark, folder).silver, keep=["employer_name"])
    split = cleaned.select("vacancy_id", "employer_name", RP.words(F.col("clean_text")).alias("words"))
    docs = split.select("vacancy_id", "employer_name", RP.shingles("words").alias("shingles"))
    return RP.repost_groups(docs, threshold)
