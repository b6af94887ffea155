"""Near-duplicate vacancies of one employer (reposts).

A vacancy's words are the maximal runs of Unicode letters and digits of its
cleaned description; its shingles are the distinct runs of three
consecutive words.  Two vacancies of the same employer are linked when the
Jaccard similarity of their shingle sets reaches the threshold, and repost
groups are the connected components of the links.

No employer's vacancies are paired off all against all:

1. vacancies with exactly the same shingle set are grouped first and linked
   to one representative, so a text posted a thousand times is one set;
2. candidate pairs of distinct sets come from prefix filtering, which is
   exact for a Jaccard threshold: with the shingles of every set ordered the
   same way (rarest within the employer first), two sets whose similarity
   reaches ``t`` share a shingle among the first ``|s| - ceil(t * |s|) + 1``
   of each; pairs whose sizes rule the threshold out are dropped too;
3. candidates are verified with the exact intersection of their sets.

A row of shingles counts as small in Spark's size estimates, however many it
holds. The joins on sets and shingles therefore ask for a sort-merge join, so
that none of these tables is sent to the driver and to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.config import checkpoint_dir
from talentlake.operators.graph import connected_components

WORD = r"[\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits of ``text``."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def shingles(words_col: str, width: int = 3) -> Column:
    """Distinct runs of ``width`` consecutive words of the word-list column
    ``words_col`` (joined by one space); empty when it has fewer words.

    The runs are built by zipping the list with its shifted copies, so the
    lambdas see only list elements: even when Catalyst inlines the word
    expression, it is evaluated ``width`` times per text, never once per
    word position.
    """
    w = F.col(words_col)
    runs = w
    for k in range(1, width):
        shifted = F.slice(w, k + 1, F.greatest(F.size(w) - k, F.lit(1)))
        runs = F.zip_with(runs, shifted, lambda x, y: F.concat(x, F.lit(" "), y))
    complete = F.filter(runs, lambda r: r.isNotNull())
    return F.when(F.size(w) >= width, F.array_distinct(complete)).otherwise(F.array().cast("array<string>"))


# Slack for the floating-point forms of the filters: a filter may only err
# towards keeping a candidate (a longer prefix, a looser size bound).
_SLACK = 1e-9


def _prefix_length(size: Column, threshold: float) -> Column:
    return size - F.ceil(F.lit(threshold) * size - F.lit(_SLACK)) + F.lit(1)


def repost_links(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``src, dst`` links between vacancy ids of ``docs`` (``vacancy_id,
    employer_name, shingles``) of the same non-NULL employer whose shingle
    sets reach ``threshold`` Jaccard similarity."""
    checkpoint_dir(docs.sparkSession)
    usable = docs.where(F.col("employer_name").isNotNull() & (F.size("shingles") > 0)).select(
        "vacancy_id", "employer_name", F.array_sort("shingles").alias("set")
    ).checkpoint(eager=True)
    # 1. identical sets: every member links to the set's smallest id.
    sets = usable.groupBy("employer_name", "set").agg(F.min("vacancy_id").alias("rep"))
    same = usable.join(sets.hint("merge"), ["employer_name", "set"]).where(F.col("vacancy_id") != F.col("rep")).select(
        F.col("vacancy_id").alias("src"), F.col("rep").alias("dst")
    )
    sets = sets.select("rep", "employer_name", "set", F.size("set").alias("size")).checkpoint(eager=True)

    # 2. candidates by prefix filtering, shingles ordered rarest first.
    tokens = sets.select("rep", "employer_name", "size", F.explode("set").alias("token"))
    df = tokens.groupBy("employer_name", "token").agg(F.count(F.lit(1)).alias("_df"))
    ranked = tokens.join(df.hint("merge"), ["employer_name", "token"]).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("rep").orderBy("_df", "token"))
    )
    prefix = ranked.where(F.col("_rank") <= _prefix_length(F.col("size"), threshold)).select(
        "rep", "employer_name", "size", "token"
    )
    a = prefix.select(F.col("rep").alias("rep_a"), "employer_name", "token", F.col("size").alias("size_a"))
    b = prefix.select(F.col("rep").alias("rep_b"), "employer_name", "token", F.col("size").alias("size_b"))
    sizes_fit = F.least("size_a", "size_b") >= F.lit(threshold) * F.greatest("size_a", "size_b") - F.lit(_SLACK)
    candidates = (
        a.join(b.hint("merge"), ["employer_name", "token"])
        .where((F.col("rep_a") < F.col("rep_b")) & sizes_fit)
        .select("rep_a", "rep_b")
        .distinct()
    )

    # 3. exact verification.
    set_a = sets.select(F.col("rep").alias("rep_a"), F.col("set").alias("set_a"))
    set_b = sets.select(F.col("rep").alias("rep_b"), F.col("set").alias("set_b"))
    verified = candidates.join(set_a.hint("merge"), "rep_a").join(set_b.hint("merge"), "rep_b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    similar = verified.where(shared.cast("double") / union >= F.lit(threshold)).select(
        F.col("rep_a").alias("src"), F.col("rep_b").alias("dst")
    )
    return same.unionByName(similar)


def repost_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``vacancy_id, group_id, group_size`` for vacancies in a group of two
    or more; ``group_id`` is the group's smallest vacancy id."""
    links = repost_links(docs, threshold).checkpoint(eager=True)
    nodes = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()
    groups = connected_components(nodes, links)
    return groups.where(F.col("component_size") >= 2).select(
        F.col("node").alias("vacancy_id"), F.col("component").alias("group_id"),
        F.col("component_size").alias("group_size"),
    )

