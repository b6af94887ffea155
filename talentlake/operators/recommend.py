"""Skill advice for many users at once.

Profiles are ``user_id, skills, target_level``; a user's known skills are the
profile's elements lower-cased (untrimmed), NULL elements dropped.

Gap advice ranks the demand marts globally (or per level) once.  A user who
knows ``m`` skills finds the first ``k`` unknown skills within the first
``k + m`` ranks, so only the ranks of the skills the user knows are looked up
(an equi-join on the skill) and the answer ranks are produced per user from
an integer sequence: no user-by-candidate product is formed.

Co-occurrence advice is a sparse product: each known skill is joined with its
partners in the pair mart (both directions), known skills are left out, scores
are summed per ``(user, candidate)`` and a per-user top-k window keeps ``k``
rows. Users are dealt over the tasks first, so that with a pair mart small enough
to broadcast their many candidates are summed and ranked where they arise and
never shuffled.

Advice comes in no order: to sort it, Spark would work all of it out twice, first
to find where to cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.config import checkpoint_dir
from talentlake.functions.skills import known_skills

BROADCAST_ROW_LIMIT = 200_000

# Users whose candidates one task sums up at a time, some hundred each.
USERS_PER_TASK = 10_000


def _known(profiles: DataFrame) -> DataFrame:
    return profiles.select("user_id", "target_level", known_skills(F.col("skills")).alias("known"))


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``df`` when its row count, known to be ``rows``, is small."""
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


def _ranked_gaps(users: DataFrame, ranked: DataFrame, group: list[str], k: int, measure: str = "vacancy_count") -> DataFrame:
    """First ``k`` unknown ranked skills per user.

    ``users``: ``user_id, *group, known``; ``ranked``: ``*group, skill, _rank,
    measure`` with ranks 1, 2, ... per group and at least ``k + m`` ranks kept
    for a user knowing ``m`` skills (or all of them).
    """
    exploded = users.select("user_id", *group, F.explode_outer("known").alias("skill")).where(
        F.col("skill").isNotNull()
    )
    known_ranks = (
        exploded.join(ranked.select(*group, "skill", "_rank"), [*group, "skill"])
        .groupBy("user_id")
        .agg(F.collect_list("_rank").alias("_known_ranks"))
    )
    per_user = users.join(known_ranks, "user_id", "left").select(
        "user_id", *group, F.coalesce(F.col("_known_ranks"), F.array().cast("array<int>")).alias("_kr")
    )
    candidates = F.filter(
        F.sequence(F.lit(1), F.lit(k) + F.size("_kr")), lambda r: ~F.array_contains(F.col("_kr"), r)
    )
    picks = per_user.select(
        "user_id", *group, F.posexplode_outer(F.slice(candidates, 1, k)).alias("_pos", "_rank")
    ).where(F.col("_rank").isNotNull())
    joined = picks.join(ranked, [*group, "_rank"])
    return joined.select(
        "user_id", (F.col("_pos") + 1).cast("int").alias("rank"), "skill", F.col(measure).cast("long").alias(measure)
    )


def skill_gaps(profiles: DataFrame, frequency: DataFrame, k: int = 5) -> DataFrame:
    """``user_id, rank, skill, vacancy_count``: per user the ``k`` most
    demanded skills not known, ties by skill name."""
    users = _known(profiles).select("user_id", "known")
    m = users.agg(F.max(F.size("known"))).first()[0] or 0
    keep = k + max(int(m), 0)
    top = frequency.orderBy(F.col("vacancy_count").desc(), F.col("skill")).limit(keep)
    ranked = top.select(
        "skill", "vacancy_count",
        F.row_number().over(Window.orderBy(F.col("vacancy_count").desc(), F.col("skill"))).cast("int").alias("_rank"),
    )
    ranked = _maybe_broadcast(ranked, keep)
    return _ranked_gaps(users, ranked, [], k)


def level_skill_gaps(profiles: DataFrame, by_experience: DataFrame, k: int = 5) -> DataFrame:
    """``user_id, rank, skill, vacancy_count``: per user the ``k`` most
    demanded unknown skills at the exact experience level the user targets;
    users with no or an unknown target level get no rows."""
    users = _known(profiles).where(F.col("target_level").isNotNull()).select(
        "user_id", F.col("target_level").alias("_level"), "known"
    )
    m = users.agg(F.max(F.size("known"))).first()[0] or 0
    keep = k + max(int(m), 0)
    window = Window.partitionBy("experience_name").orderBy(F.col("vacancy_count").desc(), F.col("skill"))
    ranked = (
        by_experience.where(F.col("experience_name").isNotNull())
        .withColumn("_rank", F.row_number().over(window).cast("int"))
        .where(F.col("_rank") <= keep)
        .select(F.col("experience_name").alias("_level"), "skill", "vacancy_count", "_rank")
    )
    return _ranked_gaps(users, ranked, ["_level"], k)


def next_skills(profiles: DataFrame, combinations: DataFrame, k: int = 5) -> DataFrame:
    """``user_id, rank, skill, score``: per user the ``k`` unknown skills with
    the highest summed co-occurrence with the known ones (score > 0), ties by
    skill name."""
    users = _known(profiles).select("user_id", "known")
    tasks = users.count() // USERS_PER_TASK + 1
    known = users.repartition(tasks, "user_id").select("user_id", "known", F.explode_outer("known").alias("known_skill")).where(
        F.col("known_skill").isNotNull()
    )
    checkpoint_dir(profiles.sparkSession)
    combinations = combinations.checkpoint()
    partners = combinations.select(
        F.col("skill_a").alias("known_skill"), F.col("skill_b").alias("skill"), F.col("co_occurrence_count").alias("w")
    ).unionByName(combinations.select(
        F.col("skill_b").alias("known_skill"), F.col("skill_a").alias("skill"), F.col("co_occurrence_count").alias("w")
    ))
    partners = _maybe_broadcast(partners, 2 * combinations.count())
    unknown = known.join(partners, "known_skill").where(~F.array_contains("known", F.col("skill"))).groupBy("user_id", "skill").agg(
        F.sum("w").cast("long").alias("score")
    )
    window = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("skill"))
    top = unknown.where(F.col("score") > 0).withColumn("rank", F.row_number().over(window).cast("int"))
    return top.where(F.col("rank") <= k).select("user_id", "rank", "skill", "score")


def all_advice(gaps: DataFrame, level_gaps: DataFrame, nexts: DataFrame) -> DataFrame:
    """``user_id, kind, rank, skill, value`` for the three kinds of advice."""
    return (
        gaps.select("user_id", F.lit("gap").alias("kind"), "rank", "skill", F.col("vacancy_count").alias("value"))
        .unionByName(level_gaps.select("user_id", F.lit("level_gap").alias("kind"), "rank", "skill",
                                       F.col("vacancy_count").alias("value")))
        .unionByName(nexts.select("user_id", F.lit("next").alias("kind"), "rank", "skill", F.col("score").alias("value")))
    )


def explain_advice(advice: DataFrame, profiles: DataFrame, frequency: DataFrame, by_experience: DataFrame, combinations: DataFrame) -> DataFrame:
    """``user_id, skill, kinds, vacancy_count, pct_of_vacancies, level_count, known_skills, known_counts``: the evidence behind ``all_advice``.

    One row per user and advised skill. ``level_count`` is the skill's demand at the user's target level. ``known_skills`` are the
    skills of the user that vacancies ask for together with it, most often first, and ``known_counts`` how often.
    """
    advised = advice.groupBy("user_id", "skill").agg(F.array_sort(F.collect_set("kind")).alias("kinds"))  # three kinds, already in ASCII order
    rows = advised.join(_known(profiles), "user_id")
    pair = rows.select("user_id", "skill", F.explode("known").alias("known_skill"))
    pair = pair.withColumns({"skill_a": F.least("skill", "known_skill"), "skill_b": F.greatest("skill", "known_skill")})
    evidence = F.array_sort(F.collect_list(F.struct((-F.col("co_occurrence_count")).alias("n"), "known_skill")))
    together = pair.join(combinations, ["skill_a", "skill_b"]).groupBy("user_id", "skill").agg(evidence.alias("together"))
    level = by_experience.select(F.col("experience_name").alias("target_level"), "skill", F.col("vacancy_count").alias("level_count"))
    rows = rows.drop("known").join(frequency, "skill", "left").join(level, ["target_level", "skill"], "left").join(together, ["user_id", "skill"], "left")
    listed = lambda of, kind: F.coalesce(F.transform("together", of), F.array().cast(f"array<{kind}>"))
    return rows.select(
        "user_id", "skill", "kinds", "vacancy_count", "pct_of_vacancies", "level_count",
        listed(lambda t: t["known_skill"], "string").alias("known_skills"), listed(lambda t: -t["n"], "bigint").alias("known_counts"))
