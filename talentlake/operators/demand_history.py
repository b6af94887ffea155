"""Skill demand as it stood at the end of each month.

The last version that a vacancy has in a month holds until the next month in which it was fetched. Its skills are
added in the first month and taken off again in the other; summed up over time, these changes
give every month's counts without rebuilding silver once per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.numeric import pct
from talentlake.functions.time import instant, utc_wall_clock
from talentlake.operators import marts as M
from talentlake.operators import silver as S
from talentlake.operators import tagging
from talentlake.sources.dictionary import distinct_terms


def _month(column: str) -> Column:
    return F.trunc(utc_wall_clock(instant(F.col(column))).cast("date"), "month")


def _standing(changes: DataFrame, last: Column, *key: str) -> DataFrame:
    """``*key, month, count`` for every month up to ``last`` from summed-up changes (``*key, month, change``); zeros are left out."""
    per_month = changes.groupBy(*key, "month").agg(F.sum("change").alias("change")).where("change != 0")
    so_far = Window.partitionBy(*key).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), last)
    steps = per_month.select(*key, "month", F.sum("change").over(so_far).alias("count"), until.alias("until")).where("count > 0")
    return steps.select(*key, "count", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"))


def skill_demand_history(bronze: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``month, skill, vacancy_count, total, pct_of_vacancies``: the frequency mart over the versions fetched by the end of each month (UTC).

    ``total`` counts the month's active vacancies, those without skills included. Months without a fetch repeat what stood before.
    """
    last = bronze.agg(F.max(_month("fetched_at"))).first()[0]
    versions = S.latest_per_key(bronze.withColumn("month", _month("fetched_at")), ["id", "month"])
    following = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    held = S.active_only(versions.select("id", "month", "archived", "key_skills", "description", following.alias("until")))
    tagged = tagging.tag(held.withColumnRenamed("id", "vacancy_id"), dictionary, keep=["month", "until"])

    def changes(rows: DataFrame, *key: str) -> DataFrame:
        ends = F.array(F.struct(F.col("month"), F.lit(1).alias("change")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("change")))
        return rows.select(*key, F.explode(ends).alias("end")).select(*key, "end.*").where("month is not null")

    until = F.lit(last).cast("date")
    skills = _standing(changes(M.explode_skills(tagged, "month", "until"), "skill"), until, "skill")
    totals = _standing(changes(held.select("month", "until", F.lit(0).alias("all")), "all"), until, "all")  # one row per month
    both = skills.join(totals.select("month", F.col("count").alias("total")), "month")
    return both.select("month", "skill", F.col("count").alias("vacancy_count"), "total", pct(F.col("count"), F.col("total")).alias("pct_of_vacancies"))


def dictionary_impact(silver: DataFrame, current: DataFrame, following: DataFrame) -> DataFrame:
    """``skill, count_before, count_after, change``: skills whose vacancy counts change when the dictionary ``following`` replaces ``current``.

    Only terms that one of the two lacks can change, so only these are looked for. A vacancy that lists such a term as a
    structured skill keeps it either way.
    """
    now, then = distinct_terms(current), distinct_terms(following)
    changed = now.join(then, "term", "left_anti").withColumn("now", F.lit(True)).unionByName(then.join(now, "term", "left_anti").withColumn("now", F.lit(False)))
    changed = changed.withColumn("first", F.lit(True))
    parts = tagging.tag(silver, changed, with_parts=True)
    uses = parts.select(F.explode("skills").alias("term"), "names").withColumn("listed", F.array_contains("names", F.col("term")))
    counts = uses.join(changed.select("term", "now"), "term").groupBy("term", "now").agg(F.count("listed").alias("with"), F.count_if("listed").alias("without"))
    before, after = (F.when(side, F.col("with")).otherwise(F.col("without")) for side in (F.col("now"), ~F.col("now")))
    return counts.select(F.col("term").alias("skill"), before.alias("count_before"), after.alias("count_after"), (after - before).alias("change")).where("change != 0")
