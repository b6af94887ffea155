"""Vacancies that fit users: those that ask for most of what a user knows.

Users with equal skills at one level are searched for once, as are vacancies that ask for the same. The searches and the skill lists
of a level are dealt into blocks, and every block of searches meets every block of lists in a task of its own. There each skill has the
set of lists that ask for it, so a search adds up the sets of its skills and keeps its best few lists. Memory is bounded by the
sizes of the blocks, and only those few lists per search leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.config import checkpoint_dir
from talentlake.functions.skills import known_skills

SEARCHES_PER_BLOCK = 20_000
LISTS_PER_BLOCK = 100_000

# A skill that fewer lists than one in so many ask for is kept as their places, any other as a flag for each list.
RARE = 16

FOUND = "search long, listing long, known_count int, lacking int, first string"


def _best(order: list[Column], k: int, *group: str):
    """Keeps the first ``k`` rows per group."""
    def keep(df: DataFrame) -> DataFrame:
        return df.withColumn("_n", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("_n") <= k).drop("_n")
    return keep


def _listings(tagged: DataFrame, k: int) -> DataFrame:
    """``level, asks, first, vacancies``: distinct sets of skills asked for at a level, with their first ``k`` vacancies."""
    rows = tagged.where("experience_name is not null and size(skills) > 0").select(
        F.col("experience_name").alias("level"), F.array_sort("skills").alias("asks"), "vacancy_id", "skills")
    few = rows.transform(_best([F.col("vacancy_id")], k, "level", "asks"))
    vacancies = F.array_sort(F.collect_list(F.struct("vacancy_id", "skills")))  # k at most
    return few.groupBy("level", "asks").agg(vacancies.alias("vacancies"), F.min("vacancy_id").alias("first"))


def _search_block(k: int):
    """Finds, for each search of a block, the ``k`` best lists of a block of lists."""
    def asking_lists(asks: pa.ListArray, kind: np.dtype) -> dict[str, np.ndarray]:
        """For each skill the lists that ask for it: their places, or one flag of type ``kind`` per list where many do."""
        skills = asks.flatten().dictionary_encode()
        codes = skills.indices.to_numpy()
        places = pc.list_parent_indices(asks).to_numpy()[np.argsort(codes, kind="stable")]
        found = np.split(places, np.cumsum(np.bincount(codes))[:-1])
        for i, lists in enumerate(found):
            if len(lists) * RARE >= len(asks):
                found[i] = np.zeros(len(asks), kind)
                found[i][lists] = 1
        return dict(zip(skills.dictionary.to_pylist(), found))

    def search(searches: pa.Table, lists: pa.Table) -> pa.Table:
        lists = lists.append_column("asked", pc.list_value_length(lists["asks"])).sort_by([("asked", "ascending"), ("first", "ascending")])
        kind = np.min_scalar_type(pc.max(pc.list_value_length(searches["known"])).as_py() or 0)  # holds the highest count
        askers = asking_lists(lists["asks"].combine_chunks(), kind) if len(searches) and len(lists) else {}
        rows, best, counts = [], [], []
        for row, known in enumerate(searches["known"].to_pylist() if askers else []):
            count = np.zeros(len(lists), kind)
            for asking in (askers[skill] for skill in known if skill in askers):
                if asking.dtype == kind:
                    count += asking
                else:
                    count[asking] += 1
            left, most = k, int(count.max())
            while left and most:  # of lists with equal counts the shorter ones come first, as sorted
                places = np.flatnonzero(count == most)[:left]
                rows += [row] * len(places)
                best.append(places)
                counts += [most] * len(places)
                left, most = left - len(places), most - 1
        places, counts = np.concatenate([np.zeros(0, "int64"), *best]), np.array(counts, "int32")
        taken = lists.select(["listing", "asked", "first"]).take(places)
        return pa.table({
            "search": searches["search"].take(np.array(rows, "int64")), "listing": taken["listing"], "known_count": counts,
            "lacking": pc.subtract(taken["asked"], pa.array(counts)), "first": taken["first"]})
    return search


def _best_lists(searches: DataFrame, listings: DataFrame, k: int, searches_per_block: int, lists_per_block: int) -> DataFrame:
    """``search, listing, known_count, lacking, first``: the ``k`` best lists of each search, from all lists of its level."""
    blocks = lambda df, size, name: df.groupBy("level").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))
    sizes = blocks(searches, searches_per_block, "search_blocks").join(blocks(listings, lists_per_block, "list_blocks"), "level").checkpoint()
    tasks = sizes.agg(F.sum(F.col("search_blocks") * F.col("list_blocks"))).first()[0] or 1
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    own = lambda key, name: F.pmod(F.xxhash64(key), F.col(name)).cast("int")
    pair = ["level", "search_block", "list_block"]
    left = searches.join(F.broadcast(sizes), "level").select(
        "level", own("search", "search_blocks").alias("search_block"), every("list_blocks").alias("list_block"), "search", "known")
    right = listings.join(F.broadcast(sizes), "level").select(
        "level", every("search_blocks").alias("search_block"), own("listing", "list_blocks").alias("list_block"), "listing", "asks", "first")
    met = left.repartition(tasks, *pair).groupBy(*pair).cogroup(right.repartition(tasks, *pair).groupBy(*pair)).applyInArrow(_search_block(k), FOUND)
    return met.transform(_best([F.col("known_count").desc(), F.col("lacking"), F.col("first")], k, "search"))


def vacancy_matches(profiles: DataFrame, tagged: DataFrame, k: int = 5, searches_per_block: int = SEARCHES_PER_BLOCK,
                    lists_per_block: int = LISTS_PER_BLOCK) -> DataFrame:
    """``user_id, rank, vacancy_id, known_count, missing``: per user the ``k`` vacancies at exactly their target level
    that ask for most of their skills, then for fewest others, then by id. Vacancies asking for none of them don't count.
    """
    checkpoint_dir(tagged.sparkSession)
    listings = _listings(tagged, k).withColumn("listing", F.xxhash64("level", "asks")).checkpoint()
    users = profiles.where("target_level is not null").select("user_id", F.col("target_level").alias("level"), F.array_sort(known_skills(F.col("skills"))).alias("known"))
    searches = users.select("level", "known").where(F.size("known") > 0).distinct().withColumn("search", F.xxhash64("level", "known")).checkpoint()
    found = _best_lists(searches, listings, k, searches_per_block, lists_per_block)

    answers = found.join(listings.select("listing", F.explode("vacancies").alias("vacancy")), "listing").select("search", "known_count", "lacking", "vacancy.*")
    answers = answers.transform(_best([F.col("known_count").desc(), F.col("lacking"), F.col("vacancy_id")], k, "search"))
    matches = users.join(searches.select("level", "known", "search"), ["level", "known"]).join(answers, "search")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("known_count").desc(), "lacking", "vacancy_id"))
    return matches.select(
        "user_id", place.cast("int").alias("rank"), "vacancy_id", F.col("known_count").cast("long").alias("known_count"),
        F.array_except("skills", "known").alias("missing"))
