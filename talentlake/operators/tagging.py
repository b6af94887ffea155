"""Skill tagging of silver vacancies.

Each vacancy's skills are its structured key skills (lower-cased, not limited
to the dictionary) followed by the dictionary terms found in its cleaned
description, keeping the first occurrence of each string.

The dictionary is one constant list, filtered by what a cleaned text column,
computed once, contains; the plan is the same for every dictionary size.
Tagging is a narrow, per-row projection: no shuffle.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.functions.skills import key_skill_names, merge_skills
from talentlake.functions.text import strip_html
from talentlake.sources.dictionary import collect_terms


def _empty() -> Column:
    """An empty list of skill names."""
    return F.array().cast("array<string>")


def clean_descriptions(silver: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``vacancy_id, clean_text`` (plus ``keep`` columns): the lower-cased
    plain text that skill matching reads."""
    cols = ["vacancy_id"] + [c for c in (keep or []) if c != "vacancy_id"]
    return silver.select(*cols, strip_html(F.col("description")).alias("clean_text"))


def term_hits(text: Column, terms: list[tuple[int, str, str]]) -> Column:
    """Distinct dictionary terms found in ``text``, in dictionary order; none for NULL.

    Texts are searched in Python, whose substring search takes a fraction of the time of Spark's. A whole word
    is also a substring, so its pattern is only tried where the text contains the term."""
    if not terms:
        return _empty()
    whole = lambda term: re.compile(rf"{term}(?<!\w{term})(?!\w)")  # the term comes first, as Python looks for a literal start quickly
    rules = [(term, whole(re.escape(term)) if kind == "word" else None) for _, term, kind in terms]

    @F.arrow_udf("array<string>")
    def hits(texts: pa.Array) -> pa.Array:
        found = lambda text: [term for term, word in rules if term in text and (word is None or word.search(text))]
        return pa.array([[] if text is None else found(text) for text in texts.to_pylist()], pa.list_(pa.string()))

    return hits(text)


def description_hits(silver: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``vacancy_id, hits``: distinct terms found in the cleaned description,
    in dictionary order; never NULL."""
    terms = collect_terms(dictionary)
    cleaned = clean_descriptions(silver)
    return cleaned.select("vacancy_id", term_hits(F.col("clean_text"), terms).alias("hits"))


def structured_names(silver: DataFrame) -> DataFrame:
    """``vacancy_id, names``: lower-cased structured key skills, all-or-nothing
    for malformed lists; never NULL."""
    return silver.select("vacancy_id", key_skill_names(F.col("key_skills")).alias("names"))


def tag(silver: DataFrame, dictionary: DataFrame, keep: list[str] | None = None,
        with_parts: bool = False) -> DataFrame:
    """``vacancy_id, skills`` for every silver vacancy (plus ``keep`` columns,
    and ``names``/``hits`` when ``with_parts``).

    The cleaned text is projected on its own before the per-term matches, so
    the HTML regex runs once per row rather than once per term.
    """
    terms = collect_terms(dictionary)
    keep = [c for c in (keep or []) if c != "vacancy_id"]
    staged = silver.select(
        "vacancy_id", *keep,
        key_skill_names(F.col("key_skills")).alias("names"),
        strip_html(F.col("description")).alias("clean_text"),
    )
    matched = staged.select("vacancy_id", *keep, "names", term_hits(F.col("clean_text"), terms).alias("hits"))
    parts = ["names", "hits"] if with_parts else []
    return matched.select("vacancy_id", merge_skills(F.col("names"), F.col("hits")).alias("skills"), *keep, *parts)


def retag_changed(previous: DataFrame, silver: DataFrame, changed: DataFrame, dictionary: DataFrame,
                  keep: list[str] | None = None) -> DataFrame:
    """Tags of ``silver`` built from an earlier tagging ``previous`` of it.

    ``changed`` (``vacancy_id``) must name every vacancy whose silver row was
    inserted, replaced or removed since ``previous`` was tagged with the same
    dictionary.  Those rows are tagged anew; every other tag is carried over,
    so the text matcher runs over the changed rows only.  ``changed`` is the
    small side of both joins (a day's new ids), which adaptive execution
    broadcasts once its size is measured.
    """
    fresh = tag(silver.join(changed, "vacancy_id", "left_semi"), dictionary, keep=keep)
    kept = previous.join(changed, "vacancy_id", "left_anti")
    return kept.unionByName(fresh.select(*previous.columns))


def vacancy_skills(silver: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The vacancy skills table: ``vacancy_id, skills``."""
    return tag(silver, dictionary).select("vacancy_id", "skills")


def long_view(tags: DataFrame) -> DataFrame:
    """One row per tagged skill: ``vacancy_id, skill_name, position`` (from 0);
    vacancies with an empty list give no row."""
    exploded = tags.select("vacancy_id", F.posexplode_outer("skills").alias("position", "skill_name"))
    return exploded.where(F.col("skill_name").isNotNull()).select(
        "vacancy_id", "skill_name", F.col("position").cast("int").alias("position")
    )
