"""The skill dictionary.

Rows are ``(term_no, skill_name, category)``; ``term_no`` sets the match
order.  Terms are lower-cased without trimming.  A term that repeats after
lower-casing keeps its first position.  The dictionary is small (tens to a
few thousand terms): it is the only table whose rows reach the driver, where
they become a constant of the matching expression.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.functions.text import WORD_TERM_MAX_CHARS, normalize_skill, term_kind


def load_dictionary(terms: DataFrame, word_max_chars: int = WORD_TERM_MAX_CHARS) -> DataFrame:
    """``term_no, term, category, kind, first`` in ``term_no`` order.

    ``kind`` is ``'word'`` for terms of at most ``word_max_chars`` code points
    and ``'substring'`` otherwise; ``first`` marks the smallest ``term_no`` of
    each distinct term.
    """
    term = normalize_skill(F.col("skill_name"))
    by_term = Window.partitionBy("term")
    return (
        terms.select(F.col("term_no").cast("int").alias("term_no"), term.alias("term"), "category")
        .withColumn("kind", term_kind(F.col("term"), word_max_chars))
        .withColumn("first", F.col("term_no") == F.min("term_no").over(by_term))
        .select("term_no", "term", "category", "kind", "first")
        .orderBy("term_no")
    )


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary CSV with a ``skill_name,category`` header; file order
    becomes ``term_no`` (from 1)."""
    raw = spark.read.csv(path, header=True, schema="skill_name string, category string")
    ordered = raw.withColumn("_ord", F.monotonically_increasing_id())
    return ordered.select(
        F.row_number().over(Window.orderBy("_ord")).cast("int").alias("term_no"), "skill_name", "category"
    )


def distinct_terms(dictionary: DataFrame) -> DataFrame:
    """One row per distinct term at its first position: ``term_no, term, kind``."""
    return dictionary.where(F.col("first")).select("term_no", "term", "kind")


def collect_terms(dictionary: DataFrame) -> list[tuple[int, str, str]]:
    """Distinct ``(term_no, term, kind)`` in match order."""
    rows = distinct_terms(dictionary).orderBy("term_no").collect()
    return [(r["term_no"], r["term"], r["kind"]) for r in rows if r["term"] is not None]


def fingerprint(terms: list[tuple[int, str, str]]) -> str:
    """A digest of the collected terms, their order and matching rule: equal
    digests mean the dictionary tags every text the same way."""
    return hashlib.sha256(json.dumps(terms, ensure_ascii=False).encode("utf-8")).hexdigest()
