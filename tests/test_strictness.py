"""Rules that hold at every dictionary size and for every JSON text."""

from __future__ import annotations

import re
from itertools import combinations

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from talentlake.functions import json as J
from talentlake.operators.marts import normalize_query
from talentlake.operators.tagging import term_hits
from talentlake.plans import demand, silver_layer, views


@pytest.mark.parametrize("size", [3, 2000])
def test_dictionary_hits_are_the_same_at_every_size(spark, size):
    terms = ["", "r", "sql", "c++", "a\\Eb"] + [f"term{k}" for k in range(size)]
    texts = ["a  r sql", "postgresql term1999 c++", "for rust", "", None, "x a\\Eb term2"]
    rules = [(k, t, "word" if len(t) < 3 else "substring") for k, t in enumerate(terms)]
    found = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select("k", term_hits(F.col("t"), rules).alias("h")).collect()
    hit = lambda text, term, kind: term in text if kind == "substring" else re.search(rf"(?<!\w){re.escape(term)}(?!\w)", text)
    assert {r["k"]: r["h"] for r in found} == {k: [t for _, t, kind in rules if text is not None and hit(text, t, kind)] for k, text in enumerate(texts)}


def test_json_with_anything_after_its_value_is_refused(spark):
    # deliberately broken records
    bad = ['{"id":"1"} junk', '{"id":"1"}{"id":"2"}', '{"id":"1"},{"id":"2"}', '{"id":', "", "NaN", None, '{"id":"1"}]']
    good = ['{"id":"1"}', ' {"id":"1"} ', '{"id":"1","x":["a",{"b":null}]}']
    rows = spark.createDataFrame([(t,) for t in bad + good], "t string").select("t", J.json_str(J.parse(F.col("t")), "$.id").alias("id")).collect()
    assert [r["id"] for r in rows] == [None] * len(bad) + ["1"] * len(good)


def test_normalize_querys_lose_white_space_of_any_kind(spark):
    assert spark.createDataFrame([("\t Data Engineer \n",)], "q string").select(normalize_query(F.col("q"))).first()[0] == "data engineer"


def test_ad_hoc_statements_only_read(spark):
    spark.range(3).createOrReplaceTempView("numbers_to_keep")
    assert views.ad_hoc(spark, "WITH n AS (SELECT id FROM numbers_to_keep) SELECT sum(id) AS s FROM n;").first()["s"] == 3
    for statement in ("DROP VIEW numbers_to_keep", "CREATE TABLE x AS SELECT 1", "SELECT 1) ; DROP VIEW numbers_to_keep --", "SET a=b"):
        with pytest.raises(ParseException):
            views.ad_hoc(spark, statement)
    assert spark.table("numbers_to_keep").count() == 3


def test_skill_pairs_equal_counting_by_hand(spark, sf_small):
    counts: dict[tuple[str, str], int] = {}
    for row in silver_layer.tag_vacancy_skills(spark, sf_small).collect():
        for pair in combinations(sorted(set(row["skills"])), 2):
            counts[pair] = counts.get(pair, 0) + 1
    found = demand.skill_combinations(spark, sf_small)
    a, b, n = found.columns[:3]
    assert {tuple(sorted((r[a], r[b]))): r[n] for r in found.collect()} == counts
