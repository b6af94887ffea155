"""Jobs over stored tables and users, each against a plain computation of the same result."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from talentlake.functions.time import instant
from talentlake.operators import marts as M
from talentlake.operators.demand_history import dictionary_impact, skill_demand_history
from talentlake.operators.matches import vacancy_matches
from talentlake.plans import advice, views
from talentlake.plans.context import Inputs
from talentlake.sources.dictionary import load_dictionary
from talentlake.sources.tables import read_table
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def inputs(spark, sf_small) -> Inputs:
    return Inputs(spark, sf_small)


@pytest.fixture(scope="module")
def tagged(spark, inputs):
    return inputs.tagged().cache()


def test_demand_history_equals_a_mart_per_month(spark, inputs):
    found = defaultdict(list)
    for r in skill_demand_history(inputs.bronze, inputs.dictionary).collect():
        found[r["month"]].append((r["skill"], r["vacancy_count"], r["pct_of_vacancies"]))
    last = max(found)
    for month in (min(found), sorted(found)[2], last):
        end = F.lit(f"{month}T00:00:00+00:00").cast("timestamp") + F.expr("interval 1 month")
        part = Inputs(spark, inputs.folder)
        part.bronze = inputs.bronze.where(instant(F.col("fetched_at")) < end)
        assert_same_rows(found[month], M.skill_frequency(part.tagged()).collect())
    assert_same_rows(found[last], M.skill_frequency(inputs.tagged()).collect())


def test_months_without_a_fetch_repeat_what_stood_before(spark, inputs):
    row = lambda id, at, archived, skill: (id, at, archived, f'[{{"name": "{skill}"}}]', None)
    bronze = spark.createDataFrame(
        [row("1", "2025-11-30T23:00:00-02:00", False, "Ada"), row("1", "2026-03-02T00:00:00+00:00", True, "Ada"), row("2", "2026-02-01T00:00:00+00:00", False, "Ada"),
         row("3", "2026-04-09T00:00:00+00:00", None, "Ada")], "id string, fetched_at string, archived boolean, key_skills string, description string")
    found = [(str(r["month"]), r["vacancy_count"], r["total"]) for r in skill_demand_history(bronze, inputs.dictionary).orderBy("month").collect()]
    assert found == [("2025-12-01", 1, 1), ("2026-01-01", 1, 1), ("2026-02-01", 2, 2), ("2026-03-01", 1, 1), ("2026-04-01", 1, 1)]


def test_dictionary_impact_equals_tagging_with_both_dictionaries(spark, inputs):
    following = load_dictionary(read_table(spark, inputs.folder, "skill_terms_next"))
    before, after = ({r["skill"]: r["vacancy_count"] for r in M.skill_frequency(tagged).collect()} for tagged in (inputs.tagged(), _tagged_with(inputs, following)))
    expected = {(s, before.get(s, 0), after.get(s, 0), after.get(s, 0) - before.get(s, 0)) for s in {*before, *after} if before.get(s) != after.get(s)}
    assert {tuple(r) for r in dictionary_impact(inputs.silver, inputs.dictionary, following).collect()} == expected and expected
    swapped = dictionary_impact(inputs.silver, following, inputs.dictionary).collect()
    assert {(s, after, before, -change) for s, before, after, change in swapped} == expected
    assert dictionary_impact(inputs.silver, following, following).count() == 0


def _tagged_with(inputs, dictionary):
    other = Inputs(inputs.spark, inputs.folder)
    other.dictionary = dictionary
    return other.tagged()


def test_matches_equal_a_search_through_all_vacancies(spark, inputs, tagged):
    known = "array<string>"
    more = spark.createDataFrame([(1, ["SQL", "sql", None], "No experience"), (2, None, "No experience"), (3, ["python"], "Senior"), (4, ["python"], None)], f"user_id long, skills {known}, target_level string")
    profiles = inputs.profiles.select("user_id", "skills", "target_level").unionByName(more)
    vacancies = tagged.select("vacancy_id", "experience_name", "skills").collect()
    for k in (5, 2):
        expected = []
        for user in profiles.collect():
            mine = {s.lower() for s in user["skills"] or [] if s is not None}
            fits = []
            for v in vacancies:
                both = sum(s in mine for s in v["skills"])
                if both and user["target_level"] is not None and v["experience_name"] == user["target_level"]:
                    missing = [s for s in v["skills"] if s not in mine]
                    fits.append((-both, len(missing), v["vacancy_id"], missing))
            expected += [(user["user_id"], rank, v, -n, missing) for rank, (n, _, v, missing) in enumerate(sorted(fits)[:k], 1)]
        assert_same_rows(vacancy_matches(profiles, tagged, k).collect(), expected)
    assert vacancy_matches(profiles.limit(0), tagged).count() == 0


def test_matches_are_the_same_however_searches_and_lists_are_dealt_into_blocks(spark, inputs, tagged):
    profiles = inputs.profiles.select("user_id", "skills", "target_level")
    whole = vacancy_matches(profiles, tagged, 3).collect()
    assert whole
    assert_same_rows(vacancy_matches(profiles, tagged, 3, searches_per_block=40, lists_per_block=7).collect(), whole)


def test_explanations_give_the_counts_that_advice_was_summed_from(spark, inputs):
    found = advice.skill_advice_explanations(spark, inputs.folder).collect()
    given = defaultdict(dict)
    for r in spark.read.parquet(advice.storage.latest_version(spark, inputs.layout.recommendations)).collect():
        given[r["user_id"], r["skill"]][r["kind"]] = r["value"]
    pairs = {(r["skill_a"], r["skill_b"]): r["co_occurrence_count"] for r in M.skill_combinations(inputs.tagged()).collect()}
    known = {r["user_id"]: {s.lower() for s in r["skills"] or [] if s is not None} for r in inputs.profiles.collect()}
    assert {(r["user_id"], r["skill"]) for r in found} == set(given) and len(found) == len(given)
    for r in found:
        kinds = given[r["user_id"], r["skill"]]
        together = sorted((-n, s) for s in known[r["user_id"]] if (n := pairs.get(tuple(sorted((s, r["skill"]))))))
        assert r["kinds"] == sorted(kinds) and list(zip(r["known_counts"], r["known_skills"])) == [(-n, s) for n, s in together]
        assert kinds.get("gap", r["vacancy_count"]) == r["vacancy_count"] and kinds.get("level_gap", r["level_count"]) == r["level_count"]
        assert kinds.get("next", sum(r["known_counts"])) == sum(r["known_counts"])


def test_requests_that_would_change_anything_are_refused(spark, inputs):
    found = [tuple(r) for r in views.answer_readonly_sql(spark, inputs.folder).collect()]
    vacancies = inputs.silver.count()
    levels = inputs.silver.select("experience_id").distinct().count()
    assert found[1:] == [(2, "refused", None), (3, "answered", levels), (4, "refused", None), (5, "failed", None), (6, "refused", None), (7, "answered", min(vacancies, 100))]
    more = ["SELECT", "SET spark.sql.ansi.enabled = false", "SHOW VIEWS", "WITH a AS (SELECT 1) SELECT * FROM a", "SELECT 1; DROP VIEW vacancies", "SELECT 1/0"]
    assert [r["status"] for r in views.answer_requests(spark, more).collect()] == ["failed", "refused", "answered", "answered", "failed", "failed"]
    assert spark.table("vacancies").count() == vacancies
