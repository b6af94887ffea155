"""Skill advice, bronze history and duplicate handling against plain-Python
computations over the same rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest

from talentlake.operators import recommend as R
from talentlake.plans import advice, demand, history_jobs, silver_layer
from talentlake.plans.context import Inputs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def demand_tables(spark, folder):
    tagged = Inputs(spark, folder).tagged().select("vacancy_id", "skills").collect()
    freq = Counter(s for r in tagged for s in set(r["skills"]))
    pairs = Counter()
    for r in tagged:
        for a, b in combinations(sorted(set(r["skills"])), 2):
            pairs[(a, b)] += 1
    return freq, pairs


def _known(skills):
    if skills is None:
        return set()
    return {s.lower() for s in skills if s is not None}


def _profiles(folder):
    return pd.read_parquet(f"{folder}/user_profiles.parquet").to_dict("records")


def test_skill_gaps_are_top_unknown(spark, folder, demand_tables):
    freq, _ = demand_tables
    expected = []
    for p in _profiles(folder):
        known = _known(None if p["skills"] is None else list(p["skills"]))
        ranked = sorted((s for s in freq if s not in known), key=lambda s: (-freq[s], s))[:5]
        expected += [(p["user_id"], i + 1, s, freq[s]) for i, s in enumerate(ranked)]
    got = [tuple(r) for r in advice.skill_gaps(spark, folder).select("user_id", "rank", "skill", "vacancy_count").collect()]
    assert Counter(got) == Counter(expected)


def test_next_skills_score_co_occurrence(spark, folder, demand_tables):
    _, pairs = demand_tables
    partners = defaultdict(Counter)
    for (a, b), c in pairs.items():
        partners[a][b] += c
        partners[b][a] += c
    expected = []
    for p in _profiles(folder):
        known = _known(None if p["skills"] is None else list(p["skills"]))
        score = Counter()
        for t in known:
            for s, c in partners[t].items():
                if s not in known:
                    score[s] += c
        ranked = sorted((s for s in score if score[s] > 0), key=lambda s: (-score[s], s))[:5]
        expected += [(p["user_id"], i + 1, s, score[s]) for i, s in enumerate(ranked)]
    got = [tuple(r) for r in advice.next_skills(spark, folder).select("user_id", "rank", "skill", "score").collect()]
    assert Counter(got) == Counter(expected)


def _bronze_rows(folder):
    df = pd.read_parquet(f"{folder}/bronze_vacancies.parquet")
    return df, [tuple(None if pd.isna(v) else v for v in row) for row in df.itertuples(index=False)]


def test_duplicate_batches_and_dedupe(spark, folder):
    df, rows = _bronze_rows(folder)
    at = list(df.columns).index("fetched_at")
    per_batch = defaultdict(list)
    for r in rows:
        per_batch[r[at]].append(r)
    expected = {
        b: (len(rs), len(set(rs)), len(rs) - len(set(rs))) for b, rs in per_batch.items() if len(set(rs)) < len(rs)
    }
    got = {r["fetched_at"]: (r["rows"], r["distinct_rows"], r["repeated_rows"])
           for r in silver_layer.duplicate_batch_report(spark, folder).collect()}
    assert got == expected
    deduped = history_jobs.dedupe_bronze_history(spark, folder)
    kept = [tuple(r) for r in deduped.select(*df.columns).collect()]
    assert Counter(kept) == Counter(set(rows))


def test_lifecycle_summarises_versions(spark, folder):
    df, _ = _bronze_rows(folder)
    df = df.assign(_ts=pd.to_datetime(df["fetched_at"], utc=True, format="ISO8601").dt.tz_localize(None))
    got = {r["vacancy_id"]: r for r in history_jobs.vacancy_lifecycle(spark, folder).collect()}
    assert set(got) == set(df["id"])
    for vid, rows in df.groupby("id"):
        r = got[vid]
        assert pd.Timestamp(r["first_seen"]) == rows["_ts"].min()
        assert pd.Timestamp(r["last_seen"]) == rows["_ts"].max()
        assert r["versions"] == rows["_ts"].nunique()
        archived = rows[rows["archived"].astype(object).map(lambda v: v is not None and bool(v))]
        if len(archived):
            assert pd.Timestamp(r["first_archived"]) == archived["_ts"].min()
        else:
            assert r["first_archived"] is None
        last = rows[rows["_ts"] == rows["_ts"].max()]["archived"]
        allowed = {"archived" if v is True else "active" if v is False else "unknown" for v in last.astype(object)}
        assert r["status"] in allowed


def test_top_k_and_totals(spark, folder, demand_tables):
    freq, _ = demand_tables
    top = [tuple(r) for r in demand.top_k_skills(spark, folder).select("skill", "vacancy_count").collect()]
    assert top == [(s, freq[s]) for s in sorted(freq, key=lambda s: (-freq[s], s))[:10]]


def test_next_skills_shuffle_no_candidates(spark):
    profiles = spark.createDataFrame([(1, ["A", "b"], None), (2, None, None)], "user_id long, skills array<string>, target_level string")
    pairs = spark.createDataFrame([("a", "b", 9), ("a", "c", 2), ("b", "c", 3), ("b", "d", 4)], "skill_a string, skill_b string, co_occurrence_count long")
    advised = R.next_skills(profiles, pairs)
    dealt_by = re.findall(r"hashpartitioning\(([^)]*)\)", advised._jdf.queryExecution().executedPlan().toString())
    assert not [keys for keys in dealt_by if "skill#" in keys]
    assert [tuple(r) for r in advised.collect()] == [(1, 1, "c", 5), (1, 2, "d", 4)]


def test_all_advice_is_worked_out_once(spark):
    profiles = spark.createDataFrame([(1, ["a"], "x")], "user_id long, skills array<string>, target_level string")
    frequency = spark.createDataFrame([("a", 9), ("b", 4)], "skill string, vacancy_count long")
    levels = spark.createDataFrame([("x", "c", 3)], "experience_name string, skill string, vacancy_count long")
    pairs = spark.createDataFrame([("a", "b", 2)], "skill_a string, skill_b string, co_occurrence_count long")
    advice = R.all_advice(R.skill_gaps(profiles, frequency), R.level_skill_gaps(profiles, levels), R.next_skills(profiles, pairs))
    assert "rangepartitioning" not in advice._jdf.queryExecution().executedPlan().toString()  # for which Spark samples all rows first
    assert {tuple(r) for r in advice.collect()} == {(1, "gap", 1, "b", 4), (1, "level_gap", 1, "c", 3), (1, "next", 1, "b", 2)}


def test_demand_history_tags_each_version_once(spark, sf_small):
    plan = history_jobs.skill_demand_history(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "size(array_distinct(" not in plan  # a filter that would tag all texts a second time
