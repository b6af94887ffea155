"""Approximate statistics, the skill network and repost groups against
exact plain-Python computations over the same tagged vacancies."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import regex

from talentlake.operators import approx as AP
from talentlake.operators import graph as G
from talentlake.operators import marts as M
from talentlake.operators import reposts as RP
from talentlake.plans import network, views
from talentlake.plans.context import Inputs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def tagged_rows(spark, folder):
    return Inputs(spark, folder).tagged().select("vacancy_id", "employer_name", "skills").collect()


def exact_pairs(rows):
    pairs = Counter()
    for r in rows:
        for a, b in combinations(sorted(set(r["skills"])), 2):
            pairs[(a, b)] += 1
    return pairs


def test_distinct_skills_within_error(spark, folder, tagged_rows):
    skills, counts = defaultdict(set), Counter()
    for r in tagged_rows:
        skills[r["employer_name"]].update(r["skills"])
        counts[r["employer_name"]] += 1
    got = {r["employer_name"]: r for r in network.approx_distinct_skills_by_employer(spark, folder).collect()}
    assert set(got) == set(counts)
    for name, row in got.items():
        exact = len(skills[name])
        assert row["vacancies"] == counts[name]
        assert abs(row["approx_distinct_skills"] - exact) <= max(0.05 * exact, 1)


def test_salary_quartiles_within_rank_window(spark, folder):
    silver = Inputs(spark, folder).silver.select("currency", "salary_from").collect()
    values = defaultdict(list)
    for r in silver:
        if r["currency"] is not None and r["salary_from"] is not None:
            values[r["currency"]].append(r["salary_from"])
    got = network.approx_salary_quantiles(spark, folder).collect()
    assert {r["currency"] for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r["currency"]])
        n = len(ordered)
        assert r["n"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_frequent_pairs_follow_the_bounds(spark, folder, tagged_rows):
    exact = exact_pairs(tagged_rows)
    n = len(tagged_rows)
    got = {(r["skill_a"], r["skill_b"]): r["est_count"] for r in network.approx_skill_pair_counts(spark, folder).collect()}
    for pair, est in got.items():
        assert exact[pair] <= est <= exact[pair] + 0.001 * n
        assert exact[pair] >= 0.001 * n
    assert all(pair in got for pair, c in exact.items() if c >= 0.002 * n)


def _components(nodes, edges):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in nodes:
        members[find(v)].append(v)
    return {v: (min(ms), len(ms)) for ms in members.values() for v in ms}


def test_skill_clusters_are_components(spark, folder, tagged_rows):
    freq = Counter(s for r in tagged_rows for s in set(r["skills"]))
    pairs = exact_pairs(tagged_rows)
    edges = [(a, b) for (a, b), c in pairs.items() if c / (freq[a] + freq[b] - c) >= 0.2]
    expected = _components(list(freq), edges)
    got = {r["skill"]: (r["cluster"], r["cluster_size"]) for r in network.skill_cluster_components(spark, folder).collect()}
    assert got == expected


def test_centrality_is_pagerank(spark, folder, tagged_rows):
    nodes = sorted({s for r in tagged_rows for s in r["skills"]})
    index = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in exact_pairs(tagged_rows).items():
        w[index[a], index[b]] = w[index[b], index[a]] = c
    out = w.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = score[out == 0].sum()
        flow = (score / np.where(out == 0, 1, out)) @ w
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - score).max() < 1e-15:
            break
        score = new
    got = {r["skill"]: r["score"] for r in network.skill_centrality_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for s, i in index.items():
        assert abs(got[s] - score[i]) <= 1e-6 * score[i]


def test_components_of_a_built_graph(spark):
    nodes = spark.createDataFrame([(v,) for v in "abcdefg"], "node string")
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d"), ("d", "d"), ("g", "c")], "src string, dst string")
    got = {r["node"]: (r["component"], r["component_size"]) for r in G.connected_components(nodes, edges).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "g": ("a", 4), "d": ("d", 2), "e": ("d", 2), "f": ("f", 1)}


def _shingle_sets(texts):
    out = {}
    for vid, text in texts.items():
        words = regex.findall(r"[\p{L}\p{N}]+", text or "")
        out[vid] = {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}
    return out


def test_repost_groups_on_built_texts(spark):
    base = "senior data engineer spark kafka airflow python sql cloud platform team remote work"
    docs = [
        ("v1", "acme", base),
        ("v2", "acme", base + " bonus"),  # near duplicate of v1
        ("v3", "acme", base),  # same text as v1
        ("v4", "acme", "junior analyst excel reporting dashboards"),
        ("v5", "other", base),  # same text, other employer
        ("v6", None, base),  # no employer: never linked
        ("v7", "acme", "two words"),  # no shingles
        ("v8", "other", base + " bonus"),
        ("v9", "Ёлка", "инженер данных ёлка спарк кафка питон"),  # made-up text
        ("v10", "Ёлка", "инженер данных ёлка спарк кафка питон sql"),
    ]
    df = spark.createDataFrame(docs, "vacancy_id string, employer_name string, text string")
    split = df.select("vacancy_id", "employer_name", RP.words(df["text"]).alias("words"))
    got = {r["vacancy_id"]: (r["group_id"], r["group_size"]) for r in
           RP.repost_groups(split.select("vacancy_id", "employer_name", RP.shingles("words").alias("shingles"))).collect()}
    sets = _shingle_sets({d[0]: d[2] for d in docs})
    employer = {d[0]: d[1] for d in docs}
    edges = [
        (a, b) for a, b in combinations(sets, 2)
        if employer[a] is not None and employer[a] == employer[b] and sets[a] and sets[b]
        and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    ]
    expected = {v: g for v, g in _components(list(sets), edges).items() if g[1] >= 2}
    assert got == expected
    assert got["v1"] == ("v1", 3) and "v6" not in got and "v7" not in got
    # 4 shared of 5 shingles: exactly on the threshold, so linked.
    assert got["v9"] == got["v10"] == ("v10", 2)


def test_repost_groups_on_tables(spark, folder):
    silver = Inputs(spark, folder).silver
    from talentlake.operators import tagging

    cleaned = tagging.clean_descriptions(silver, keep=["employer_name"]).collect()
    sets = _shingle_sets({r["vacancy_id"]: r["clean_text"] for r in cleaned})
    employer = {r["vacancy_id"]: r["employer_name"] for r in cleaned}
    by = defaultdict(list)
    for v, e in employer.items():
        if e is not None and sets[v]:
            by[e].append(v)
    edges = [(a, b) for vs in by.values() for a, b in combinations(vs, 2)
             if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8]
    expected = {v: g for v, g in _components(list(sets), edges).items() if g[1] >= 2}
    got = {r["vacancy_id"]: (r["group_id"], r["group_size"]) for r in network.repost_groups(spark, folder).collect()}
    assert got == expected


def test_views_are_registered_and_read_only(spark, data_root):
    folder = str(data_root / "sf0.001")
    counts = {r["view_name"]: r["rows"] for r in views.register_analytics_views(spark, folder).collect()}
    assert set(counts) == set(views.VIEW_NAMES)
    assert counts["vacancies"] == counts["vacancy_skills"] == Inputs(spark, folder).silver.count()
    assert views.ad_hoc(spark, "SELECT * FROM vacancy_skill_long", 5).count() == min(5, counts["vacancy_skill_long"])
    with pytest.raises(Exception):
        spark.sql("INSERT INTO vacancies SELECT * FROM vacancies")
    assert spark.table("vacancies").count() == counts["vacancies"]


def test_repost_links_broadcast_no_shingles(spark, scratch_dir):
    # A small file can hold many shingles: Spark takes each table made from it for a small one.
    made = spark.createDataFrame([("v1", "acme", ["a b c", "b c d"]), ("v2", "acme", ["a b c", "b c d"])],
                                 "vacancy_id string, employer_name string, shingles array<string>")
    made.write.parquet(f"{scratch_dir}/docs")
    links = RP.repost_links(spark.read.parquet(f"{scratch_dir}/docs"))
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in links.collect()] == [("v2", "v1")]


def test_frequent_pairs_shuffle_no_skill_lists(spark):
    tagged = spark.createDataFrame([("1", ["a", "b", "rare"]), ("2", ["b", "a"]), ("3", [])], "vacancy_id string, skills array<string>")
    pairs = AP.frequent_pairs(tagged, M.skill_frequency(tagged, 3), 3, 0.5)
    assert "hashpartitioning(vacancy_id" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [("a", "b", 2)]
