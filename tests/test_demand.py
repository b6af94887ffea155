"""Demand tables against plain counting over the tagged vacancies, on the regular tables and on odd rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from talentlake.operators import association as A
from talentlake.operators import marts as M
from talentlake.operators import recommend as R
from talentlake.operators.tagging import long_view
from talentlake.plans.context import Inputs
from tests.helpers import assert_same_rows

ODD = "vacancy_id string, skills array<string>, employer_name string, experience_name string, area_id string, area_name string, employment_id string, employment_name string, _query string, published_at string"


@pytest.fixture(scope="module", params=["regular", "odd"])
def tagged(request, spark, sf_small):
    if request.param == "regular":
        return Inputs(spark, sf_small).tagged().cache()
    rows = [("1", ["b", "a"], "X", None, None, None, "f", "Full", " Data ", "2026-03-01T01:00:00+0300"), ("2", [], "X", "low", "7", "Here", None, None, "data", "soon"),
            ("3", ["a"], None, "low", "7", "Here", "f", "Full", "DATA\t", None), ("4", ["a", "c", "b"], "x", "low", None, None, "f", "Full", "ä", "2026-03-02T00:00:00+0000")]
    return spark.createDataFrame(rows, ODD).cache()


@pytest.fixture(scope="module")
def rows(tagged):
    return [r.asDict() for r in tagged.collect()]


def _share(n: int, total: int) -> float:
    return float((Decimal(n) * 100 / Decimal(total)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def _demand(rows, key) -> tuple[Counter, Counter]:
    """Vacancies per group and skill, and per group."""
    return Counter((key(r), s) for r in rows for s in r["skills"]), Counter(key(r) for r in rows)


def test_demand_by_employer_and_its_top_skills(tagged, rows):
    counts, totals = _demand([r for r in rows if r["employer_name"] is not None], lambda r: r["employer_name"])
    expected = [(e, s, n, totals[e], _share(n, totals[e])) for (e, s), n in counts.items()]
    mart = M.skill_by_employer(tagged)
    assert_same_rows(mart.collect(), expected, digits=2)
    top = defaultdict(list)
    for e, s, n, _, share in sorted(expected, key=lambda r: (r[0], -r[2], r[1])):
        top[e].append((e, len(top[e]) + 1, s, n, share))
    assert_same_rows(M.employer_top_skills(mart, 3).collect(), [r for found in top.values() for r in found[:3]], digits=2)
    all_totals = Counter(r["employer_name"] for r in rows)
    assert_same_rows(M.employer_totals(tagged).collect(), [(e, n, sum(r["employer_name"] == e and bool(r["skills"]) for r in rows)) for e, n in all_totals.items()])


@pytest.mark.parametrize(("job", "key", "label"), [(M.skill_demand_by_area, "area_id", "area_name"), (M.skill_demand_by_employment, "employment_id", "employment_name")])
def test_demand_by_area_and_employment(tagged, rows, job, key, label):
    counts, totals = _demand(rows, lambda r: r[key])
    names = {r[key]: r[label] for r in rows if r[label] is not None}
    assert_same_rows(job(tagged).collect(), [(g, names.get(g), s, n, totals[g], _share(n, totals[g])) for (g, s), n in counts.items()], digits=2)


def test_demand_by_search_text_and_week(tagged, rows):
    counts, totals = _demand(rows, lambda r: r["_query"].strip().lower())
    assert_same_rows(M.skill_demand_by_search_query(tagged).collect(), [(g, s, n, totals[g], _share(n, totals[g])) for (g, s), n in counts.items()], digits=2)

    def week(row):
        try:
            day = dt.datetime.fromisoformat(row["published_at"] or "").astimezone(dt.UTC).date()
        except ValueError:
            return None
        return day - dt.timedelta(day.weekday())

    counts, totals = _demand([r for r in rows if week(r)], week)
    assert_same_rows(M.weekly_skill_trend(tagged).collect(), [(g, s, n, totals[g], _share(n, totals[g])) for (g, s), n in counts.items()], digits=2)


def test_ranks_totals_and_long_view(tagged, rows):
    counts, _ = _demand(rows, lambda r: r["experience_name"])
    ranked = [(g, s, n, 1 + sum(other > n for (h, _), other in counts.items() if h == g)) for (g, s), n in counts.items()]
    assert_same_rows(M.skill_rank_by_experience(M.skill_by_experience(tagged)).collect(), ranked)
    filled = sum(bool(r["skills"]) for r in rows)
    assert tuple(M.tag_totals(tagged).first()) == (len(rows), filled, len(rows) - filled, sum(len(r["skills"]) for r in rows))
    assert_same_rows(long_view(tagged).collect(), [(r["vacancy_id"], s, k) for r in rows for k, s in enumerate(r["skills"])])


def test_association_of_pairs(tagged, rows):
    single = Counter(s for r in rows for s in r["skills"])
    both = Counter((a, b) for r in rows for a in r["skills"] for b in r["skills"] if a != b)
    frequency, pairs = M.skill_frequency(tagged), M.skill_combinations(tagged)
    expected = [(a, b, n, n / len(rows), n / single[a], n / single[a] / (single[b] / len(rows))) for (a, b), n in both.items()]
    assert_same_rows(A.pair_association(frequency, pairs, len(rows)).collect(), expected)
    assert_same_rows(A.pair_jaccard(frequency, pairs).collect(), [(a, b, n, n / (single[a] + single[b] - n)) for (a, b), n in both.items() if a < b])


def test_gaps_at_the_target_level(spark, tagged, rows):
    counts, _ = _demand(rows, lambda r: r["experience_name"])
    levels = sorted({g for g, _ in counts if g is not None})
    users = [(1, ["A", None], levels[0]), (2, None, levels[-1]), (3, ["a"], None), (4, ["a"], "elsewhere"), (5, ["SQL", "Python"], levels[0])]
    expected = []
    for user, known, level in users:
        mine = {s.lower() for s in known or [] if s}
        open_skills = sorted((-n, s) for (g, s), n in counts.items() if g == level and level is not None and s not in mine)
        expected += [(user, k, s, -n) for k, (n, s) in enumerate(open_skills[:5], 1)]
    profiles = spark.createDataFrame(users, "user_id long, skills array<string>, target_level string")
    assert_same_rows(R.level_skill_gaps(profiles, M.skill_by_experience(tagged), 5).collect(), expected)
