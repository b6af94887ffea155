"""Salary statistics against pandas group computations over the same silver
and skill tags."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from talentlake.plans import silver_layer
from talentlake.plans.context import Inputs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return str(data_root / request.param)


def _frame(rows, columns):
    return pd.DataFrame([tuple(r) for r in rows], columns=columns)


def _stated(df):
    return df[df["currency"].notna() & (df["salary_from"].notna() | df["salary_to"].notna())]


def _median(values):
    values = sorted(v for v in values if v is not None and not pd.isna(v))
    if not values:
        return None
    mid = len(values) // 2
    return float(values[mid]) if len(values) % 2 else (values[mid - 1] + values[mid]) / 2.0


def _mean(values):
    values = [v for v in values if v is not None and not pd.isna(v)]
    return sum(values) / len(values) if values else None


def _close(a, b):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _key(value):
    return None if value is None or (isinstance(value, float) and math.isnan(value)) else value


def test_salary_by_skill(spark, folder):
    tagged = Inputs(spark, folder).tagged().select("skills", "salary_from", "salary_to", "currency").collect()
    rows = [(s, r["currency"], r["salary_from"], r["salary_to"]) for r in tagged for s in set(r["skills"])]
    df = _stated(pd.DataFrame(rows, columns=["skill", "currency", "salary_from", "salary_to"]).astype(object))
    got = {(r["skill"], r["currency"]): r for r in silver_layer.salary_by_skill(spark, folder).collect()}
    groups = df.groupby(["skill", "currency"], dropna=False)
    assert set(got) == set(groups.groups)
    for key, g in groups:
        r = got[key]
        assert r["vacancies"] == len(g)
        assert _close(r["avg_from"], _mean(g["salary_from"]))
        assert _close(r["avg_to"], _mean(g["salary_to"]))
        assert _close(r["median_from"], _median(g["salary_from"]))


def test_salary_by_experience(spark, folder):
    silver = Inputs(spark, folder).silver.select("experience_name", "currency", "salary_from", "salary_to").collect()
    df = _stated(_frame(silver, ["experience_name", "currency", "salary_from", "salary_to"]).astype(object))
    got = {(r["experience_name"], r["currency"]): r for r in silver_layer.salary_by_experience(spark, folder).collect()}
    expected_keys = {(_key(e), c) for e, c in zip(df["experience_name"], df["currency"])}
    assert set(got) == expected_keys
    for (level, currency), r in got.items():
        g = df[(df["experience_name"].map(_key) == level) if level is not None else df["experience_name"].isna()]
        g = g[g["currency"] == currency]
        assert r["vacancies"] == len(g)
        assert _close(r["median_from"], _median(g["salary_from"]))
        froms = [v for v in g["salary_from"] if v is not None and not pd.isna(v)]
        tos = [v for v in g["salary_to"] if v is not None and not pd.isna(v)]
        assert r["min_from"] == (min(froms) if froms else None)
        assert r["max_to"] == (max(tos) if tos else None)


def test_employer_salary_summary(spark, folder):
    silver = Inputs(spark, folder).silver.select("employer_name", "currency", "salary_from", "salary_to").collect()
    df = _stated(_frame(silver, ["employer_name", "currency", "salary_from", "salary_to"]).astype(object))
    df = df[df["employer_name"].notna()]
    got = {(r["employer_name"], r["currency"]): r for r in silver_layer.employer_salary_summary(spark, folder).collect()}
    groups = df.groupby(["employer_name", "currency"])
    assert set(got) == set(groups.groups)
    for key, g in groups:
        r = got[key]
        assert r["vacancies"] == len(g)
        assert r["with_from"] == int(g["salary_from"].notna().sum())
        assert _close(r["avg_from"], _mean(g["salary_from"]))
        assert _close(r["median_from"], _median(g["salary_from"]))
        assert _close(r["median_to"], _median(g["salary_to"]))
