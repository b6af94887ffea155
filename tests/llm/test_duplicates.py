"""Exact and near duplicates against direct comparisons."""

from __future__ import annotations

import re

import numpy as np
import pytest

from talentlake.llm.chosen_path import similar_groups, without_near_duplicates
from talentlake.llm.content_sort import duplicate_groups, without_duplicates

SCHEMA = "doc_id long, text string, part int, label string"


def _rows() -> list[tuple]:
    rng = np.random.default_rng(1)
    words = [f"w{k}" for k in range(900)]
    base = [words[k] for k in rng.integers(0, 900, 120)]
    rows = []
    for k in range(120):  # one dense group of near copies
        text = list(base)
        for j in rng.integers(0, 120, k % 9):
            text[j] = words[rng.integers(0, 900)]
        rows.append(" ".join(text))
    rows += [" ".join([words[j] for j in rng.integers(0, 900, 40)] + base[:40]) for _ in range(60)]  # a shared passage
    rows += [rows[130].replace(" ", "\t\n "), rows[130].upper(), rows[3], rows[3] + " ", None, "", " \n", "Ab c", "ab C", "one"] + ["same text here"] * 90
    return [(k * 7 % 1009, text, k, "x") for k, text in enumerate(rows)]


def _components(rows: list[tuple], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for key, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[key] = {tuple(w[k : k + width]) for k in range(max(len(w) - width, 0) + 1)} if w else set()
    found = {key: key for key in sets}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and found[a] != found[b]:
                low, high = sorted((found[a], found[b]))
                found = {k: low if v == high else v for k, v in found.items()}
    return found


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs_compared(spark, width, percent):
    rows = _rows()
    found = similar_groups(spark.createDataFrame(rows, SCHEMA), width, percent).collect()
    expected = _components(rows, width, percent)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found) and len(found) == len(rows)


def test_exact_duplicates_equal_grouping_by_normalised_text(spark):
    rows = _rows()
    groups: dict[str, list[int]] = {}
    for key, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    expected = {(k, min(g), len(g), k == min(g)) for g in groups.values() for k in g}
    docs = spark.createDataFrame(rows, SCHEMA)
    found = duplicate_groups(docs).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected
    left = without_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(min(g) for g in groups.values())


def test_copies_in_several_partitions_stay_one_group_among_texts_with_the_same_start(spark):
    texts = ["the same header " * 5 + f"body {k}" for k in range(60)]
    docs = spark.createDataFrame([(k, texts[k % 60], 0, "x") for k in range(1200)], SCHEMA)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = duplicate_groups(docs).collect()
    finally:
        spark.conf.set(setting, before)
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found} == {(k, k % 60, 20, k < 60) for k in range(1200)}


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0, "x"), (1, "a b", 0, "x"), (None, "a b", 0, "x"), (None, "other", 0, "x")], SCHEMA)
    assert [r["kept"] for r in duplicate_groups(docs).where("text_sha256 = sha2('a b', 256)").collect()].count(True) == 1
    assert without_duplicates(docs).count() == 2
    assert without_near_duplicates(docs).count() == 4
    nothing = docs.limit(0)
    assert duplicate_groups(nothing).count() == similar_groups(nothing).count() == without_duplicates(nothing).count() == 0
