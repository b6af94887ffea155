"""Repeated passages against a direct search through all windows."""

from __future__ import annotations

import re

import numpy as np

from talentlake.llm.recompression import without_repeats

SCHEMA = "doc_id long, text string, name int, copy string, names string"


def _texts() -> list[str | None]:
    rng = np.random.default_rng(9)
    word = lambda: f"w{int(rng.zipf(1.3)) % 400}"
    fresh = lambda n: [word() for _ in range(n)]
    shared = [fresh(n) for n in (13, 14, 20, 60, 300)]
    texts = []
    for k in range(160):
        words = fresh(int(rng.integers(0, 60)))
        for _ in range(rng.integers(0, 3)):
            passage = shared[rng.integers(0, 5)]
            cut = int(rng.integers(0, 6))
            words += passage[cut:] + fresh(int(rng.integers(0, 9)))
        texts.append(" ".join(words))
    base = fresh(200)
    texts += [" ".join(base[:k] + ["other"] + base[k:]) for k in range(0, 200, 9)]
    texts += [texts[3], texts[20], texts[20], "a " * 400, "a " * 300 + "b", "b " + "a " * 13, "a b " * 90, "x a b " * 40, None, "", " \n\t", "Ünï " * 20, "ünï " * 20]
    texts += [texts[7].replace(" ", "\n  "), texts[7].upper(), " ".join(base[:13]), " ".join(base[:12]), " ".join(["p"] * 12), " ".join(["p"] * 12)]
    return texts


def _expected(rows, window: int = 13) -> dict:
    """By id: number of words, of removed ones, and the kept words."""
    words = {key: re.findall(r"[^\x20\x09-\x0D]+", text or "") for key, text, *_ in rows}
    seen, found = set(), {}
    for key in sorted(words):
        w = words[key]
        windows = [tuple(w[k : k + window]) for k in range(len(w) - window + 1)]
        gone = {k + j for k, found_before in enumerate(x in seen for x in windows) if found_before for j in range(window)}
        seen.update(windows)
        found[key] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return found


def test_removed_words_equal_a_search_through_all_windows(spark):
    rows = [(k * 37 % 1009, text, 1, "x", "y") for k, text in enumerate(_texts())]
    found = without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == _expected(rows) and len(found) == len(rows)


def test_a_passage_over_many_partitions_stays_in_its_first_document(spark):
    passage = " ".join(f"p{k}" for k in range(20))
    rows = [(k, f"own{k} {passage} end{k}", 1, "x", "y") for k in range(600)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == _expected(rows)


def test_rows_without_id_repeated_ids_and_empty_tables(spark):
    text = " ".join(f"t{k}" for k in range(15))
    docs = spark.createDataFrame([(None, text, 1, "x", "y"), (4, text, 1, "x", "y"), (4, text, 1, "x", "y"), (9, text, 1, "x", "y")], SCHEMA)
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in without_repeats(docs).collect()) == [("4", 0), ("4", 0), ("9", 15), ("None", 0)]
    assert without_repeats(docs.limit(0)).count() == 0
