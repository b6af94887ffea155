"""The manifest against a tree built in memory by the definition."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from talentlake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree int, pos int"


def _hash(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*fields) -> str:
    return _hash("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)


def _reduce(nodes: list[str], proofs: dict[int, list]) -> str:
    """Root of a list of nodes; adds each node's siblings to ``proofs`` (index to levels of before and after)."""
    places = {k: k for k in proofs}
    while len(nodes) > 1:
        for k, place in places.items():
            run = place - place % 8
            proofs[k].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 8])))
            places[k] = place // 8
        nodes = [_hash(nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0]


def _expected(rows) -> list[tuple]:
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _leaf(*row[:5]), _leaf(*row[:4], row[5]), row[0]))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    subroots, inner = [], {}
    for name in names:
        trees[name].sort(key=lambda leaf: leaf[:4])
        inner[name] = {k: [] for k in range(len(trees[name]))}
        subroots.append(_reduce([leaf[2] for leaf in trees[name]], inner[name]))
    outer = {k: [] for k in range(len(names))}
    root = _reduce(subroots, outer)
    found = []
    for place, name in enumerate(names):
        for k, (_, _, leaf, received, doc_id) in enumerate(trees[name]):
            path, folded = inner[name][k] + outer[place], received
            for before, after in path:
                folded = _hash([before, folded, after])
            found.append((doc_id, leaf, subroots[place], root, "".join(b + a for b, a in path), folded, folded == root))
    return found


def _rows(n: int) -> list[tuple]:
    langs = [None, "en", "", "é", "z"] + [f"l{k}" for k in range(9)]
    rows = [(k, None if k % 11 == 0 else f"s{k % 3}", "en" if k % 2 else langs[k % 14], k, f"Téxt {k}", f"Téxt {k}" if k % 3 else f"téxt {k}", 1, 2) for k in range(n)]
    return rows + [(None, None, None, None, None, None, 1, 2), (5, "s", "only", 1, "x", "x", 1, 2), (7, "s1", "en", 7, "again", "again", 1, 2), (8, "s", "z", 1, "", None, 1, 2)]


@pytest.mark.parametrize(("height", "n"), [(1, 200), (4, 300)])
def test_manifest_equals_a_tree_built_in_memory(spark, height, n):
    """Low superblocks give several passes over few rows."""
    rows = _rows(n)
    found = merkle.audit_documents(spark.createDataFrame(rows, SCHEMA), height=height).withColumn("proof", F.array_join("proof", "")).collect()
    order = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(map(tuple, found), key=order) == sorted(_expected(rows), key=order)


def test_one_document_is_its_own_root_and_none_give_nothing(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "x", "x", 1, 2)], SCHEMA)
    row = merkle.audit_documents(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == _leaf(1, "s", "en", 1, "x") and row["proof"] == [] and row["verified"]
    assert merkle.audit_documents(one.limit(0)).count() == 0
