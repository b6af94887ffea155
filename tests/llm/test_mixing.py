"""Rates against a direct solver, and default targets that are met."""

from __future__ import annotations

import numpy as np

from talentlake.llm.mixing import fit_rates, mixing_rates


def _members(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, tokens long, posterior array<double>")


def test_rates_equal_a_direct_solver(spark):
    """Coordinate descent on the same squared distance, from the same start, over all rates at once."""
    rng = np.random.default_rng(4)
    p = rng.dirichlet([0.3, 0.3, 0.3], 40)
    tokens = rng.integers(1, 200, 40)
    targets = np.array([3.0, 0.2, 1.0]) * tokens.sum()
    found = fit_rates(_members(spark, [(k, int(tokens[k]), p[k].tolist()) for k in range(40)]), targets).orderBy("doc_id").collect()
    used = np.array([r["rate"] for r in found])
    a = p.T * tokens
    metric = np.linalg.inv((p.T * tokens) @ p)
    distance = lambda r: (a @ r - targets) @ metric @ (a @ r - targets)
    direct = np.ones(40)
    for _ in range(3000):
        for k in range(40):
            slope = a[:, k] @ metric @ (a @ direct - targets)
            direct[k] = max(0.0, direct[k] - slope / (a[:, k] @ metric @ a[:, k]))
    assert used.min() >= 0 and distance(used) <= distance(direct) * 1.01 + 1e-3 * tokens.sum()


def test_default_targets_are_met_and_keep_every_document(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rates = mixing_rates(docs, docs.selectExpr("doc_id", "text", "lang as domain")).collect()
    p, tokens, rate = (np.array([r[c] for r in rates], float) for c in ("posterior", "tokens", "rate"))
    before, after = p.T @ tokens, p.T @ (tokens * rate)
    assert rate.min() >= 1 and len(rates) == docs.count()
    shares = np.sqrt(before) / np.sqrt(before).sum()
    assert np.allclose(after / after.sum(), shares, rtol=1e-3)
