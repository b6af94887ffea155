"""Graph algorithms over node and edge DataFrames, iterated in Spark.

Both algorithms repeat a join of the edges with the current node values and
a grouped reduction, so each step is a distributed shuffle (the node values
are broadcast when small) and only a convergence scalar reaches the driver.
Each step's node values are written as a reliable checkpoint in the
session's checkpoint folder, which cuts the lineage: a lost executor costs
at most one step.

* :func:`connected_components` – minimum-label propagation with jumps:
  every node takes the smallest label among itself and its neighbours, then
  that label's own label, until no label changes.  Labels are node names, so a component's label is its smallest
  member.
* :func:`pagerank` – power iteration of weighted PageRank, the score of
  nodes without edges spread evenly over all nodes, until the largest
  relative change of a score is below a tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.config import checkpoint_dir


def undirected(edges: DataFrame, *extra: str) -> DataFrame:
    """Each ``src, dst`` edge in both directions (plus ``extra`` columns)."""
    forward = edges.select("src", "dst", *extra)
    backward = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *extra)
    return forward.unionByName(backward)


def connected_components(nodes: DataFrame, edges: DataFrame, max_steps: int = 200) -> DataFrame:
    """``node, component, component_size`` for every node of ``nodes``
    (column ``node``); ``edges`` has ``src, dst`` between nodes.  The
    component is its smallest node by code point.  Labels jump: a node also
    takes its label's own label, so steps grow with the logarithm of the
    longest chain.  Raises an error if labels still change after
    ``max_steps``."""
    checkpoint_dir(nodes.sparkSession)
    links = undirected(edges.where(F.col("src") != F.col("dst"))).distinct().checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint(eager=True)
    for _ in range(max_steps):
        offered = links.join(labels.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.min("label").alias("_offer")
        )
        nearer = labels.join(offered.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", "label", F.least("label", F.coalesce("_offer", "label")).alias("_nearer")
        )
        jumps = nearer.where(F.col("_nearer") < F.col("node")).select(
            F.col("node").alias("_nearer"), F.col("_nearer").alias("_jump")
        )
        updated = nearer.join(jumps, "_nearer", "left").select(
            "node",
            F.coalesce("_jump", "_nearer").alias("label"),
            (F.coalesce("_jump", "_nearer") < F.col("label")).alias("_changed"),
        ).checkpoint(eager=True)
        labels = updated.select("node", "label")
        if updated.where(F.col("_changed")).isEmpty():
            break
    else:
        raise RuntimeError(f"components still change after {max_steps} steps")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "component_size")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             max_steps: int = 10_000) -> DataFrame:
    """``node, score`` of weighted PageRank; ``edges`` has ``src, dst,
    weight`` once per undirected pair (used in both directions).  Scores
    sum to 1."""
    checkpoint_dir(nodes.sparkSession)
    both = undirected(edges.where(F.col("src") != F.col("dst")), "weight")
    out_weight = both.groupBy("src").agg(F.sum("weight").alias("_w"))
    transitions = both.join(out_weight, "src").select(
        "src", "dst", (F.col("weight").cast("double") / F.col("_w")).alias("p")
    ).checkpoint(eager=True)
    n = nodes.select("node").distinct().count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score")).limit(0)
    base = (1.0 - damping) / n
    flagged = nodes.select("node").distinct().join(
        out_weight.select(F.col("src").alias("node"), F.lit(False).alias("_dangling")), "node", "left"
    ).select("node", F.coalesce("_dangling", F.lit(True)).alias("dangling"))
    scores = flagged.select("node", "dangling", F.lit(1.0 / n).alias("score")).checkpoint(eager=True)
    dangling_mass = scores.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_steps):
        received = transitions.join(scores.select(F.col("node").alias("src"), "score"), "src").groupBy("dst").agg(
            F.sum(F.col("score") * F.col("p")).alias("_in")
        )
        spread = damping * dangling_mass / n
        updated = scores.join(received.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", "dangling",
            (F.lit(base) + F.lit(spread) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score"),
            F.col("score").alias("_old"),
        ).checkpoint(eager=True)
        stats = updated.agg(
            F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(F.lit(0.0))).alias("dangling_mass"),
        ).first()
        scores = updated.select("node", "dangling", "score")
        dangling_mass = stats["dangling_mass"] or 0.0
        if stats["change"] is None or stats["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"scores still change after {max_steps} steps")
    return scores.select("node", "score")
