"""A Merkle manifest of documents: one root per language and one over all, with a proof for every row.

Leaves are numbered in order over all partitions and reduced superblock by superblock, 4096 nodes at
a time, until each language has one node; these are reduced alike. On the way back every superblock
meets the nodes outside it that its proofs need. The last such meeting finishes the reduction within
the superblock, joins its proofs and folds them at once. Only digests are shuffled, never texts.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentlake.llm.tables import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
BLOCK_LEVELS = 4

_NODES = "tree string, pos long, size long, digest string"
_PATHS = "tree string, pos long, name string, digest string, path array<string>, subroot string, root string"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over all fields: ``-`` for null, otherwise the number of UTF-8 bytes, a colon and the value."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def _parent(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(digests: list[str], size: int, height: int) -> list[list[str]]:
    """The levels of one superblock of a tree with ``size`` nodes, lowest first; ``height`` of them at most above the nodes."""
    levels = [digests]
    while size > 1 and len(levels) <= height:
        last = levels[-1]
        levels.append([_parent(last[k : k + FAN_OUT]) for k in range(0, len(last), FAN_OUT)])
        size = -(-size // FAN_OUT)
    return levels


def _siblings(levels: list[list[str]], place: int) -> list[str]:
    """What stands before and after a node's ancestor in its run, for each level of its superblock."""
    path = []
    for level in levels[:-1]:
        first = place - place % FAN_OUT
        path += ["".join(level[first:place]), "".join(level[place + 1 : first + FAN_OUT])]
        place //= FAN_OUT
    return path


def _fold(digest: str, path: list[str]) -> str:
    for before, after in zip(path[::2], path[1::2]):
        digest = sha256((before + digest + after).encode()).hexdigest()
    return digest


def _numbered(nodes: DataFrame, *order: Column) -> DataFrame:
    """``nodes`` (``tree`` and others) with ``pos``, their place in their tree by ``order``, and the tree's ``size``."""
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "ordered-nodes").withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("row").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = stored(runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "node-runs")
    return rows.join(runs, ["tree", "part"]).withColumn("pos", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _block(height: int) -> Column:
    return F.floor(F.col("pos") / FAN_OUT**height).alias("block")


def _reduced(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and what is left of them after each pass over superblocks, up to one node per tree."""

    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        top = _levels(block.sort_values("pos")["digest"].tolist(), size, height)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "size": [-(-size // FAN_OUT**height)], "digest": [top]})

    passes = [nodes]
    while True:
        below = passes[-1].select("tree", "pos", "size", "digest")
        passes.append(stored(below.groupBy("tree", _block(height)).applyInPandas(reduce, _NODES), "tree-nodes"))
        if passes[-1].where("size > 1").isEmpty():
            return passes


def _with_paths(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """The nodes with their path to the root, from the paths of their superblocks."""

    def join(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("pos"), above.iloc[0]
        levels = _levels(block["digest"].tolist(), int(block["size"].iloc[0]), height)
        paths = [_siblings(levels, k) + list(top["path"]) for k in range(len(block))]
        return block[["tree", "pos", "name", "digest"]].assign(path=paths, subroot=top["subroot"], root=top["root"])

    return nodes.groupBy("tree", _block(height)).cogroup(outer.groupBy("tree", "pos")).applyInPandas(join, _PATHS)


def _outer_paths(passes: list[DataFrame], top: DataFrame, down_to: int, height: int) -> DataFrame:
    """Paths of the nodes of pass ``down_to``, walking down from the trees' ``top``."""
    for nodes in reversed(passes[down_to:-1]):
        named = nodes if "name" in nodes.columns else nodes.withColumn("name", F.lit(""))
        top = stored(_with_paths(named.select("tree", "pos", "size", "digest", "name"), top, height), "outer-paths")
    return top


def audit_documents(docs: DataFrame, received: str = "received", height: int = BLOCK_LEVELS) -> DataFrame:
    """Check every document as it was received against the manifest of the documents as they are recorded.

    ``docs`` has the columns ``FIELDS`` and ``received``, the text that came back. Returns ``doc_id, leaf, subroot,
    root, proof, folded_root, verified``: ``proof`` lists the digests of the siblings on the way to the root, joined
    before and after the node of each level, and ``folded_root`` is what the received document gives with them.

    Leaves of a language ascend by ``doc_id``, and every 8 consecutive nodes become one until one is left. Languages follow in
    the order of their names, null first. ``height`` levels are reduced at a time; it does not change the result. Nulls are digested as such. Null ids come first and rows of one id follow by digest, each
    with a leaf of its own. Other columns are ignored, and an empty table gives an empty result.
    """
    fields = [F.col(c) for c in FIELDS]
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").alias("id"), leaf_digest(*fields).alias("digest"),
        leaf_digest(*fields[:-1], F.col(received)).alias("received"))
    leaves = stored(_numbered(leaves, F.col("id").asc_nulls_first(), F.col("digest"), F.col("received")), "leaves")
    passes = _reduced(leaves, height)
    languages = passes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    forest = _reduced(stored(_numbered(languages, F.col("name")), "subroots"), height)

    top = forest[-1].select("tree", "pos", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    top = _outer_paths(forest, top, 0, height).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", F.col("digest").alias("subroot"), "root")
    outer = _outer_paths(passes, top, 1, height)

    def finish(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("pos"), above.iloc[0]
        levels, path = _levels(block["digest"].tolist(), int(block["size"].iloc[0]), height), list(top["path"])
        proofs = [_siblings(levels, k) + path for k in range(len(block))]
        folded = [_fold(digest, proof) for digest, proof in zip(block["received"], proofs)]
        return pd.DataFrame({"doc_id": block["id"], "leaf": block["digest"], "subroot": top["subroot"], "root": top["root"], "proof": proofs, "folded_root": folded})

    rows = leaves.withColumn("id", F.col("id").cast("string"))  # as text, since pandas keeps numbers beside nulls as floats
    found = rows.groupBy("tree", _block(height)).cogroup(outer.groupBy("tree", "pos")).applyInPandas(
        finish, "doc_id string, leaf string, subroot string, root string, proof array<string>, folded_root string")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)).withColumn("verified", F.col("folded_root") == F.col("root"))
