"""Near duplicates by a chosen-path similarity join of shingle sets.

Equal sets are first merged into one representative. Each of several independent trees
then branches the representatives: a node picks, by its own path, one or two of their
minwise tokens (1 / similarity on average), and those that agree on one meet in its child.
Pairs in small nodes are compared exhaustively. A large node is first tied to one of its
members, which joins dense groups with few comparisons; only large nodes that still hold
unconnected documents branch on. Where a node doesn't come apart within a few levels, its documents outside the largest
linked group are compared with all others, in blocks of rows. Sketches rule out unlikely pairs and every link is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.tables import stored
from talentlake.llm.text_arrays import mix, shingle_sets, text_blocks
from talentlake.operators.graph import connected_components

TOKENS = 64
TREES = 16
SMALL_NODE = 12
LEVELS = 4
BLOCK_ROWS = 768

_rng = np.random.default_rng(77)
_FLIPS = _rng.integers(0, 2**32, TOKENS, dtype=np.uint32)
_FACTORS = _rng.integers(0, 2**32, TOKENS, dtype=np.uint32) | np.uint32(1)


def _sketching(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches = [], [], []
            for block in text_blocks(batch["text"]):
                for shingles in shingle_sets(block, width):
                    sizes.append(len(shingles))
                    if len(shingles):
                        high = (shingles >> np.uint64(32)).astype(np.uint32)
                        tokens = np.full(TOKENS, 2**32 - 1, np.uint32)
                        for k in range(0, len(high), 2048):
                            tokens = np.minimum(tokens, ((high[k : k + 2048, None] ^ _FLIPS) * _FACTORS).min(0))
                        keys.append(shingles.sum().tobytes() + mix(shingles ^ np.uint64(0xA5A5)).sum().tobytes())
                        sketches.append(tokens.tobytes())
                    else:
                        keys.append(None)
                        sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "same", "sketch"])

    return sketch


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for block in text_blocks(batch["text"]):
                found = [s.view(np.int64) for s in shingle_sets(block, width)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(found)), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])
                row += len(found)

    return sets


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


def _branching(similarity: float):
    """Children of each node: its path chooses one token, and a second one so often that 1 / similarity are chosen on average."""

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, path = _tokens(batch["sketch"]), batch["node"].to_numpy().view(np.uint64)
            chance = mix(path ^ np.uint64(0x5EED))
            first = (chance % np.uint64(TOKENS)).astype(np.int64)
            second = (first + 1 + ((chance >> np.uint64(8)) % np.uint64(TOKENS - 1)).astype(np.int64)) % TOKENS
            twice = np.flatnonzero((chance >> np.uint64(32)).astype(np.float64) / 2**32 < 1 / similarity - 1)
            rows = np.concatenate([np.arange(len(path)), twice])
            chosen = np.concatenate([first, second[twice]])
            child = mix(mix(path[rows] + chosen.astype(np.uint64)) ^ tokens[rows, chosen].astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(child.view(np.int64)), batch["id"].take(pa.array(rows))], ["node", "id"])

    return branch


def _alike(least: float):
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                share = (_tokens(batch["sketch_a"]) == _tokens(batch["sketch_b"])).mean(1)
                yield batch.select(["a", "b"]).filter(pa.array(share >= least))

    return alike


def _linking(percent: int):
    """Links between documents of different labels in one block of a node, or between two of its blocks; one per document and label."""

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        labels = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        block, sets = table["block"].to_numpy(), table["shingles"].combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        _, place = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(place, kind="stable")
        place, owner = place[order], owner[order]
        both = np.zeros((len(sizes), len(sizes)), np.float32)
        for first in range(0, int(place[-1]) + 1 if len(place) else 0, 2048):
            some = slice(*np.searchsorted(place, (first, first + 2048)))
            has = np.zeros((len(sizes), 2048), np.float32)
            has[owner[some], place[some] - first] = 1
            both += has @ has.T
        alike = 100 * both >= percent * (sizes[:, None] + sizes - both)
        alike &= labels[:, None] != labels
        if table["high"][0].as_py() > table["low"][0].as_py() + 1:  # neighbouring blocks are compared within, too
            alike &= block[:, None] != block
        a, b = np.nonzero(np.triu(alike))
        _, once = np.unique(a * (len(sizes) + 1) + labels[b], return_index=True)
        return pa.table({"src": table["id"].take(pa.array(a[once])), "dst": table["id"].take(pa.array(b[once]))})

    return link


class _Join:
    """The state of one join: documents, sketches of the representatives, and the threshold."""

    def __init__(self, docs: DataFrame, sketches: DataFrame, width: int, percent: int):
        self.docs, self.sketches, self.width, self.percent = docs.select("doc_id", "text"), sketches, width, percent
        self.kind = sketches.schema["id"].dataType.simpleString()

    def branch(self, nodes: DataFrame) -> DataFrame:
        """``node, id`` one level below ``nodes`` (``node, id, sketch``), without nodes of a single member."""
        below = nodes.select("node", "id", "sketch").mapInArrow(_branching(self.percent / 100), f"node long, id {self.kind}").distinct()
        below = stored(below, "join-nodes")
        sizes = below.groupBy("node").agg(F.count("id").alias("size"), F.min("id").alias("pivot")).where("size > 1")
        return below.join(sizes, "node")

    def sets(self, ids: DataFrame) -> DataFrame:
        """``id, shingles``: the full sets of the documents in ``ids``.

        The ids are written first, so that Spark knows their size and leaves the texts in place where it can broadcast them.
        """
        wanted = stored(ids.distinct().withColumnRenamed("id", "doc_id"), "wanted-ids")
        texts = self.docs.join(wanted, "doc_id", "left_semi")
        return stored(texts.mapInArrow(_sets(self.width), f"id {self.kind}, shingles array<long>"), "shingle-sets")

    def links_within(self, nodes: DataFrame, sets: DataFrame) -> DataFrame:
        """Links between documents of different labels in the same node (``nodes`` as ``_unconnected`` gives them), found on full sets.

        The blocks of documents outside the node's main label come first. Each of them meets every later block; those of the main label, linked already, never meet.
        """
        apart, linked = (F.ceil(F.col(c) / BLOCK_ROWS).cast("int") for c in ("others", "linked"))
        block = F.pmod(F.xxhash64("id"), F.when(F.col("label") == F.col("main"), F.col("b")).otherwise(F.col("a"))).cast("int")
        lows = F.sequence(F.lit(0), F.col("a") - 1)
        rows = (
            nodes.withColumns({"a": apart, "b": linked}).withColumn("block", block + F.when(F.col("label") == F.col("main"), F.col("a")).otherwise(0))
            .withColumn("other", F.explode(F.when(F.col("block") < F.col("a"), F.sequence(F.lit(0), F.col("a") + F.col("b") - 1)).otherwise(lows))).where("other != block")
            .select("node", "id", "label", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        )
        found = rows.join(sets, "id").groupBy("node", "low", "high").applyInArrow(_linking(self.percent), f"src {self.kind}, dst {self.kind}")
        return stored(found, "links")

    def links(self, pairs: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
        """Those of the pairs ``a, b`` whose full sets are similar enough, as ``src, dst``, and the links within ``nodes``."""
        share = self.percent / 100
        least = share - 4.5 * math.sqrt(share * (1 - share) / TOKENS)
        of = lambda side: self.sketches.select(F.col("id").alias(side), F.col("sketch").alias(f"sketch_{side}"))
        likely = stored(pairs.distinct().join(of("a"), "a").join(of("b"), "b").select("a", "b", "sketch_a", "sketch_b")
                        .mapInArrow(_alike(least), f"a {self.kind}, b {self.kind}"), "likely-pairs")
        ids = likely.select(F.col("a").alias("id")).union(likely.select("b"))
        sets = self.sets(ids if nodes is None else ids.union(nodes.select("id")))
        of = lambda side: sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}"))
        both = F.size(F.array_intersect("set_a", "set_b"))
        whole = F.size("set_a") + F.size("set_b") - F.col("both")
        found = stored(
            likely.join(of("a"), "a").join(of("b"), "b").withColumn("both", both)
            .where(100 * F.col("both") >= self.percent * whole).select(F.col("a").alias("src"), F.col("b").alias("dst")), "links")
        return found if nodes is None else found.union(self.links_within(nodes, sets))

    def labels(self, links: DataFrame) -> DataFrame:
        """``id, label`` of all documents that have links."""
        nodes = links.select(F.col("src").alias("node")).union(links.select("dst"))
        return stored(connected_components(nodes, links).select(F.col("node").alias("id"), F.col("component").alias("label")), "labels")


def _unconnected(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of nodes that hold more than one label, with ``apart``, the node's pairs of different labels, its ``main`` label, and how many are ``linked`` to that or ``others``."""
    members = nodes.select("node", "id").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    by_label = members.groupBy("node", "label").agg(F.count("id").alias("n"))
    mixed = by_label.groupBy("node").agg(
        F.sum("n").alias("size"), F.max(F.struct("n", "label")).alias("most"),
        ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("apart")).where("apart > 0")
    return members.join(mixed.select("node", "size", "apart", F.col("most.label").alias("main"), F.col("most.n").alias("linked"), (F.col("size") - F.col("most.n")).alias("others")), "node")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, trees: int = TREES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` hundredths or more; A-Z count as a-z. ``component_id`` is the smallest id that links lead to, and
    the document of that id is ``kept``. A text of fewer words is one shingle; null texts and texts without
    words have none and are linked with nothing. A row without id is linked with nothing either and is kept.
    Rows repeated under one id agree in all columns. ``trees`` sets the recall of links: each tree finds a
    link of the threshold's similarity with a chance of a half or more.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(docs.select("doc_id", "text").mapInArrow(_sketching(width), f"doc_id {kind}, n_shingles long, same binary, sketch binary"), "sketches")
    first = stored(rows.where("same is not null and doc_id is not null").groupBy("same").agg(F.min("doc_id").alias("id")), "classes")
    sketches = stored(
        rows.select(F.col("doc_id").alias("id"), "sketch", "same").join(first, ["id", "same"], "left_semi")
        .drop("same").dropDuplicates(["id"]), "class-sketches")
    once = rows.groupBy("doc_id").count().where("count > 1").isEmpty()
    join = _Join(docs if once else docs.dropDuplicates(["doc_id"]), sketches, width, percent)

    roots = F.explode(F.array(*[F.lit(int(x)) for x in np.random.default_rng(5).integers(0, 2**62, trees)]))
    nodes = stored(join.branch(sketches.select("id", "sketch", roots.alias("node"))), "first-nodes")
    small = nodes.where(F.col("size") <= SMALL_NODE).groupBy("node").agg(F.collect_list("id").alias("ids"))
    within = small.select("ids", F.explode("ids").alias("a")).select("a", F.explode("ids").alias("b")).where("a < b")
    tied = nodes.where((F.col("size") > SMALL_NODE) & (F.col("id") != F.col("pivot"))).select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    links = join.links(within.union(tied))
    labels = join.labels(links)

    rest = stored(_unconnected(nodes.where(F.col("size") > SMALL_NODE), labels), "large-nodes")
    few = F.col("apart") <= F.col("size") * SMALL_NODE / 2
    pairs = []
    for _ in range(2, LEVELS + 1):
        ends = rest.where(few)
        a = ends.where("label != main").select("node", F.col("id").alias("a"), F.col("label").alias("label_a"))
        b = ends.select("node", F.col("id").alias("b"), F.col("label").alias("label_b"), "main")
        pairs.append(a.join(b, "node").where("label_a != label_b and (label_b = main or a < b)").select("a", "b"))
        rest = stored(_unconnected(join.branch(rest.where(~few).join(sketches, "id")), labels), "large-nodes")
    more = join.links(reduce(DataFrame.union, pairs), rest)
    if not more.isEmpty():
        labels = join.labels(links.union(more))

    component = first.join(labels, "id", "left").select("same", F.coalesce("label", "id").alias("label"))
    found = rows.drop("sketch").join(component, "same", "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that are kept: one document of each group of near duplicates."""
    dropped = similar_groups(docs, width, percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
