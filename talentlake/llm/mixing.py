"""Mixing documents so that their domains reach target weights.

Documents belong to domains softly: a softmax classifier over hashed byte pairs, trained on labelled rows,
gives each a distribution. Every document gets a nonnegative rate, how often it is used. The rates minimise the squared
distance between the expected tokens of each domain and their targets, by projected gradient
steps. A step moves a document by a weight per domain: Spark sums expected tokens, and the driver holds one
number per domain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.tables import UNKNOWN, stored
from talentlake.llm.text_arrays import text_blocks, word_bounds

BUCKETS = 2048
SAMPLE_PER_DOMAIN = 1500
TOLERANCE = 1e-4
SLACK = 1.02


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Root shares of hashed byte pairs, and the number of words, of each whole text."""
    shares, words = [np.zeros((0, BUCKETS), np.float32)], [np.zeros(0, np.int64)]
    for block in text_blocks(column):
        n = len(block)
        sizes = np.diff(block.offsets)
        pair = block.data.astype(np.int32)
        pair[:-1] = (pair[:-1] * 263 + pair[1:]) % BUCKETS
        pair[-1:] %= BUCKETS
        counts = np.bincount(np.repeat(np.arange(n) * BUCKETS, sizes) + pair, minlength=n * BUCKETS).reshape(n, BUCKETS)
        shares.append(np.sqrt(counts / np.maximum(sizes, 1)[:, None]).astype(np.float32))
        words.append(np.diff(word_bounds(block)[2]))
    return np.concatenate(shares), np.concatenate(words)


@dataclass
class DomainModel:
    """Softmax weights per hashed byte pair; ``prior`` is the distribution of texts without bytes."""

    domains: list[str]
    weights: np.ndarray
    prior: np.ndarray

    def posteriors(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights + np.log(self.prior)
        z = np.exp(z - z.max(1, keepdims=True, initial=-np.inf))
        return z / z.sum(1, keepdims=True)


def fit_domains(labelled: DataFrame, sample: int = SAMPLE_PER_DOMAIN) -> DomainModel:
    """Fit on ``doc_id, text, domain``: about ``sample`` documents per domain, chosen by a hash of the id; null domains are left out.

    Where no row has a domain, the only one is ``UNKNOWN``.
    """
    rows = labelled.where("domain is not null")
    counts = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    if not counts:
        return DomainModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.ones(1))
    share = F.create_map(*[x for d, n in counts.items() for x in (F.lit(d), F.lit(min(1.0, sample / n)))])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) <= share[F.col("domain")] * 1_000_003)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(k, 500) for batch in batches for k in range(0, len(batch), 500)):
            x, _ = _features(part["text"])
            yield pa.RecordBatch.from_arrays([part["domain"], part["doc_id"].cast(pa.string()), pa.array([r.astype(np.float16).tobytes() for r in x], pa.binary())], ["domain", "id", "x"])

    data = chosen.select("doc_id", "domain", "text").mapInArrow(describe, "domain string, id string, x binary").toPandas().sort_values(["id", "domain"])
    domains = sorted(counts)
    x = np.frombuffer(b"".join(data["x"]), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    known = np.eye(len(domains), dtype=np.float32)[np.searchsorted(domains, data["domain"])]
    prior = np.array([counts[d] for d in domains], float)
    weights = np.zeros((BUCKETS, len(domains)), np.float32)
    model = DomainModel(domains, weights, np.full(len(domains), 1 / len(domains)))
    for _ in range(200):
        weights -= 8.0 * (x.T @ (model.posteriors(x) - known).astype(np.float32) / len(x) + 1e-5 * weights)
    return DomainModel(domains, weights, prior / prior.sum())


def memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id, tokens, posterior`` of every document: its number of words and its distribution over the model's domains."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                x, words = _features(part["text"])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(words), pa.array(list(model.posteriors(x)), pa.list_(pa.float64()))], ["doc_id", "tokens", "posterior"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(classify, f"doc_id {kind}, tokens long, posterior array<double>")


def fit_rates(members: DataFrame, targets: np.ndarray, least: float = 0.0) -> DataFrame:
    """``members`` with the ``rate`` of each, ``least`` or more, for which the expected tokens per domain are nearest to ``targets``.

    Distances are weighted by the inverse of the domains' shared tokens, for which a full step is the
    right length. Ends when every domain is within ``TOLERANCE`` of its own target, or when the projected gradient is so
    near zero that a step brings less than that share of the distance. Rates are written after every step, so that no step computes earlier ones again.
    """
    k = len(targets)
    p = [F.col("posterior")[i] for i in range(k)]
    expected = lambda rows, used: np.array(rows.agg(*[F.coalesce(F.sum(used * p[i]), F.lit(0.0)) for i in range(k)]).first(), float)
    shared = members.agg(*[F.coalesce(F.sum(F.col("tokens") * p[i] * p[j]), F.lit(0.0)) for i in range(k) for j in range(k)]).first()
    inverse = np.linalg.pinv(np.array(shared, float).reshape(k, k), rcond=1e-9)
    near = TOLERANCE * np.maximum(targets, 1e-6 * targets.sum())
    rated, last = members.withColumn("rate", F.lit(1.0)), np.inf
    while True:
        off = expected(rated, F.col("tokens") * F.col("rate")) - targets
        distance = off @ inverse @ off
        if np.all(np.abs(off) <= near) or distance >= last * (1 - TOLERANCE):
            return rated
        last = distance
        step = F.array(*[F.lit(float(v)) for v in inverse @ off])
        moved = F.col("rate") - F.aggregate(F.zip_with("posterior", step, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        rated = stored(rated.withColumn("rate", F.greatest(F.lit(least), moved)), "rates")


def tempered_targets(spread: np.ndarray, power: float = 0.5) -> np.ndarray:
    """Targets with weights in proportion to ``tokens ** power`` that can be met without using any document less than once.

    ``spread`` has the expected tokens of each domain (rows) in the documents likeliest of each domain (columns). Using a small domain's
    documents more often adds to other domains too, so all targets lie as much higher as that takes, and a little more.
    """
    tokens = spread.sum(1)
    weights = np.where(tokens > 0, np.maximum(tokens, 1e-9) ** power, 0)
    often = np.linalg.pinv(spread) @ weights  # how often each domain's documents are used, but for a common factor
    used = spread.sum(0) > 0
    if np.all(often[used] > 0):
        return weights * SLACK * np.max(1 / often[used], initial=0)
    return weights * np.max(np.divide(tokens, weights, out=np.zeros_like(weights), where=weights > 0), initial=0)


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``doc_id, tokens, domain, posterior, rate`` for every row of ``docs`` (``doc_id``, ``text``).

    ``labelled`` (``doc_id, text, domain``) teaches the domains. ``weights`` are their target shares of all tokens, for
    the same total; without them, small domains are raised towards large ones and no document's rate is below 1. ``domain`` is the
    likeliest one. Null and empty texts have no tokens and the labelled rows' shares as their distribution.
    """
    model = fit_domains(labelled)
    members = stored(memberships(docs, model), "memberships")
    k = len(model.domains)
    likeliest = F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
    sums = [F.sum(F.col("tokens") * F.col("posterior")[i]).alias(f"d{i}") for i in range(k)]
    spread = np.zeros((k, k))
    for row in members.groupBy(likeliest.alias("domain")).agg(*sums).collect():
        spread[:, row["domain"]] = row[1:]
    if weights:
        wanted = np.array([weights.get(d, 0.0) for d in model.domains])
        rated = fit_rates(members, wanted / wanted.sum() * spread.sum())
    else:
        rated = fit_rates(members, tempered_targets(spread), 1.0)
    return rated.select("doc_id", "tokens", F.array(*[F.lit(d) for d in model.domains])[likeliest].alias("domain"), "posterior", "rate")


def mixed(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says: the whole part, and once more with the chance of the rest.

    Rates count in hundredths, and a hash of the id decides, so a second run gives the same rows.
    """
    hundredths = F.round(F.col("rate") * 100).cast("long")
    more = F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(100)) < hundredths % 100
    copies = (F.floor(hundredths / 100) + more.cast("long")).cast("int").alias("_copies")
    often = rates.where("doc_id is not null").select("doc_id", copies).dropDuplicates(["doc_id"])
    repeated = docs.join(often, "doc_id", "left").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)))))
    return repeated.select(*docs.columns)
