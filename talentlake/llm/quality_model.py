"""Text quality by regularised quadratic discriminant analysis.

Each document gives counts of character and word kinds. Their smoothed, log-scaled
shares are the model's inputs. Both classes get a Gaussian with its own covariance,
shrunk towards its diagonal; the score comes from the difference of the Mahalanobis
log-densities, computed with the Cholesky factors kept from fitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.tables import stored
from talentlake.llm.text_arrays import text_blocks, word_bounds, word_hashes

SMOOTHING = 30.0
SHRINKAGE = 0.1

_KINDS = ("lower", "upper", "digit", "space", "line", "stop", "mark", "sign", "wide")
COUNTS = ("chars", *_KINDS, "words", "repeated", "ends_in_mark", "single")


def _byte_kinds() -> np.ndarray:
    kind = np.full(256, _KINDS.index("sign"), np.int64)
    for name, members in {
        "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": (9, 11, 12, 13, 32), "line": (10,),
        "stop": b".,", "mark": b"!?;:'\"()-", "wide": range(128, 256),
    }.items():
        kind[list(members)] = _KINDS.index(name)
    return kind


_KIND = _byte_kinds()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [np.zeros((0, len(COUNTS)), np.float32)]
        for block in text_blocks(batch["text"]):
            n = len(block)
            row = np.repeat(np.arange(n), np.diff(block.offsets))
            kinds = np.bincount(row * len(_KINDS) + _KIND[block.data], minlength=n * len(_KINDS)).reshape(n, -1)
            starts, ends, first = word_bounds(block)
            words = word_hashes(block, starts, ends)
            owner = np.repeat(np.arange(n), np.diff(first))
            again = np.zeros(len(words), bool)
            again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
            closing = np.isin(_KIND[block.data[ends - 1]], (_KINDS.index("mark"), _KINDS.index("sign")))
            per_word = [np.bincount(owner, x, n) for x in (again, closing, ends - starts == 1)]
            parts.append(np.column_stack([np.diff(block.offsets), kinds, np.diff(first), *per_word]).astype(np.float32))
        counts = np.concatenate(parts)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(counts), pa.list_(pa.float32()))], ["doc_id", "counts"])


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, counts`` of each whole text, in the order of ``COUNTS``; a null text counts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_count, f"doc_id {kind}, counts array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(COUNTS)).astype(np.float64)


def shares(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Log shares of characters and words, drawn towards the ``usual`` ones in short texts."""
    chars, words = counts[:, :1], counts[:, len(_KINDS) + 1 : len(_KINDS) + 2]
    whole = np.concatenate([np.repeat(chars, len(_KINDS), 1), chars, np.repeat(words, 3, 1)], 1)
    part = np.delete(counts, 0, 1)
    return np.log((part + SMOOTHING * usual) / (whole + SMOOTHING))


@dataclass
class QualityModel:
    """Class means, inverse Cholesky factors and log-density constants, for classes 0 and 1."""

    usual: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of counts."""
        x = shares(counts, self.usual)
        log_density = [c - 0.5 * np.square((x - m) @ f.T).sum(1) for m, f, c in zip(self.means, self.factors, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def _sums(usual: np.ndarray | None):
    """Per class: the number of rows, their sum and sum of outer products; or plain totals while ``usual`` is unknown."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            counts, label = _matrix(batch["counts"]), batch["label"].to_numpy()
            for value in np.unique(label):
                own = counts[label == value]
                x = own if usual is None else shares(own, usual)
                x = np.concatenate([np.ones((len(x), 1)), x], 1)
                totals[value] = totals.get(value, 0) + (x.sum(0) if usual is None else (x.T @ x).ravel())
        for value, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(total), value), pa.int32()), pa.array(np.arange(len(total)), pa.int32()), pa.array(total)],
                ["label", "cell", "value"])

    return add


def _totals(labelled: DataFrame, usual: np.ndarray | None) -> dict[int, np.ndarray]:
    cells = labelled.mapInArrow(_sums(usual), "label int, cell int, value double").groupBy("label", "cell").agg(F.sum("value").alias("value"))
    found: dict[int, dict[int, float]] = {}
    for r in cells.collect():
        found.setdefault(r["label"], {})[r["cell"]] = r["value"]
    return {label: np.array([cells[k] for k in range(len(cells))]) for label, cells in found.items()}


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows of ``counts`` and ``label`` (0 or 1); all of them count, and only sums reach the driver.

    Where a class has no rows, the texts can't tell the classes apart, and every score is the (smoothed) share of class 1.
    """
    totals = _totals(labelled.select("counts", "label"), None)
    if set(totals) != {0, 1}:
        rows = np.array([totals[value][0] if value in totals else 0 for value in (0, 1)]) + 1
        width = len(COUNTS) - 1
        return QualityModel(np.ones(width), np.zeros((2, width)), np.zeros((2, width, width)), np.log(rows / rows.sum()))
    both = totals[0] + totals[1]
    chars, words = both[1], both[2 + len(_KINDS)]
    usual = (both[2:] + 1e-3 * max(chars, 1)) / np.where(np.arange(len(COUNTS) - 1) > len(_KINDS), max(words, 1), max(chars, 1))
    means, factors, constants = [], [], []
    moments = _totals(labelled.select("counts", "label"), usual)
    rows = sum(m[0] for m in moments.values())
    for value in (0, 1):
        m = moments[value].reshape(len(COUNTS), -1)
        mean = m[0, 1:] / m[0, 0]
        spread = m[1:, 1:] / m[0, 0] - np.outer(mean, mean)
        spread = (1 - SHRINKAGE) * spread + SHRINKAGE * np.diag(np.diag(spread)) + 1e-3 * np.eye(len(mean))
        factor = np.linalg.inv(np.linalg.cholesky(spread))
        means.append(mean)
        factors.append(factor)
        constants.append(np.log(m[0, 0] / rows) + np.log(np.diag(factor)).sum())
    return QualityModel(usual, np.array(means), np.array(factors), np.array(constants))


def score_quality(docs: DataFrame, labels: DataFrame, learn) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, the probability of ``label`` 1.

    The model learns from the rows of ``labels`` (``doc_id, label``) where the condition ``learn``
    holds; rows whose label is not 0 or 1 are left out. Empty and null texts are scored by the usual shares.
    """
    counts = stored(text_counts(docs), "text-counts")
    known = labels.where(F.col("label").isin(0, 1) & learn).select("doc_id", F.col("label").cast("int").alias("label"))
    model = fit_quality(counts.join(known, "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(_matrix(batch["counts"])))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return counts.mapInArrow(score, f"doc_id {kind}, score double")
