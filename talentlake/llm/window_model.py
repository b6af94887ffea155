"""Document scores from masked pseudo-likelihood.

A small network predicts every word from the two words on either side, and a document's score is
the sum of the conditional log-probabilities. A word is predicted in two steps: the network gives
its class (frequent words are classes of their own, all others share one with the words that end alike), and
counts over the whole corpus give the word within its class. Tasks hold the counts of frequent words, and those of
all others are joined by hash. A word that occurs only once has no other occurrence to learn from, so its letters count.
Every partition trains on its own share of the corpus, and the averaged weights start the next round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.tables import partitions, stored
from talentlake.llm.text_arrays import text_blocks, word_bounds, word_hashes

CLASSES = 256
ENDINGS = 64
OWN_CLASS = CLASSES - ENDINGS - 1  # class 0 stands for the text's border
GROUP = 16
UNITS = 32
SIDES = (-2, -1, 1, 2)
WORD_SHARE = 5e-6
ROUNDS = 3
BATCH = 512


def _endings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    last = data[ends - 1].astype(np.int64)
    return (last * 31 + np.where(ends - starts > 1, data[ends - 2], 0)) % ENDINGS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words by hash and ending; and, with ending -1, bytes."""
    for batch in batches:
        words, endings, letters = [], [], np.zeros(256, np.int64)
        for block in text_blocks(batch["text"]):
            starts, ends, _ = word_bounds(block)
            words.append(word_hashes(block, starts, ends))
            endings.append(_endings(block.data, starts, ends))
            letters += np.bincount(block.data, minlength=256)
        if words:
            found, first, n = np.unique(np.concatenate(words), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([found.view(np.int64), np.arange(256)])),
                 pa.array(np.concatenate([np.concatenate(endings)[first], np.full(256, -1)]).astype(np.int32)), pa.array(np.concatenate([n, letters]))],
                ["word", "ending", "n"])


@dataclass
class Vocabulary:
    """Frequent words by hash, with their class and log-probability within it; ``once`` is for words that occur once."""

    words: np.ndarray
    classes: np.ndarray
    inner: np.ndarray
    once: np.ndarray
    letters: np.ndarray

    def encode(self, block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Class of every word, its log-probability within the class, the index of each text's first word, and the positions and hashes of words not held.

        The log-probabilities of words not held are those of words that occur once.
        """
        starts, ends, first = word_bounds(block)
        words = word_hashes(block, starts, ends)
        classes = 1 + OWN_CLASS + _endings(block.data, starts, ends)
        spelled = np.zeros(len(block.data) + 1)
        np.cumsum(self.letters[block.data], out=spelled[1:])
        inner = self.once[classes] + spelled[ends] - spelled[starts]
        known = np.zeros(len(words), bool)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = self.words[at] == words
            classes = np.where(known, self.classes[at], classes)
            inner = np.where(known, self.inner[at], inner)
        others = np.flatnonzero(~known)
        return classes.astype(np.uint8), inner, first, others, words[others].view(np.int64)


def count_words(docs: DataFrame, share: float = WORD_SHARE) -> tuple[Vocabulary, DataFrame]:
    """Word statistics over all documents: words with ``share`` of all occurrences or more, so at most 1 / ``share`` reach the driver,
    and a table ``word, counted`` with the log-probabilities of all words that occur more than once."""
    counts = stored(docs.select("text").mapInArrow(_count, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once")).collect()
    totals = {r["ending"]: r["n"] for r in sums}
    letters = np.ones(256)
    for r in counts.where("ending = -1").collect():
        letters[r["word"]] += r["n"]
    least = share * sum(n for ending, n in totals.items() if ending >= 0)
    top = counts.where((F.col("ending") >= 0) & (F.col("n") >= max(least, 2))).orderBy(F.desc("n"), "word").toPandas()
    words, n, ending = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.float64), top["ending"].to_numpy(np.int64)
    own = np.arange(len(top)) < OWN_CLASS
    classes = np.where(own, 1 + np.arange(len(top)), 1 + OWN_CLASS + ending)
    mass, once = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in sums:
        if r["ending"] >= 0:
            mass[1 + OWN_CLASS + r["ending"]], once[1 + OWN_CLASS + r["ending"]] = r["n"], r["once"]
    np.subtract.at(mass, 1 + OWN_CLASS + ending[own], n[own])
    inner = np.where(own, 0.0, np.log(n / (mass[classes] + 1)))
    order = np.argsort(words)
    of_ending = F.array(*[F.lit(float(m + 1)) for m in mass[1 + OWN_CLASS :]])
    counted = counts.where("ending >= 0 and n > 1").select("word", F.log(F.col("n") / of_ending[F.col("ending")]).alias("counted"))
    return Vocabulary(words[order], classes[order], inner[order], np.log((once + 1) / (mass + 1)), np.log(letters / letters.sum())), counted


def _softmax(h: np.ndarray, weights: np.ndarray, base: np.ndarray, wanted: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probabilities of the ``wanted`` outputs; with a ``rate``, also a gradient step and what it passes back to ``h``."""
    rows = np.arange(len(h))
    logits = h @ weights
    logits += base
    own = logits[rows, wanted]
    np.exp(logits, out=logits)
    total = logits.sum(1)
    found = own - np.log(total)
    if not rate:
        return found, None
    logits /= total[:, None]
    logits[rows, wanted] -= 1
    logits *= rate
    back = logits @ weights.T
    weights -= h.T @ logits
    base -= logits.sum(0)
    np.clip(weights, -2, 2, out=weights)
    np.clip(base, -12, 12, out=base)
    return found, back


class WindowNetwork:
    """Weights of the network: a table of hidden inputs for each side's class, and two output layers.

    The first gives the class's group of ``GROUP`` neighbouring classes, the second the class within it.
    """

    shapes = {"sides": (len(SIDES), CLASSES, UNITS), "hidden": (UNITS,), "groups": (UNITS, CLASSES // GROUP), "group_base": (CLASSES // GROUP,),
              "out": (CLASSES // GROUP, UNITS, GROUP), "base": (CLASSES // GROUP, GROUP)}

    def __init__(self, weights: np.ndarray | None = None):
        sizes = [math.prod(s) for s in self.shapes.values()]
        if weights is None:
            weights = np.random.default_rng(11).standard_normal(sum(sizes)).astype(np.float32) * 0.1
        self.weights = weights
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        for (name, shape), part in zip(self.shapes.items(), parts, strict=True):
            setattr(self, name, part.reshape(shape))

    def pass_over(self, classes: np.ndarray, at: np.ndarray, rate: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """The positions ``at`` in order of their classes, and the log-probability of each class given those around it.

        With a ``rate``, this is also one gradient step.
        """
        at = at[np.argsort(classes[at], kind="stable")]
        around = [classes[at + s] for s in SIDES]
        h = self.sides[0].take(around[0], axis=0)
        for table, side in zip(self.sides[1:], around[1:], strict=True):
            h += table.take(side, axis=0)
        h += self.hidden
        np.tanh(h, out=h)
        group, inner = np.divmod(classes[at], GROUP)
        found, back = _softmax(h, self.groups, self.group_base, group, rate)
        edges = np.searchsorted(group, np.arange(CLASSES // GROUP + 1))
        for g, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if a < b:
                own, more = _softmax(h[a:b], self.out[g], self.base[g], inner[a:b], rate)
                found[a:b] += own
                if rate:
                    back[a:b] += more
        if rate:
            back *= 1 - h * h
            self.hidden -= back.sum(0)
            for table, side in zip(self.sides, around, strict=True):  # NumPy is several times faster with single numbers than with rows
                cells = side.astype(np.int64)[:, None] * UNITS + np.arange(UNITS)
                np.subtract.at(table.reshape(-1), cells.ravel(), back.ravel())
        return at, found

    def log_probabilities(self, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probabilities of the classes at the ascending positions ``at``."""
        scores = np.zeros(len(classes))
        for k in range(0, len(at), 8192):
            where, found = self.pass_over(classes, at[k : k + 8192])
            scores[where] = found
        return scores[at]

    def train(self, classes: np.ndarray, at: np.ndarray, rate: float) -> None:
        """One pass of gradient steps over the positions ``at``."""
        for k in range(0, len(at), BATCH):
            self.pass_over(classes, at[k : k + BATCH], rate / BATCH)


def _bordered(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all texts of a batch with two border classes around each; positions of the words; words per text."""
    texts = column.to_pylist()
    classes = np.frombuffer(b"\0\0" + b"\0\0".join(texts) + b"\0\0", np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    return classes, np.arange(sizes.sum()) + 2 * (1 + np.repeat(np.arange(len(texts)), sizes)), sizes


def _training(weights: np.ndarray, turn: int, rounds: int, groups: int):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, n = WindowNetwork(weights.copy()), 0
        part = TaskContext.get().partitionId()
        rng = np.random.default_rng([part, turn])
        for batch in batches:
            classes, at, _ = _bordered(batch["classes"])
            chosen = at[turn::rounds]
            network.train(classes, rng.permutation(chosen), 2.0 / (1 + turn))
            n += len(chosen)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([part % groups]), pa.array([n]), pa.array([network.weights.tobytes()])], ["slot", "n", "weights"])

    return train


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = 0.0, 0
    for batch in batches:
        for count, weights in zip(batch["n"].to_pylist(), batch["weights"].to_pylist(), strict=True):
            total, n = total + count * np.frombuffer(weights, np.float32).astype(np.float64), n + count
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([n]), pa.array([(total / n).astype(np.float32).tobytes()])], ["slot", "n", "weights"])


def fit_window_network(encoded: DataFrame, rounds: int = ROUNDS) -> WindowNetwork:
    """Train on ``encoded`` texts (column ``classes``). Every partition takes another part of its words in each round, and all of them in the end."""
    schema = "slot long, n long, weights binary"
    groups = math.isqrt(partitions(encoded)) + 1
    network = WindowNetwork()
    for turn in range(rounds):
        trained = encoded.select("classes").mapInArrow(_training(network.weights, turn, rounds, groups), schema)
        averages = trained.repartition(groups, "slot").mapInArrow(_average, schema).toPandas()
        if averages.empty:
            break
        n = averages["n"].to_numpy(np.float64)
        mean = sum(k * np.frombuffer(w, np.float32) for k, w in zip(n / n.sum(), averages["weights"], strict=True))
        network = WindowNetwork(mean.astype(np.float32))
    return network


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_likelihood, bits_per_byte`` for every row of ``docs`` (``doc_id``, ``text``), learnt from these documents.

    ``log_likelihood`` sums the natural log-probabilities of all words; ``bits_per_byte`` divides it by the
    text's length, so that texts compare. Null texts and texts without words have 0 words, a sum of 0 and null bits.
    """
    vocabulary, counted = count_words(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in text_blocks(batch["text"]):
                classes, inner, first, others, words = vocabulary.encode(block)
                sums = np.concatenate([[0.0], np.cumsum(inner)])
                of_text = pa.array(np.searchsorted(others, first).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(block))), batch["doc_id"].slice(block.first_row, len(block)),
                     pa.array([classes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary()),
                     pa.array(sums[first[1:]] - sums[first[:-1]]), pa.array(np.diff(block.offsets)),
                     pa.ListArray.from_arrays(of_text, pa.array(words)), pa.ListArray.from_arrays(of_text, pa.array(inner[others]))],
                    ["row", "doc_id", "classes", "inner", "bytes", "others", "as_once"])
                row += len(block)

    encoded = stored(docs.select("doc_id", "text").mapInArrow(
        encode, f"row long, doc_id {kind}, classes binary, inner double, bytes long, others array<long>, as_once array<double>"), "word-classes")
    network = fit_window_network(encoded)
    others = encoded.select("row", F.inline(F.arrays_zip(F.col("others").alias("word"), F.col("as_once").alias("as_once"))))
    more = others.join(counted, "word").groupBy("row").agg(F.sum(F.col("counted") - F.col("as_once")).alias("more"))
    whole = encoded.join(more, "row", "left").select("doc_id", "classes", (F.col("inner") + F.coalesce("more", F.lit(0.0))).alias("inner"), "bytes")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, at, sizes = _bordered(batch["classes"])
            owner = np.repeat(np.arange(len(sizes)), sizes)
            total = np.bincount(owner, network.log_probabilities(classes, at), len(sizes)) + batch["inner"].to_numpy()
            size = batch["bytes"].to_numpy()
            bits = pa.array(-total / np.log(2) / np.maximum(size, 1), mask=sizes == 0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), pa.array(np.where(sizes > 0, total, 0.0)), bits],
                                             ["doc_id", "n_words", "log_likelihood", "bits_per_byte"])

    return whole.mapInArrow(score, f"doc_id {kind}, n_words long, log_likelihood double, bits_per_byte double")
