"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in stretches of ``SPAN``, forwards and backwards, and gives every
position a distribution over languages; a document gets the mean over all its positions. It is
trained in numpy by backpropagation through time on windows of a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.llm.tables import UNKNOWN
from talentlake.llm.text_arrays import text_blocks

UNITS = 8
SPAN = 48
WINDOWS_PER_LANGUAGE = 3000
WINDOW_CHARS = 60
STEPS = 500
BATCH = 128
BLOCK_BYTES = 3 << 16

#: Stretches read side by side. Their states are a worker's largest arrays, about 5 kB for each stretch.
SEQUENCES = 2048

#: Weights of one direction: per byte, from the last state, and the state's part in the candidate.
Direction = dict[str, np.ndarray]


def _run(w: Direction, data: np.ndarray, valid: np.ndarray, backwards: bool, kept: list | None = None) -> np.ndarray:
    """States after every byte of the columns of ``data`` (time by sequence); states at invalid positions are zero."""
    span, n = data.shape
    h = np.zeros((UNITS, n), np.float32)
    states = np.empty((span, UNITS, n), np.float32)
    for t in range(span)[:: -1 if backwards else 1]:
        inputs = w["byte"].take(data[t], axis=1)
        own = w["state"] @ h
        gates = inputs[: 2 * UNITS]
        gates += own[: 2 * UNITS]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        inner = own[2 * UNITS :] + w["bias"]
        new = inputs[2 * UNITS :]
        new += gates[:UNITS] * inner
        np.tanh(new, out=new)
        if kept is not None:
            kept.append((t, h, gates.copy(), inner, new.copy()))
        before, h = h, states[t]
        np.subtract(before, new, out=h)
        h *= gates[UNITS:]
        h += new
        h *= valid[t]
    return states


def _gradient(w: Direction, data: np.ndarray, valid: np.ndarray, kept: list, from_output: np.ndarray) -> Direction:
    """Backpropagation through time for one direction."""
    g = {k: np.zeros_like(v) for k, v in w.items()}
    carried = np.zeros_like(from_output[0])
    for t, before, gates, inner, new in reversed(kept):
        d = (carried + from_output[t]) * valid[t]
        reset, update = gates[:UNITS], gates[UNITS:]
        d_new = d * (1 - update) * (1 - new * new)
        d_update = d * (before - new) * update * (1 - update)
        d_reset = d_new * inner * reset * (1 - reset)
        d_inner = d_new * reset
        own = np.concatenate([d_reset, d_update, d_inner])
        g["state"] += own @ before.T
        g["bias"] += d_inner.sum(1, keepdims=True)
        np.add.at(g["byte"].T, data[t], np.concatenate([d_reset, d_update, d_new]).T)
        carried = w["state"].T @ own + d * update
    return g


class LanguageNetwork:
    """A trained network: ``languages`` and weights."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.ways = [
            {"byte": draw(3 * UNITS, 256, scale=0.3), "state": draw(3 * UNITS, UNITS, scale=0.3), "bias": np.zeros((UNITS, 1), np.float32)}
            for _ in range(2)]
        self.out = {"weights": draw(len(languages), 2 * UNITS, scale=0.3), "bias": np.zeros((len(languages), 1), np.float32)}

    def positions(self, data: np.ndarray, valid: np.ndarray, kept: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every position (time, language, sequence), and the states behind them."""
        states = np.concatenate([_run(w, data, valid, k == 1, kept and kept[k]) for k, w in enumerate(self.ways)], axis=1)
        p = np.matmul(self.out["weights"], states)
        p += self.out["bias"]
        p -= p.max(1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(1, keepdims=True)
        return p, states

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int = STEPS, seed: int = 4) -> None:
        """Adam on the cross entropy of every position."""
        rng = np.random.default_rng(seed)
        everything = [*self.ways, self.out]
        moments = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()} for w in everything]
        by_label = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        for step in range(1, steps + 1):
            rows = np.array([rng.choice(by_label[k]) for k in rng.integers(0, len(self.languages), BATCH)])
            data, valid = np.zeros((SPAN, BATCH), np.uint8), np.zeros((SPAN, BATCH), np.float32)
            for k, row in enumerate(rows):
                text = texts[row]
                start = rng.integers(0, max(len(text) - SPAN, 0) + 1)
                size = SPAN if k % 2 else rng.integers(1, SPAN + 1)  # half of them shorter, as short documents are
                part = np.frombuffer(text[start : start + size], np.uint8)
                data[: len(part), k], valid[: len(part), k] = part, 1
            kept: tuple[list, list] = ([], [])
            p, states = self.positions(data, valid, kept)
            p[:, labels[rows], np.arange(BATCH)] -= 1
            p *= valid[:, None] / valid.sum()
            back = np.matmul(self.out["weights"].T, p)
            gradients = [_gradient(w, data, valid, kept[k], back[:, k * UNITS : (k + 1) * UNITS]) for k, w in enumerate(self.ways)]
            gradients.append({"weights": np.einsum("tkb,tub->ku", p, states), "bias": p.sum((0, 2))[:, None]})
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, g, m in zip(everything, gradients, moments, strict=True):
                for k in w:
                    first, second = m[k]
                    first += 0.1 * (g[k] - first)
                    second += 0.01 * (g[k] ** 2 - second)
                    w[k] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)

    def documents(self, column: pa.Array) -> np.ndarray:
        """Mean language probabilities over all positions of each whole text; zero for empty ones."""
        found = [np.zeros((0, len(self.languages)))]
        for block in text_blocks(column, BLOCK_BYTES):
            sizes = np.diff(block.offsets)
            spans = -(-sizes // SPAN)
            owner = np.repeat(np.arange(len(sizes)), spans)
            start = block.offsets[owner] + SPAN * (np.arange(len(owner)) - np.repeat(np.cumsum(spans) - spans, spans))
            sums = np.zeros((len(sizes), len(self.languages)))
            for k in range(0, len(start), SEQUENCES):
                some = slice(k, k + SEQUENCES)
                at = np.arange(SPAN)[:, None] + start[some]
                valid = (at < block.offsets[owner[some] + 1]).astype(np.float32)
                p, _ = self.positions(block.data.take(at, mode="clip"), valid)
                pooled = np.einsum("tkb,tb->kb", p, valid)
                for language, total in enumerate(pooled):
                    sums[:, language] += np.bincount(owner[some], total, len(sizes))
            found.append(sums / np.maximum(sizes, 1)[:, None])
        return np.concatenate(found)


def fit_languages(labelled: DataFrame, sample: int = WINDOWS_PER_LANGUAGE) -> LanguageNetwork:
    """Train on ``labelled`` rows (``doc_id, text, lang``): about ``sample`` windows per language, chosen by a hash from all windows of
    its whole texts, so that every part of every text can count. Rows with a null or empty text or a null language are left
    out; where none is left, the only language is ``UNKNOWN``."""
    rows = labelled.where("text != '' and lang is not null").select("doc_id", "lang", "text", F.ceil(F.length("text") / WINDOW_CHARS).alias("windows"))
    counts = {r["lang"]: r["windows"] for r in rows.groupBy("lang").agg(F.sum("windows").alias("windows")).collect()}
    if not counts:
        return LanguageNetwork([UNKNOWN])
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(min(1.0, sample / n)))])
    drawn = lambda k: F.pmod(F.xxhash64("doc_id", k), F.lit(1_000_000_007)) < share[F.col("lang")] * 1_000_000_007
    part = lambda k: F.substring("text", k.cast("int") * WINDOW_CHARS + 1, F.lit(WINDOW_CHARS))
    parts = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("windows") - 1), drawn), part)
    chosen = rows.select("doc_id", "lang", F.posexplode(parts).alias("place", "part")).toPandas().sort_values(["doc_id", "place", "part"])
    network = LanguageNetwork(sorted(counts))
    network.train([t.encode() for t in chosen["part"]], np.searchsorted(network.languages, chosen["lang"]))
    return network


def identify_languages(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``: the likeliest language and its pooled probability.

    A null text or one without a letter gives ``und`` and 0.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(network.languages, object)
        for batch in batches:
            p = network.documents(batch["text"])
            letters = batch["letters"].to_numpy(zero_copy_only=False)
            best = p.argmax(1) if len(p) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.where(letters, names[best], "und"), pa.string()), pa.array(np.where(letters, p.max(1, initial=0).clip(0, 1), 0.0))],
                ["doc_id", "lang_pred", "score"])

    found = T.StructType().add("doc_id", docs.schema["doc_id"].dataType).add("lang_pred", "string").add("score", "double")
    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(identify, found)
