"""Document fingerprints from closed syncmers.

A substring of ``WIDTH`` bytes is an anchor when the smallest hash among its inner substrings
of ``INNER`` bytes lies at its first or last place. That depends on the substring alone, so shared
passages have the same anchors wherever they stand. A fingerprint keeps the smallest anchor hash of
each of ``BINS`` bins, cut to two hexadecimal digits; ``00`` marks an empty bin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.text_arrays import Block, Substrings, text_blocks

WIDTH = 28
INNER = 12
BINS = 128


def _smallest(values: np.ndarray, window: int) -> np.ndarray:
    """Minimum of every ``window`` consecutive values."""
    done, least = 1, values
    while done < window:
        step = min(done, window - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return least


def anchors_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, byte position and hash of each anchor of a block.

    A text that has bytes but no anchor counts as a whole as one, at position 0.
    """
    substrings = Substrings(block)
    at = np.empty(0, np.int64)
    last = WIDTH - INNER
    if len(block.data) >= WIDTH:
        inner = substrings.of_width(INNER)
        least = _smallest(inner, last + 1)
        at = np.flatnonzero((least == inner[: len(least)]) | (least == inner[last:]))
    row = np.searchsorted(block.offsets, at, side="right") - 1
    inside = at + WIDTH <= block.offsets[row + 1]
    at, row = at[inside], row[inside]
    whole = np.flatnonzero((np.bincount(row, minlength=len(block)) == 0) & (np.diff(block.offsets) > 0))
    hashes = np.concatenate([substrings.between(at, at + WIDTH), substrings.between(block.offsets[whole], block.offsets[whole + 1])])
    return np.concatenate([row, whole]), np.concatenate([at - block.offsets[row], np.zeros(len(whole), np.int64)]), hashes


def fingerprint_codes(column: pa.Array) -> np.ndarray:
    """One row of ``BINS`` bytes for each text of a column."""
    found = [np.zeros((0, BINS), np.uint8)]
    for block in text_blocks(column):
        row, _, hashes = anchors_of(block)
        least = np.full(len(block) * BINS, 2**64 - 1, np.uint64)
        np.minimum.at(least, row * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes)
        codes = 1 + (least >> np.uint64(40)) % np.uint64(255)
        found.append(np.where(least == 2**64 - 1, 0, codes).astype(np.uint8).reshape(-1, BINS))
    return np.concatenate(found)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common anchors of two arrays of fingerprints, row by row; 1 for two empty texts."""
    used = ((a > 0) | (b > 0)).sum(1)
    same = ((a == b) & (a > 0)).sum(1) / np.maximum(used, 1)
    return np.where(used == 0, 1.0, np.clip((same - 1 / 255) / (1 - 1 / 255), 0, 1))


def fingerprints(texts: DataFrame, key: str, columns: dict[str, str], compared: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Fingerprints of whole texts: ``key``, then a column for each of ``columns`` (new name to text column).

    ``compared`` adds likenesses from 0 to 1: new name to a pair of text columns. Equal texts have equal fingerprints;
    null texts count as empty and have one of zeros only.
    """
    compared = compared or {}
    wanted = list(dict.fromkeys([*columns.values(), *[c for pair in compared.values() for c in pair]]))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = {c: fingerprint_codes(batch[c]) for c in wanted}
            yield pa.RecordBatch.from_arrays(
                [batch[key], *[pa.array([row.tobytes().hex() for row in codes[c]], pa.string()) for c in columns.values()],
                 *[pa.array(likeness(codes[a], codes[b]), pa.float64()) for a, b in compared.values()]],
                [key, *columns, *compared])

    kinds = [f"`{key}` {texts.schema[key].dataType.simpleString()}", *[f"{c} string" for c in columns], *[f"{c} double" for c in compared]]
    return texts.select(key, *wanted).mapInArrow(make, ", ".join(kinds))


def anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, position, anchor`` for positional matching: every anchor of every text, positions in bytes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                row, at, hashes = anchors_of(block)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row + block.first_row)), pa.array(at), pa.array(hashes.view(np.int64))], ["doc_id", "position", "anchor"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(find, f"doc_id {kind}, position long, anchor long")
