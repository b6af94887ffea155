"""Words, word hashes and shingles of whole Arrow text columns, computed with numpy.

White space is the ASCII kind (space and code points 9 to 13). Texts are read as
UTF-8 bytes straight from the Arrow buffers, block by block, so that working memory
follows the block and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_CASED_CODES = _BYTE_CODES.copy()
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z hash like a-z


@dataclass
class Block:
    """Consecutive rows of a text column: their bytes and where each text begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts; null counts as empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base modulo 2**64 and their inverses."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_bounds(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more at the end)."""
    space = _SPACE[block.data]
    begins = ~space
    begins[1:] &= space[:-1]
    ends = ~space
    ends[:-1] &= space[1:]
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[edges] = ~space[edges]
    last = block.offsets[1:][np.diff(block.offsets) > 0] - 1
    ends[last] = ~space[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, block.offsets)


def word_hashes(block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every word; A-Z count as a-z."""
    size = 1 << max(int(len(block.data)).bit_length(), 20)
    up, down = _powers(size)
    sums = np.zeros(len(block.data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[block.data] * up[: len(block.data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Substrings:
    """64-bit hashes of the substrings of a block's bytes; case matters."""

    def __init__(self, block: Block):
        n = len(block.data)
        up, self._down = _powers(1 << max(n.bit_length(), 20))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CASED_CODES[block.data] * up[:n], out=self._sums[1:])

    def of_width(self, width: int) -> np.ndarray:
        """One hash for every start."""
        count = max(len(self._sums) - width, 0)
        return mix((self._sums[width:] - self._sums[:count]) * self._down[:count]) if count else np.empty(0, np.uint64)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of ``values``, from each start up to before its end."""
    up, down = _powers(1 << max(len(values).bit_length(), 20))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(block: Block, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct hashed word shingles, sorted.

    A text of fewer words than ``width`` has its whole word sequence as its one
    shingle; a text without words has none.
    """
    starts, ends, first = word_bounds(block)
    words = word_hashes(block, starts, ends)
    count = max(len(words) - width + 1, 0)
    runs = np.full(count, width, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(_BASE) + words[k : k + count]
    runs = mix(runs)
    for row in range(len(block)):
        a, b = int(first[row]), int(first[row + 1])
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            short = np.full(1, b - a, np.uint64)
            for word in words[a:b]:
                short = short * np.uint64(_BASE) + word
            yield mix(short)
        else:
            yield np.empty(0, np.uint64)
