"""Packing tokenised documents into sequences of a fixed capacity.

Lengths are small whole numbers, so the packing is planned on their histogram, whose
size depends on the capacity and not on the number of documents. Items above a third of
the capacity fit at most twice into a bin: the longest is matched with the longest that
still fits beside it. Shorter items then go, longest first, into the smallest gap that
takes them. The plan gives each length ranges of bins; Spark numbers the items of each
length and looks their places up.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.tables import stored
from talentlake.llm.text_arrays import Block, Substrings, text_blocks, word_bounds, word_hashes

CAPACITY = 4096
END_OF_TEXT = 1
SHARDS = 64
CACHED_WORDS = 1_000_000
BLOCK_BYTES = 1 << 20

_STOPS, _LETTERS = np.zeros((2, 256), bool)
_STOPS[list(b".,")] = True
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


class _Words:
    """Token ids of words by hash, in flat arrays: far smaller than one object per word."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.first, self.sizes = np.empty((2, 0), np.int32)
        self.ids = np.empty(0, "<u4")

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the unknown ones among ``hashes``."""
        if not len(self.hashes):
            return np.arange(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[at] != hashes)

    def add(self, hashes: np.ndarray, sizes: array, ids: array) -> None:
        """Add unknown words in ascending order of their hashes."""
        at, sizes = np.searchsorted(self.hashes, hashes), np.array(sizes, np.int32)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, np.array(ids, "<u4")])


_known = _Words()


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    _known.clear()
    return Tokenizer.from_str(definition)


def _token_ids(block: Block, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a block's texts in a row, and where each text's begin (one more at the end).

    The tokenizer never joins across white space and reads lower case, but for its special tokens. So the
    different words of a block are encoded one by one and remembered by hash, and a full stop or
    comma after a letter is a word of its own. The memory is emptied when it holds ``CACHED_WORDS``.
    """
    tokenizer = _tokenizer(definition)
    data = block.data
    starts, ends, _ = word_bounds(block)
    stop = np.flatnonzero((ends - starts > 1) & _STOPS[data[ends - 1]])
    stop = ends[stop[_LETTERS[data[ends[stop] - 2]]]] - 1
    starts, ends = (np.sort(np.concatenate([x, stop]), kind="stable") for x in (starts, ends))
    special = b"<|" in data.tobytes()
    hashes = ~Substrings(block).between(starts, ends) if special else word_hashes(block, starts, ends)
    found, at, word = np.unique(hashes, return_index=True, return_inverse=True)
    new = _known.missing(found)
    if len(_known.hashes) + len(new) > CACHED_WORDS:
        _known.clear()
        new = np.arange(len(found))
    if len(new):
        sizes, ids = array("i"), array("I")
        for k in range(0, len(new), 20_000):
            words = [data[starts[i] : ends[i]].tobytes().decode() for i in at[new[k : k + 20_000]]]
            for code in tokenizer.encode_batch_fast(words, add_special_tokens=False):
                own = code.ids
                sizes.append(len(own))
                ids.extend(own)
        _known.add(found[new], sizes, ids)
    slot = np.searchsorted(_known.hashes, found)
    before, sizes = _known.first[slot], _known.sizes[slot]
    size = sizes[word]
    total = np.concatenate([[0], np.cumsum(size)])
    place = np.repeat((before[word] - total[:-1]).astype(np.int32), size)
    place += np.arange(total[-1], dtype=np.int32)
    return _known.ids.take(place), total[np.searchsorted(starts, block.offsets)]


def _pieces(definition: str, capacity: int, end_id: int, with_ids: bool):
    end = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], BLOCK_BYTES):
                row, piece, start, length, crc, ids = [], [], [], [], [], []
                tokens, first = _token_ids(block, definition)
                for k in range(len(block)):
                    text = np.concatenate([tokens[first[k] : first[k + 1]], end])
                    for i, a in enumerate(range(0, len(text), capacity)):
                        part = text[a : a + capacity]
                        row.append(k + block.first_row)
                        piece.append(i)
                        start.append(a)
                        length.append(len(part))
                        crc.append(zlib.crc32(part))
                        if with_ids:
                            ids.append(part.astype(np.int32))
                columns = [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return cut


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT, with_ids: bool = False) -> DataFrame:
    """Tokenise every text, close it with ``end_id`` and cut it after every ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.
    A null or empty text is one piece that holds only ``end_id``. ``tokenizer_file`` is a
    definition of the tokenizers library that splits at white space; the driver reads it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(_pieces(definition, capacity, end_id, with_ids), schema)


def plan_bins(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int]]]:
    """Places for ``counts[length]`` items of each length: runs of ``(items, first bin, offset)``.

    The k-th item of a run goes into bin ``first bin + k`` at ``offset``. Groups of bins that are
    filled alike are handled together, so the work depends on the number of lengths.
    """
    places: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    left = {n: c for n, c in counts.items() if c > 0}
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: runs of (bins, first bin)
    rooms: list[int] = []
    bins = 0

    def free(room: int, n: int, first: int) -> None:
        if room and n:
            if not gaps[room]:
                insort(rooms, room)
            gaps[room].append((n, first))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fit = bisect_right(large, capacity - longest) - 1
        partner = large[fit] if fit >= 0 else 0
        if partner == longest and left[longest] == 1:
            partner = large[fit - 1] if fit else 0
        n = left[longest] // 2 if partner == longest else min(left[longest], left[partner]) if partner else left[longest]
        places[longest].append((n, bins, 0))
        left[longest] -= n
        if partner:
            places[partner].append((n, bins, longest))
            left[partner] -= n
        free(capacity - longest - partner, n, bins)
        bins += n
        for used in {longest, partner} - {0}:
            if not left[used]:
                large.remove(used)

    for size in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[size]:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                n, first = gaps[room].pop()
                if not gaps[room]:
                    rooms.pop(at)
            else:
                room, first = capacity, bins
                n = -(-left[size] // (capacity // size))
                bins += n
            each = room // size
            full = min(left[size] // each, n)
            for k in range(each):
                if full:
                    places[size].append((full, first, capacity - room + k * size))
            left[size] -= full * each
            free(room - each * size, full, first)
            if full < n:
                rest = left[size]
                for k in range(rest):
                    places[size].append((1, first + full, capacity - room + k * size))
                free(room - rest * size, 1, first + full)
                free(room, n - full - 1, first + full + 1)
                left[size] = 0
    return places


def _placing(places: dict[int, list[tuple[int, int, int]]]):
    """Looks up the bin and offset of the k-th item of each length."""
    lengths = sorted(places)
    keys, firsts, offsets = [], [], []
    for length in lengths:
        rank = 0
        for n, first, offset in places[length]:
            keys.append((length << 44) + rank)
            firsts.append(first)
            offsets.append(offset)
            rank += n
    keys, firsts, offsets = (np.array(x, np.int64) for x in (keys, firsts, offsets))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = (batch["length"].to_numpy() << 44) + batch["_rank"].to_numpy()
            run = np.searchsorted(keys, wanted, side="right") - 1
            rest = batch.drop_columns(["_rank"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(firsts[run] + wanted - keys[run]), pa.array(offsets[run])],
                [*rest.schema.names, "sequence_id", "offset"])

    return place


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``pieces`` (``doc_id``, ``piece``, ``length`` and others).

    Lengths lie between 1 and ``capacity``. Sequences are filled from offset 0 without gaps.
    """
    items = stored(pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARDS))), "pieces")
    sizes = items.groupBy("length", "_shard").count()
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored(sizes.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["n"] for r in shards.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    within = Window.partitionBy("length", "_shard").orderBy("doc_id", "piece")
    ranked = (
        items.withColumn("_row", F.row_number().over(within) - 1)
        .join(F.broadcast(shards.drop("count")), ["length", "_shard"])
        .select(*pieces.columns, (F.col("_before") + F.col("_row")).alias("_rank"))
    )
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(_placing(plan_bins(counts, capacity)), f"{kinds}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, for pieces packed with their ``ids``: ``sequence_id, ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
