"""Repeated passages by recompression of word sequences.

Rounds join neighbouring symbols of a text: runs of one symbol, and pairs whose symbols a hash puts in the first and
second half of the alphabet. What is joined gets a name that depends on its content alone, so equal passages have equal symbols inside,
whatever stands around them. A name shared by two documents reveals where passages may repeat; only there
are whole windows of words named and compared over all documents. Names are dealt out in sorted order together with the documents
that hold them, so one passage's copies can fill many partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.tables import stored
from talentlake.llm.text_arrays import Substrings, mix, run_hashes, text_blocks, word_bounds

WINDOW = 13
ROUNDS = 2

_STEP = np.uint64(0x9E3779B97F4A7C15)
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)
_NONE = np.uint64(2**64 - 1)
_FAR = 1 << 60


def _symbols(words: np.ndarray, text: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols after all rounds, and the words (first, and one past the last) that decide each.

    A symbol depends on its neighbours too: where one ends is known only from the next. The edge of a text decides nothing, since elsewhere
    the passage may go on.
    """
    name, first = words, np.arange(len(words))
    last = first + 1
    for turn in range(rounds):
        if not len(name):
            break
        second_half = (mix(name + np.uint64(turn)) & np.uint64(1)).astype(bool)
        joined = (text[1:] == text[:-1]) & ((name[1:] == name[:-1]) | (~second_half[:-1] & second_half[1:]))
        starts = np.flatnonzero(np.concatenate([[True], ~joined]))
        ends = np.concatenate([starts[1:], [len(name)]]) - 1
        place = (np.arange(len(name)) - np.repeat(starts, ends - starts + 1)).astype(np.uint64)
        before, after = np.maximum(starts - 1, 0), np.minimum(ends + 1, len(name) - 1)
        reach_first = np.where((starts > 0) & (text[before] == text[starts]), first[before], -_FAR)
        reach_last = np.where((ends < len(name) - 1) & (text[after] == text[ends]), last[after], _FAR)
        name = mix(np.add.reduceat(mix(name + place * _OTHER), starts))
        first, last, text = np.minimum(reach_first, first[starts]), np.maximum(reach_last, last[ends]), text[starts]
    return name, first, last


class _Windows:
    """The windows of a block of texts: the text of each, its two digests, and its least symbol."""

    def __init__(self, block, window: int):
        starts, ends, self.first_word = word_bounds(block)
        self.words = Substrings(block).between(starts, ends)
        self.word_text = np.repeat(np.arange(len(block)), np.diff(self.first_word))
        self.width = window
        count = max(len(self.words) - window + 1, 0)
        self.at = np.flatnonzero(self.word_text[:count] == self.word_text[window - 1 :]) if count else np.empty(0, np.int64)
        self.text = self.word_text[self.at]

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        count = max(len(self.words) - self.width + 1, 0)
        one, two, other = np.zeros(count, np.uint64), np.zeros(count, np.uint64), mix(self.words ^ _OTHER)
        for k in range(self.width):
            one, two = one * _STEP + self.words[k : k + count], two * _OTHER + other[k : k + count]
        return mix(one[self.at]), mix(two[self.at])

    def symbols(self) -> np.ndarray:
        """For each window the least name among the symbols that it decides by itself, or ``_NONE``.

        A symbol goes by all the words that decide it, which fewer documents share by chance than those it joins.
        """
        _, first, last = _symbols(self.words, self.word_text, ROUNDS)
        usable = (first >= 0) & (last - first <= self.width)
        first, last = first[usable], last[usable]
        name = run_hashes(self.words, first, last)
        least = np.full(len(self.words), _NONE, np.uint64)
        for back in range(self.width):
            inside = (last <= first - back + self.width) & (first >= back)
            np.minimum.at(least, first[inside] - back, name[inside])
        return least[self.at]


def _distinct(text: np.ndarray, *names: np.ndarray) -> np.ndarray:
    """Indexes of the distinct combinations of text and names."""
    order = np.lexsort((*names, text))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in (text, *names)], axis=0)
    return order[new]


def _naming(window: int) -> Callable:
    """``doc_id, name`` of the symbols that stand for the windows of each text."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                windows = _Windows(block, window)
                symbols = windows.symbols()
                some = _distinct(windows.text, symbols)
                some = some[symbols[some] != _NONE]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(windows.text[some] + block.first_row)), pa.array(symbols[some].view(np.int64))], ["doc_id", "name"])

    return name


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a sorted partition whose name occurs twice or touches its border, where it may go on."""
    waiting, met = None, True
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if waiting is None else pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        name = rows["name"].to_numpy()
        same = np.concatenate([[met], name[1:] == name[:-1]])
        yield rows.slice(0, len(rows) - 1).filter(pa.array(same[:-1] | same[1:]))
        waiting, met = rows.slice(len(rows) - 1), bool(same[-1])
    if waiting is not None:
        yield waiting


def _comparing(window: int) -> Callable:
    """``doc_id, name, other`` of the windows that may repeat: those whose symbol is shared and those without one."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["names"]
            sizes = pc.fill_null(pc.list_value_length(names), 0).to_numpy()
            shared, begin = names.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(sizes)])
            for block in text_blocks(batch["text"]):
                windows = _Windows(block, window)
                symbols = windows.symbols()
                here = np.unique(shared[begin[block.first_row] : begin[block.first_row + len(block)]])
                some = np.isin(symbols, here) | (symbols == _NONE)
                one, two = windows.digests()
                some = np.flatnonzero(some)
                some = some[_distinct(windows.text[some], one[some], two[some])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(windows.text[some] + block.first_row)), pa.array(one[some].view(np.int64)), pa.array(two[some].view(np.int64))],
                    ["doc_id", "name", "other"])

    return compare


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a sorted partition whose window an earlier document has.

    The first document of the partition's first window and that of its last one are marked by ``edge``, since that window may go on beyond the border.
    """

    def out(rows: pa.RecordBatch, edge: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(rows), edge, np.int32))], ["doc_id", "name", "other", "edge"])

    lead = None
    for batch in batches:
        if not len(batch):
            continue
        if lead is None:
            yield out(batch.slice(0, 1), 1)
        rows = batch if lead is None else pa.Table.from_batches([lead, batch]).combine_chunks().to_batches()[0]
        name, other = rows["name"].to_numpy(), rows["other"].to_numpy()
        new = np.concatenate([[True], (name[1:] != name[:-1]) | (other[1:] != other[:-1])])
        starts = np.flatnonzero(new)
        first = np.repeat(starts, np.diff(np.append(starts, len(rows))))
        yield out(rows.filter(pc.not_equal(rows["doc_id"], rows["doc_id"].take(pa.array(first)))), 0)
        lead = rows.slice(int(starts[-1]), 1)
    if lead is not None:
        yield out(lead, 2)


def _removing(window: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, copies = batch["names"], pc.fill_null(batch["copy"], False).to_numpy(zero_copy_only=False)
            sizes = pc.fill_null(pc.list_value_length(names), 0).to_numpy()
            gone, begin = names.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(sizes)])
            for block in text_blocks(batch["text"]):
                kept, removed = [], np.zeros(len(block), np.int64)
                rows = np.arange(len(block)) + block.first_row
                windows = _Windows(block, window) if sizes[rows].any() else None
                name = windows.digests()[0] if windows else None
                counts = np.diff(word_bounds(block)[2] if windows is None else windows.first_word)
                for k, row in enumerate(rows):
                    words = block.data[block.offsets[k] : block.offsets[k + 1]].tobytes().split()
                    if copies[row] and len(words) >= window:
                        removed[k], words = len(words), []
                    elif sizes[row]:
                        mine = slice(*np.searchsorted(windows.text, (k, k + 1)))
                        start = windows.at[mine][np.isin(name[mine], gone[begin[row] : begin[row + 1]])] - windows.first_word[k]
                        cover = np.zeros(len(words) + 1, np.int64)
                        cover[start] += 1
                        np.subtract.at(cover, start + window, 1)
                        stay = np.cumsum(cover[:-1]) == 0
                        removed[k], words = len(words) - stay.sum(), list(compress(words, stay))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first_row, len(block)), pa.array(counts), pa.array(removed), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return remove


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Take passages out of ``docs`` (``doc_id``, ``text``) that a document with a smaller id has already.

    Returns ``doc_id, n_words, n_removed, kept`` for every row. A word goes when ``window`` consecutive words around it also occur in a
    document with a smaller id; all windows are judged on the texts as given. Words end at ASCII white space and
    compare exactly. ``kept`` has the others, with one space between. Null and empty texts have no words. Rows without an id
    keep all their words and count for no other row; rows of one id do not remove each other's words. Other
    columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    known, kind = docs.where("doc_id is not null"), docs.schema["doc_id"].dataType.simpleString()
    texts = stored(known.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("content")), "contents")
    first = texts.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("doc_id").alias("n")).where("n > 1")
    copies = texts.join(first, "content").where("doc_id != first").groupBy("doc_id").agg(F.lit(True).alias("copy"), F.count("content").alias("rows"))
    once = texts.groupBy("doc_id").count().where("count > 1").select("doc_id")
    copies = stored(copies.join(once, "doc_id", "left_anti").select("doc_id", "copy"), "exact-copies")

    def by_document(names: DataFrame) -> DataFrame:
        """Names and the mark of exact copies, one row per document that has either."""
        both = names.select("doc_id", "name", F.lit(None).cast("boolean").alias("copy")).unionByName(copies, allowMissingColumns=True)
        return docs.join(both.groupBy("doc_id").agg(F.collect_list("name").alias("names"), F.max("copy").alias("copy")), "doc_id", "left")

    symbols = known.mapInArrow(_naming(window), f"doc_id {kind}, name long")
    symbols = symbols.repartitionByRange("name", "doc_id").sortWithinPartitions("name", "doc_id").mapInArrow(_shared, f"doc_id {kind}, name long")
    marked = by_document(stored(symbols, "shared-symbols")).where("doc_id is not null and copy is null").select("doc_id", "text", "names")

    schema = f"doc_id {kind}, name long, other long"
    order = ("name", "other", "doc_id")
    windows = marked.mapInArrow(_comparing(window), schema).repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(windows.mapInArrow(_later, f"{schema}, edge int"), "repeated-windows")
    before = found.where("edge = 2").select("name", "other", F.col("doc_id").alias("before"))
    over_borders = found.where("edge = 1").join(before, ["name", "other"]).where("before < doc_id").select("doc_id", "name").distinct()
    gone = found.where("edge = 0").select("doc_id", "name").union(over_borders)
    return by_document(gone).select("doc_id", "text", "names", "copy").mapInArrow(_removing(window), f"doc_id {kind}, n_words long, n_removed long, kept string")
