"""Exact duplicates by sorting contents.

Texts are normalised, dealt out by sampled splitters over their leading characters
(then digest and id, so that one text's copies can fill many partitions), sorted in the same
order within each partition, and compared in full with their neighbour. A text whose copies lie in
several partitions is thus the last or first run of each. Runs that touch a partition's border are
joined by digest; there are at most two per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.tables import stored

SPLITTER_CHARS = 64


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text of a sorted partition: its run of equal texts, and whether the run touches the border."""
    part = TaskContext.get().partitionId()
    waiting: list[pa.Array] = []
    text = digest = None
    at_border = True

    def done(ids, leads, sizes, first_ids, digests, border):
        n = len(ids)
        return pa.RecordBatch.from_arrays(
            [ids, first_ids, pa.array(sizes, pa.int64()), pa.array(leads), digests, pa.array(np.full(n, border)),
             pa.array(np.full(n, part, np.int32))],
            ["doc_id", "first_id", "run_size", "lead", "text_sha256", "border", "part"])

    def close(border: bool):
        ids = pa.concat_arrays(waiting)
        n = len(ids)
        leads = np.zeros(n, bool)
        leads[0] = True
        return done(ids, leads, np.full(n, n), ids.take(pa.array(np.zeros(n, np.int64))), pa.repeat(digest, n), border)

    for batch in batches:
        if not len(batch):
            continue
        ids, texts, digests = batch.columns
        new = np.ones(len(batch), bool)
        new[0] = text is None or texts[0].as_py() != text
        new[1:] = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        if not len(starts):
            waiting.append(ids)
            continue
        if starts[0]:
            waiting.append(ids.slice(0, starts[0]))
        if waiting:
            yield close(at_border)
            at_border = False
        last = int(starts[-1])
        if last > starts[0]:
            begin = int(starts[0])
            sizes = np.diff(starts)
            if at_border:
                waiting, digest = [ids.slice(begin, sizes[0])], digests[begin]
                yield close(True)
                at_border, begin, sizes, starts = False, begin + int(sizes[0]), sizes[1:], starts[1:]
            if last > begin:
                inner = ids.slice(begin, last - begin)
                first = np.repeat(starts[:-1], sizes)
                yield done(inner, new[begin:last], np.repeat(sizes, sizes), ids.take(pa.array(first)),
                           digests.slice(begin, last - begin), False)
        waiting, text, digest = [ids.slice(last)], texts[last].as_py(), digests[last]
    if waiting:
        yield close(True)


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null gives an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after each run of ASCII white space is
    replaced by one space. The smallest id of a group stays; null ids count as largest.
    A null text counts as empty. Of rows repeated under one id a single one is ``kept``.
    Other columns are ignored, and an empty table gives an empty result.
    """
    contents = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("text"))
    contents = contents.withColumn("text_sha256", digest(F.col("text")))
    contents = contents.withColumn("start", F.substring("text", 1, SPLITTER_CHARS))
    by_id = F.col("doc_id").asc_nulls_last()
    in_order = contents.repartitionByRange("start", "text_sha256", by_id).sortWithinPartitions("start", "text_sha256", "text", by_id)
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = stored(
        in_order.select("doc_id", "text", "text_sha256").mapInArrow(
            _runs, f"doc_id {kind}, first_id {kind}, run_size long, lead boolean, text_sha256 string, border boolean, part int"),
        "content-runs")
    lead = F.struct(F.col("first_id").isNull(), "first_id", "part")
    border = (
        rows.where("border and lead").groupBy("text_sha256")
        .agg(F.min(lead).alias("whole"), F.sum("run_size").alias("whole_size"))
    )
    return rows.join(F.broadcast(border), "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("border"), F.col("whole.first_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.when(F.col("border"), F.col("whole_size")).otherwise(F.col("run_size")).alias("group_size"),
        (F.col("lead") & (~F.col("border") | (F.col("part") == F.col("whole.part")))).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and others) that stay, one of each group of equal texts."""
    stay = duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    marked = docs.withColumn("_text", digest(normalised(F.col("text"))))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_digest"))
    return marked.join(stay, same, "left_semi").dropDuplicates(["doc_id", "_text"]).drop("_text")
