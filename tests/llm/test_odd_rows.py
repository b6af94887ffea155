"""The corpus pipeline and the learnt models over empty tables, nulls in any column, repeated rows and extra columns."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from talentlake.llm import quality_model

SCHEMA = "doc_id long, text string, lang string, source string, domain string, lang_pred string, label int, rate double, id long, kept boolean"


@pytest.fixture(scope="module")
def odd(spark):
    extra = ("s", "d", "p", 1, 0.5, 7, True)
    rows = [
        (1, "the same short text", "en", *extra), (1, "the same short text", "en", *extra), (2, "the  same short\ttext", None, *extra),
        (None, "a text without an id", "en", *extra), (3, None, "en", *extra), (4, "", None, *extra), (5, "12 34", "en", *extra),
        (6, "ein langer Text " * 20_000, "de", *extra), (7, "noch ein Text", None, *[None] * 7), (None, None, None, *[None] * 7),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _stages(spark, docs, folder):
    found = [docs]
    for name, stage in corpus_pipeline.STAGES:
        found.append(corpus_pipeline.stored(stage(spark, found[-1], folder), name.replace(" ", "-")))
    return found[1:]


def test_stages_keep_odd_rows_whole(spark, odd, scratch_dir):
    known, exact, near, mixed, packed = _stages(spark, odd, scratch_dir)
    ids = lambda df: Counter(r["doc_id"] for r in df.collect())
    assert ids(known) == {1: 2, 2: 1, None: 1, 6: 1, 7: 1}
    assert known.where("lang is null").isEmpty()
    assert ids(exact) == ids(near) == {1: 1, None: 1, 6: 1, 7: 1}
    assert ids(mixed).keys() == {1, None, 6, 7}
    assert all(df.columns == odd.columns for df in (known, exact, near, mixed))
    assert ids(packed.where("piece = 0")) == ids(mixed)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).where("n != end or n > 4096").isEmpty()


def test_documents_without_any_language_stay(spark, odd, scratch_dir):
    name, stage = corpus_pipeline.STAGES[0]
    assert stage(spark, odd.withColumn("lang", F.lit(None).cast("string")), scratch_dir).count() == 6


def test_stages_accept_empty_tables(spark, odd, scratch_dir):
    assert [df.count() for df in _stages(spark, odd.limit(0), scratch_dir)] == [0] * 5


def test_quality_without_labels_or_with_one_class(spark, odd):
    labels = spark.createDataFrame([(k, 1) for k in range(1, 8)] + [(1, None)], "doc_id long, label int")
    scores = lambda labels: {r["score"] for r in quality_model.score_quality(odd, labels, F.lit(True)).collect()}
    assert scores(labels.limit(0)) == {0.5}
    (score,) = scores(labels)
    assert 0.5 < score < 1
    assert quality_model.score_quality(odd.limit(0), labels, F.lit(True)).count() == 0


def test_quality_learnt_from_empty_texts_only(spark):
    docs = spark.createDataFrame([(1, ""), (2, None), (3, "Some text."), (4, " ")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, label int")
    scores = [r["score"] for r in quality_model.score_quality(docs, labels, F.lit(True)).collect()]
    assert len(scores) == 4 and all(0 <= score <= 1 for score in scores)
