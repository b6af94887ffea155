"""Streaming ingestion over landed JSON envelope files: exactly once across
stops and restarts, dedup of a batch landed twice, bounded top skills."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from talentlake.sources import bronze as B
from talentlake.sources import storage
from talentlake.sources.envelopes import scan_envelopes, write_envelope_files
from talentlake.streaming import ingest as SI
from talentlake.streaming import sketches

T0 = dt.datetime(2026, 5, 1, 6, 30)


def _posting(vid, skills, **extra):
    return json.dumps({"id": vid, "name": f"Engineer {vid}", "key_skills": [{"name": s} for s in skills],
                       "archived": False, **extra}, ensure_ascii=False)


def _batch(spark, root, location, fetched_at, records):
    rows = [(location, fetched_at, i, r) for i, r in enumerate(records)] or [(location, fetched_at, 0, None)]
    df = spark.createDataFrame(rows, "location string, fetched_at string, _order int, posting string")
    write_envelope_files(spark, df, root, batch_key="location")


def _land_first(spark, root):
    _batch(spark, root, "year=2026/month=05/day=01/0630.json", "2026-05-01T06:30:00+00:00",
           [_posting("1", ["SQL", "Python"]), _posting("2", ["sql"]), "[1, 2]"])
    _batch(spark, root, "year=2026/month=05/day=02/0630.json", "2026-05-02T06:30:00+00:00",
           [_posting("1", ["sql"], schedule="remote"), '{"name": "no id"}'])


def _land_second(spark, root):
    _batch(spark, root, "year=2026/month=05/day=03/0630.json", "2026-05-03T06:30:00+00:00",
           [_posting("3", ["Kafka", "sql"]), _posting("3", ["Kafka", "sql"])])
    _batch(spark, root, "year=2026/month=05/day=04/0630.json", "2026-05-04T06:30:00+00:00", [])
    # The first batch landed a second time under another name.
    _batch(spark, root, "year=2026/month=05/day=04/0631.json", "2026-05-01T06:30:00+00:00",
           [_posting("1", ["SQL", "Python"]), _posting("2", ["sql"])])


def _bag(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_dedup_stream_emits_each_version_once(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    out, checkpoint = f"{scratch_dir}/postings", f"{scratch_dir}/cp"
    _land_first(spark, landing)
    SI.start_posting_dedup(spark, SI.envelope_stream(spark, landing, 1), out, checkpoint).awaitTermination()
    _land_second(spark, landing)
    SI.start_posting_dedup(spark, SI.envelope_stream(spark, landing, 1), out, checkpoint).awaitTermination()
    versions = [(r["id"], r["fetched_at"]) for r in spark.read.parquet(out).collect()]
    assert sorted(versions) == sorted([
        ("1", "2026-05-01T06:30:00+00:00"), ("2", "2026-05-01T06:30:00+00:00"),
        ("1", "2026-05-02T06:30:00+00:00"), ("3", "2026-05-03T06:30:00+00:00"),
    ])


def test_top_skills_summary_counts(spark, scratch_dir):
    landing, summary, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/top", f"{scratch_dir}/cp"
    _land_first(spark, landing)
    _land_second(spark, landing)
    SI.start_top_skills(spark, SI.envelope_stream(spark, landing, 1), summary, checkpoint).awaitTermination()
    got = {r["skill"]: r["est_count"] for r in sketches.top(sketches.read_summary(spark, summary), 20).collect()}
    assert got == {"sql": 7, "python": 2, "kafka": 2}


def test_summary_merge_keeps_heavy_hitters(spark):
    # Three counters only: the light keys are cut, the heavy one survives with
    # an underestimate of at most total / (capacity + 1).
    summary = spark.createDataFrame([("a", 50), ("b", 3), ("c", 2)], sketches.SUMMARY_SCHEMA)
    counts = spark.createDataFrame([("a", 10), ("d", 4), ("e", 1)], "skill string, count long")
    merged = {r["skill"]: r["count"] for r in sketches.merge(summary, counts, 3).collect()}
    assert set(merged) <= {"a", "b", "c", "d"} and len(merged) <= 3
    assert 60 - 70 / 4 <= merged["a"] <= 60


def test_seen_versions_are_kept_in_as_many_parts_as_cores(spark, scratch_dir):
    landing, out, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/postings", f"{scratch_dir}/cp"
    _land_first(spark, landing)
    before = spark.conf.get(SI.PARTITIONS_SETTING)
    spark.conf.set(SI.PARTITIONS_SETTING, "97")
    try:
        SI.start_posting_dedup(spark, SI.envelope_stream(spark, landing), out, checkpoint).awaitTermination()
        assert spark.conf.get(SI.PARTITIONS_SETTING) == "97"
    finally:
        spark.conf.set(SI.PARTITIONS_SETTING, before)
    parts = [name for name in storage.list_names(spark, f"{checkpoint}/state/0") if name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism


def test_filter_on_reason_does_not_parse_again(spark):
    envelopes = spark.range(1).selectExpr("'a' as object_key", "'b' as fetched_at", "array(cast(id as string)) as data")
    valid = B.classify_records(scan_envelopes(envelopes)).where("reason is null")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "parse" in line.lower()]


def test_counts_are_worked_out_once_for_each_fold(spark, scratch_dir):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    counts = spark.createDataFrame([("a", 3), ("b", 1)], sketches.SUMMARY_SCHEMA).mapInArrow(count, sketches.SUMMARY_SCHEMA)
    sketches.fold_counts(spark, f"{scratch_dir}/top", counts, 0, 10)
    assert {r["skill"]: r["count"] for r in sketches.read_summary(spark, f"{scratch_dir}/top").collect()} == {"a": 3, "b": 1}
    assert seen.value == 2
