"""What plans read: silver without its texts, and bronze without a look into every file."""

from __future__ import annotations

import re

from talentlake.operators import silver as S
from talentlake.plans.context import Inputs
from talentlake.sources import bronze as B


def test_counting_silver_reads_no_texts(spark, sf_small):
    plan = Inputs(spark, sf_small).silver.groupBy().count()._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan)[1]
    assert {c.split(":")[0] for c in read.split(",")} <= {"id", "fetched_at", "archived", "_tmp_metadata_row_index"}


def test_tied_versions_give_one_active_row(spark, scratch_dir):
    rows = [("1", True, "a", "2026-01-02T00:00:00Z"), ("1", False, "b", "2026-01-02T03:00:00+03:00"), ("1", False, "c", "2026-01-02T00:00:00Z"),
            ("2", False, "d", None), ("2", None, "e", "2026-01-01T00:00:00Z")]
    made = spark.createDataFrame(rows, "id string, archived boolean, name string, fetched_at string")
    made.write.parquet(f"{scratch_dir}/rows")
    for versions in (made, spark.read.parquet(f"{scratch_dir}/rows")):
        found = {r["id"]: r["name"] for r in S.latest_per_key(versions).collect()}
        assert found["1"] in ("b", "c") and found["2"] == "e" and len(found) == 2


def test_bronze_keeps_the_columns_of_all_batches(spark, scratch_dir):
    path = f"{scratch_dir}/bronze"
    B.append_bronze(spark.createDataFrame([("1", "2026-01-01T00:00:00Z")], "id string, fetched_at string"), path)
    B.append_bronze(spark.createDataFrame([("2", "2026-01-02T00:00:00Z", "x")], "id string, fetched_at string, later string"), path)
    B.append_bronze(spark.createDataFrame([("3", "2026-01-03T00:00:00Z")], "id string, fetched_at string"), path)
    assert {(r["id"], r["later"]) for r in B.read_bronze(spark, path).collect()} == {("1", None), ("2", "x"), ("3", None)}
    assert [r["id"] for r in B.read_bronze(spark, path, "2026-01-03").collect()] == ["3"]
