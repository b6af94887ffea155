"""Secret scanning with a ledger of scanned contents.

Every version of every file is addressed by the digest of its content. The ledger, a
Parquet table, holds one row per content and scan: the rule versions applied and the
spans found. A run scans only contents with rule versions that the ledger lacks, each
content once however many files hold it, and joins the findings back to all files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters. A changed rule takes a new ``version``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
RULES = BASE_RULES + (
    Rule("pem", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("bearer", r"(?ai:bearer) [A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

LEDGER = "blob binary, rules array<string>, spans array<struct<kind:string,start:int,stop:int>>"


def _scanner(rules: tuple[Rule, ...]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {r.key: (r, re.compile(r.pattern)) for r in rules}
        for batch in batches:
            found = []
            for text, keys in zip(batch["text"], batch["rules"].to_pylist(), strict=True):
                text = text.as_py()
                found.append([
                    {"kind": rule.key, "start": m.start(), "stop": m.end()}
                    for rule, pattern in map(known.get, keys)
                    for m in pattern.finditer(text)
                    if m.end(rule.group) - m.start(rule.group) >= rule.least
                ])
            spans = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch["blob"], batch["rules"], spans], ["blob", "rules", "spans"])

    return scan


def read_ledger(spark, ledger: str) -> DataFrame:
    """The ledger at path ``ledger``; empty where there is none yet."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def find_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, path: str = "path", text: str = "text") -> DataFrame:
    """Secrets in every row of ``versions``: its ``path`` and ``spans``, an array of ``kind, start, stop``.

    Positions are code points, the stop exclusive; spans are in order of start, then
    of the rules. A null text counts as empty, repeated rows each get the findings, and other
    columns are ignored. New scans are appended to the table at path ``ledger``, so a run that is
    repeated or follows another scans only what is new.
    """
    spark = versions.sparkSession
    files = versions.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    files = files.withColumn("blob", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    seen = read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    new = (
        files.groupBy("blob").agg(F.min("path").alias("path")).join(seen, "blob", "left")
        .select("blob", F.col("path").alias("holder"), F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    texts = files.join(
        new.withColumnRenamed("blob", "new_blob").hint("shuffle_hash"),
        F.col("blob").eqNullSafe(F.col("new_blob")) & F.col("path").eqNullSafe(F.col("holder")),
    ).select("blob", "rules", "text")
    texts.mapInArrow(_scanner(rules), LEDGER).write.mode("append").parquet(ledger)

    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.key), F.lit(i))])
    found = (
        read_ledger(spark, ledger).where(F.arrays_overlap("rules", wanted) & (F.size("spans") > 0))
        .select("blob", F.explode("spans").alias("span")).where(F.col("span.kind").isin([r.key for r in rules])).distinct()
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list(F.struct("span.start", rank[F.col("span.kind")].alias("rank"), "span.stop", F.split_part("span.kind", F.lit("@"), F.lit(1)).alias("kind")))).alias("spans"))
    )
    none = F.array().cast("array<struct<kind:string,start:int,stop:int>>")
    return files.select("path", "blob").join(found, "blob", "left").select(
        F.col("path").alias(path),
        F.coalesce(F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))), none).alias("spans"),
    )
