"""The corpus pipeline: from crawled documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet and read
back as the next stage's ``docs``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm import bin_packing, chosen_path, content_sort, language_id, mixing
from talentlake.llm.jobs import tokenizer_file
from talentlake.llm.tables import stored
from talentlake.sources.tables import read_table


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a language; those without any letter go. A missing ``lang`` is filled in."""
    network = language_id.fit_languages(docs)
    whole = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")  # rows stay whole, so that none needs an id to be found again
    known = language_id.identify_languages(whole, network).where("lang_pred != 'und'")
    value = lambda c: F.col("doc_id")[c]
    return known.select(*[(F.coalesce(value(c), "lang_pred") if c == "lang" else value(c)).alias(c) for c in docs.columns])


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return content_sort.without_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles and a similarity of 0.8."""
    return chosen_path.without_near_duplicates(docs)


def mixed_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that small languages weigh more; none is lost."""
    return mixing.mixed(docs, mixing.mixing_rates(docs, docs.select("doc_id", "text", F.col("lang").alias("domain"))))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents' tokens in training sequences."""
    return bin_packing.pack(bin_packing.token_pieces(docs, tokenizer_file()))


STAGES = [
    ("language ID", with_known_language),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed_languages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
