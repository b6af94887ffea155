"""Corpus jobs as functions of ``(spark, folder)`` over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.config import fresh_workspace
from talentlake.llm import bin_packing, blob_ledger, chosen_path, content_sort, html_layout, language_id, mixing, quality_model, recompression, window_model
from talentlake.llm.tables import held_out, stored
from talentlake.sources.tables import read_table

GOOD_QUALITY = 0.3


def tokenizer_file() -> str:
    """The vocabulary used for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def score_by_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of the whole corpus."""
    return window_model.score_documents(read_table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned with a new ledger: counts and digest of the base kinds, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = blob_ledger.find_secrets(docs, fresh_workspace(spark, "blob-ledger"), path="doc_id")
    base = [r.kind for r in blob_ledger.BASE_RULES]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(written(of(*base)).cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = quality_model.score_quality(docs, labels, ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return chosen_path.similar_groups(read_table(spark, folder, "documents"), width=3, percent=85)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into training sequences."""
    return bin_packing.pack(bin_packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_file()))


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return content_sort.duplicate_groups(read_table(spark, folder, "documents"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    network = language_id.fit_languages(docs.where(~held_out()))
    return stored(language_id.identify_languages(docs, network), "languages").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def mix_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Rates at which to use each document so that small languages weigh more."""
    docs = read_table(spark, folder, "documents")
    return mixing.mixing_rates(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_layout.extract_text(read_table(spark, folder, "pages"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages that an earlier one has: word counts and the digest of the kept words."""
    found = recompression.without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
