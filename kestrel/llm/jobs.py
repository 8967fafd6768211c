"""Corpus jobs over the tables of a folder, with production settings.

Each job takes (spark, data_dir) and returns one row per document, page or
finding, with digests in place of long texts and token lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (
    bpe, decontaminate, html_extract, lexical_search, license_scan, lm_score, quality, shingle_join, simhash,
    suffix_dedup, token_shards,
)
from kestrel.llm.key_filter import matching
from kestrel.session import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, and mark the fifth from which nothing was learnt."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", quality.held_out().alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again; returns the count and both digests."""
    return bpe.encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every repeated 200-byte string out of the corpus; returns what went and a digest of what stays."""
    return suffix_dedup.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, word for word or with up to a fifth of its words replaced."""
    return decontaminate.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as shards in training order; returns the place of every sequence."""
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), decode=False)
    return token_shards.write_training_order(encoded, run_dir(spark, "token-shards"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"), license_scan.license_templates(spark))


def model_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by how much more it reads like documents labelled good than like the corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    good = _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return lm_score.score_corpus(docs, matching(docs, good, "doc_id"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_extract.extract_pages(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of every document among those that share four fifths of their shingles."""
    return shingle_join.overlap_groups(_table(spark, data_dir, "documents"))


def item_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
