"""Each corpus operator applied to the tables of a folder with its production parameters."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (benchmark_overlap, byte_pairs, exact_dedup, jaccard_join, main_text, merkle, mixing, ngram_model, personal_data,
                         perspectives, quality, sharding, whitening)
from tessera.llm.tables import read_corpus


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical documents, and which one of each stays."""
    return exact_dedup.exact_groups(read_corpus(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the bytes decoded from these."""
    return byte_pairs.encode_documents(read_corpus(spark, data_dir, "documents"), digests_only=True)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under word counts and under the bigram model."""
    return ngram_model.score_documents(read_corpus(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(read_corpus(spark, data_dir, "pages"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers."""
    return personal_data.personal_data(read_corpus(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for all documents."""
    return quality.quality_report(read_corpus(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more over four-word shingles."""
    return jaccard_join.near_copies(read_corpus(spark, data_dir, "documents"), width=4, percent=85)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which a training run uses the documents, rare sources up to four times."""
    return mixing.mixture_order(read_corpus(spark, data_dir, "documents"), max_repeats=4.0)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers."""
    return perspectives.render_perspectives(read_corpus(spark, data_dir, "conversations"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard once a seventeenth is added."""
    return sharding.shard_documents(read_corpus(spark, data_dir, "documents"), shards=16)


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy in which a third of the ids lost their capitals."""
    docs = read_corpus(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    shown = merkle.row_digest([F.col(f) for f in fields[:-1]] + [F.when(altered, lowered).otherwise(F.col("text"))])
    rows = merkle.merkle_paths(docs.withColumn("shown", shown), fields, order_by="doc_id", group_by="lang", keep=["doc_id", "shown"])
    folded = rows.withColumn("folded_root", merkle.fold(F.col("shown"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof_text(F.col("path")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sixteen whitened components of all embeddings, taken in steps of 1/64."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    entries = F.col("embedding").cast("array<double>")
    # NaN counts as larger than any number, and comparisons with NULL are not true.
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < 2.0**36, F.lit(False)))
    steps = F.transform(entries, lambda c: F.floor(c * 64) + 1_000_000)
    return whitening.whiten(vectors.select("vec_id", F.when(usable, steps).alias("x")), "vec_id", "x", components=16)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items, and of which items."""
    found = benchmark_overlap.find_overlaps(read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
                                            read_corpus(spark, data_dir, "benchmark"), width=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
