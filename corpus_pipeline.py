"""From raw documents to training tokens: five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import byte_pairs, exact_dedup, jaccard_join, mixing, quality
from tessera.llm.tables import read_corpus
from tessera.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that satisfy every quality rule."""
    return quality.keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact_dedup.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: a Jaccard similarity of 0.8 over five-word shingles."""
    return jaccard_join.drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, those of rare sources up to twice."""
    return mixing.mixed_documents(docs, max_repeats=2.0)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, with the decoded bytes checked by digest."""
    return byte_pairs.encode_documents(docs)


STAGES = [("quality rules", quality_rules), ("exact dedup", exact_copies), ("near copies", near_copies),
          ("source mixing", source_mix), ("byte-level BPE", tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; every stage is written as Parquet and read again."""
    docs, root = read_corpus(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
