"""The text operators over the tables of one source folder, one job each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    centroids,
    exact_dedup,
    fingerprints,
    licenses,
    near_dedup,
    packing,
    passage_dedup,
    personal_data,
    quality,
    target_sampling,
    toxicity,
    word_bpe,
)
from ledgerlake.sources import read_source

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return personal_data.personal_data_report(read_source(spark, source_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicates(read_source(spark, source_dir, "documents")).drop("row")


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return word_bpe.encoding_digests(read_source(spark, source_dir, "documents"), tokenizer_file(WORD_VOCABULARY))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return passage_dedup.remove_repeated_passages(read_source(spark, source_dir, "documents")).drop("row")


def toxicity_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs, labels = read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels")
    return toxicity.score_documents(docs, labels).drop("row")


def quality_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the quality verdict for every document."""
    return quality.judge_quality(read_source(spark, source_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the equal document that stays."""
    return exact_dedup.exact_duplicates(read_source(spark, source_dir, "documents")).select(
        "doc_id", "keep_id", F.col("group_size").cast("bigint").alias("group_size"), "kept", "text_sha256"
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.scan_licenses(read_source(spark, source_dir, "documents"))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return packing.packed_documents(read_source(spark, source_dir, "documents"), tokenizer_file(BYTE_VOCABULARY))


def sample_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents drawn for being most like the benchmark texts, among all documents."""
    return target_sampling.resample(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return centroids.cluster_vectors(read_source(spark, source_dir, "embeddings"))


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group it is linked to."""
    return fingerprints.fingerprint_components(read_source(spark, source_dir, "documents"))
