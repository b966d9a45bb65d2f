"""The corpus pipeline: from raw documents to packed training sequences.

Stages run in order.  Each takes ``(spark, docs, source_dir)``, where ``docs``
is what the stage before it wrote, and returns the documents it keeps with
their columns unchanged; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.common import passing_tables
from ledgerlake.llm.exact_dedup import drop_exact_duplicates
from ledgerlake.llm.jobs import BYTE_VOCABULARY, tokenizer_file
from ledgerlake.llm.near_dedup import drop_near_duplicates
from ledgerlake.llm.packing import packed_documents
from ledgerlake.llm.personal_data import mask_personal_data
from ledgerlake.llm.toxicity import drop_toxic
from ledgerlake.sources import new_run_root, read_source


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the toxicity models reject."""
    return drop_toxic(docs, read_source(spark, source_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of equal documents."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mask_private(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packed_documents(docs, tokenizer_file(BYTE_VOCABULARY))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the whole documents table; each result is written as Parquet and read again, and the stage's own tables are removed."""
    root = new_run_root(spark, "corpus")
    docs = read_source(spark, source_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name}"
        with passing_tables(spark):
            stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
