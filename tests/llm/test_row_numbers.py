"""Row numbers mean the same rows in every step of an operator."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.llm.common import saved, without_rows

SPLIT = "spark.sql.files.maxPartitionBytes"


def test_input_split_anew_between_two_steps(spark, tmp_path):
    """Files are split by the executors at hand; a smaller split size stands for executors that came or went."""
    path = str(tmp_path / "documents")
    spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"), F.lit(7).alias("row")).repartition(4).write.parquet(path)
    docs = spark.read.parquet(path)
    before = spark.conf.get(SPLIT)

    def even(texts):
        found = saved(texts.where("doc_id % 2 = 0").select("row"))
        spark.conf.set(SPLIT, "500b")
        return found

    try:
        kept = without_rows(docs, even)
        assert kept.columns == docs.columns
        assert sorted((r.doc_id, r.row) for r in kept.collect()) == [(i, 7) for i in range(1, 2000, 2)]
    finally:
        spark.conf.set(SPLIT, before)
