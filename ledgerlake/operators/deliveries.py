"""Delivery lists of the landing folder against the files that arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import timestamp_diff_seconds


def delivery_report(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per delivery: its files, what is missing or of another size than stated, and the load speed.

    A file's size is its lines in UTF-8, each ended by one byte.  Files on no
    list share a row without a delivery id; a file on several lists counts in
    each.
    """
    landed = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("payload") + F.lit(1).cast("bigint")).alias("landed_bytes"))
    listed = deliveries.groupBy("delivery_id", "file_path").agg(
        F.collect_set("file_bytes").alias("stated"), F.min("load_started_at").alias("started"), F.max("load_finished_at").alias("finished")
    )
    differs = F.exists("stated", lambda size: size != F.col("landed_bytes"))
    per = listed.join(landed, "file_path", "full").groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("lines").isNull()).alias("missing_files"),
        F.count_if(differs).alias("size_mismatches"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("landed_bytes"), F.lit(0)).alias("landed_bytes"),
        timestamp_diff_seconds(F.min("started"), F.max("finished")).alias("load_seconds"),
    )
    speeds = {f"{what}_per_second": F.when(F.col("load_seconds") > 0, F.col(of) / F.col("load_seconds")) for what, of in (("lines", "lines"), ("bytes", "landed_bytes"))}
    return per.withColumns(speeds)
