"""Reading source tables, publishing written tables, and landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.tables import TableStore, file_stats, new_run_root, shared_root


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


__all__ = ["TableStore", "file_stats", "new_run_root", "shared_root", "read_source"]
