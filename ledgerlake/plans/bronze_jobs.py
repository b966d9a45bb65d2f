"""Bronze jobs over the landing lines: ``job(spark, source_dir) -> DataFrame``.

``landing_events`` holds the delivered files line by line (path, line number,
modification time, payload), so these batch jobs judge exactly the lines the
streaming ingestion reads from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.deliveries import delivery_report
from ledgerlake.plans.bronze import landing_schema, quarantine_by_file
from ledgerlake.sources import TableStore, new_run_root, read_source
from ledgerlake.sources.landing import schema_changes


def quarantine_by_source_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: valid lines and the lines each validation rule rejected."""
    return quarantine_by_file(read_source(spark, source_dir, "landing_events"))


def landing_schema_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged schema of the landing lines, saved for the next ingestion run."""
    store = TableStore(spark, new_run_root(spark, "bronze"))
    return landing_schema(read_source(spark, source_dir, "landing_events"), store)


def landing_schema_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which delivered file added a key to the landing lines or widened its type."""
    return schema_changes(read_source(spark, source_dir, "landing_events"))


def landing_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Throughput and completeness of each landing delivery, and the files on no delivery list."""
    return delivery_report(read_source(spark, source_dir, "landing_deliveries"), read_source(spark, source_dir, "landing_events"))
