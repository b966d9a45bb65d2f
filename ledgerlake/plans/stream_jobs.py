"""Streaming jobs over the bronze tables: ``job(spark, source_dir) -> DataFrame``.

Each job streams the bronze table (a folder, or a single Parquet file) with a
checkpoint under a fresh run folder, processes everything available, and
returns the job's table as it stands after the last micro-batch.  Run with a
processing-time trigger instead, the same queries keep the tables current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.silver import CUSTOMER_COLUMNS, CUSTOMERS, TRANSACTION_BUSINESS, TRANSACTIONS
from ledgerlake.sources import TableStore, new_run_root
from ledgerlake.sources.history_table import HistoryTable
from ledgerlake.streaming import jobs as streams

STREAM_SILVER_COLUMNS = TRANSACTION_BUSINESS + ["_ingestion_timestamp", "_record_hash"]


def _path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _run(spark: SparkSession, label: str) -> tuple[str, TableStore]:
    root = new_run_root(spark, label)
    return root, TableStore(spark, f"{root}/tables", register_in_catalog=False)


def stream_bronze_to_silver(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Silver transactions kept current from the bronze stream, one merge per micro-batch."""
    root, store = _run(spark, "stream-silver")
    source = streams.table_stream(spark, _path(source_dir, "txn_bronze"), max_files_per_trigger=max_files_per_trigger)
    streams.scd2_stream(
        spark, source, store, "transactions_silver", TRANSACTIONS, STREAM_SILVER_COLUMNS, f"{root}/_checkpoints/silver"
    ).awaitTermination()
    return HistoryTable(store, "transactions_silver").read()


def stream_customer_upsert(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The customer history, seeded from its stored table and merged with the change feed per micro-batch."""
    root, store = _run(spark, "stream-customers")
    initial = spark.read.parquet(_path(source_dir, "customer_silver"))
    source = streams.table_stream(spark, _path(source_dir, "customer_bronze"), max_files_per_trigger=max_files_per_trigger)
    streams.scd2_stream(
        spark, source, store, "customer_silver", CUSTOMERS, CUSTOMER_COLUMNS, f"{root}/_checkpoints/customers", initial=initial
    ).awaitTermination()
    return HistoryTable(store, "customer_silver").read()


def stream_completed_revenue(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running completed revenue and orders per purchase day, each transaction counted once."""
    root, store = _run(spark, "stream-revenue")
    source = streams.table_stream(spark, _path(source_dir, "txn_bronze"), max_files_per_trigger=max_files_per_trigger)
    streams.completed_revenue_stream(spark, source, store, f"{root}/_checkpoints/revenue").awaitTermination()
    return store.read("daily_completed")


def stream_hourly_counts_watermark(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts by source change time with a 24-hour watermark."""
    root, store = _run(spark, "stream-hourly")
    source = streams.table_stream(spark, _path(source_dir, "txn_bronze"), max_files_per_trigger=max_files_per_trigger)
    streams.hourly_counts_stream(spark, source, store, f"{root}/_checkpoints/hourly").awaitTermination()
    return store.read("hourly_counts").select("window_start", "window_end", "records")


def stream_event_dedup_from(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each valid landing event id once, streamed from the landing folder."""
    root, store = _run(spark, "stream-dedup")
    streams.event_dedup_stream(spark, landing_root, store, f"{root}/_checkpoints/dedup", max_files_per_trigger).awaitTermination()
    return streams.read_log(store, "events_dedup", streams.DEDUP_EVENT)


def stream_quarantine_counts_from(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid, quarantined and corrupt line counts per file day, streamed from the landing folder."""
    root, store = _run(spark, "stream-quarantine")
    streams.quarantine_counts_stream(
        spark, landing_root, store, f"{root}/_checkpoints/quarantine", max_files_per_trigger
    ).awaitTermination()
    return store.read("quarantine_counts").select(
        "file_date", *[F.col(c).cast("bigint") for c in ("lines", "valid_lines", "quarantined_lines", "corrupt_lines")]
    )
