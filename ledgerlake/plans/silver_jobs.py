"""Silver-layer and cleansing jobs: ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import normalize_email, parse_date, parse_timestamp, row_hash
from ledgerlake.operators import cleanse, history
from ledgerlake.plans.backfill import backfill_months
from ledgerlake.plans.silver import CUSTOMER_COLUMNS, CUSTOMERS, TRANSACTION_BUSINESS, TRANSACTIONS, merge_batch, silver_flow
from ledgerlake.sources import TableStore, new_run_root, read_source
from ledgerlake.sources.history_table import HistoryTable

MERGE_AS_OF = dt.datetime(2025, 7, 1)
SLICE_MARK = dt.datetime(2025, 3, 1)
BATCH_SIZE = 100_000

BACKLOG_COLUMNS = TRANSACTION_BUSINESS + ["_ingestion_timestamp", "_record_hash"]


# -- row-level cleansing -------------------------------------------------------------


def transaction_type_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retype bronze transactions by column-name rules; bad values become NULL."""
    return cleanse.standardize_types(read_source(spark, source_dir, "txn_bronze"))


def email_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trim and lower-case every e-mail column of the customer feed."""
    return cleanse.normalize_emails(read_source(spark, source_dir, "customer_bronze"))


def customer_key_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer feed rows that can be keyed: key and ingestion time present."""
    return cleanse.require_keys(read_source(spark, source_dir, "customer_bronze"), ["customer_id"])


def current_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open versions of the customer history."""
    return cleanse.current_rows(read_source(spark, source_dir, "customer_silver"))


def record_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer feed row with a content hash of its business columns."""
    feed = read_source(spark, source_dir, "customer_bronze")
    return feed.withColumn("row_hash", row_hash(CUSTOMER_COLUMNS))


def transaction_quarantine_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split bronze transactions by the named rules into a valid and a quarantine table.

    Returns every row with ``_quarantined`` and the failed rule names.
    """
    bronze = read_source(spark, source_dir, "txn_bronze")
    store = TableStore(spark, new_run_root(spark, "quarantine"))
    valid, quarantined = cleanse.split_quarantine(bronze, cleanse.TRANSACTION_RULES)
    store.replace("txn_valid", valid)
    store.replace("txn_quarantine", quarantined)
    return cleanse.flag_quarantine(bronze, cleanse.TRANSACTION_RULES)


def transaction_dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest bronze row per transaction id, deterministic under any partitioning."""
    return history.dedup_latest(read_source(spark, source_dir, "txn_bronze"), ["transaction_id"])


# -- bookmarks and slices -----------------------------------------------------------


def bronze_high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest ingestion time of each bronze feed, and how many rows carry it."""
    parts = [
        history.high_water_mark(read_source(spark, source_dir, t)).select(F.lit(t).alias("table_name"), "mark", "rows_at_mark")
        for t in ("txn_bronze", "customer_bronze")
    ]
    return parts[0].unionByName(parts[1])


def bronze_incremental_slice(
    spark: SparkSession, source_dir: str, mark: dt.datetime = SLICE_MARK, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """The next slice of bronze transactions after ``mark``, cut between timestamps."""
    return history.incremental_slice(read_source(spark, source_dir, "txn_bronze"), mark, batch_size)


# -- type-2 histories -----------------------------------------------------------------


def log_merge(store: TableStore, table: str, stats: DataFrame, as_of: dt.datetime) -> None:
    """Append one row of merge counts (inserted, updated, closed ...) to the merge log."""
    store.append(
        "merge_log",
        stats.select(F.lit(table).alias("table_name"), F.lit(as_of).cast("timestamp_ntz").alias("change_time"), "*"),
    )


def customer_scd2_initial(spark: SparkSession, source_dir: str, as_of: dt.datetime = MERGE_AS_OF) -> DataFrame:
    """First load of the customer history from the change feed: one open version per key."""
    store = TableStore(spark, new_run_root(spark, "silver"))
    if store.exists("customer_silver"):
        raise FileExistsError("customer_silver already exists; merge into it instead")
    batch = CUSTOMERS.batch(read_source(spark, source_dir, "customer_bronze"))
    log_merge(store, "customer_silver", history.merge_stats(None, batch, CUSTOMERS.key, CUSTOMERS.tracked), as_of)
    store.replace("customer_silver", merge_batch(None, batch, CUSTOMERS, as_of, CUSTOMER_COLUMNS))
    return store.read("customer_silver")


def silver_customer_upsert(spark: SparkSession, source_dir: str, as_of: dt.datetime = MERGE_AS_OF) -> DataFrame:
    """Merge the customer change feed into the existing history and repoint the table."""
    store = TableStore(spark, new_run_root(spark, "silver"))
    existing = read_source(spark, source_dir, "customer_silver")
    batch = CUSTOMERS.batch(read_source(spark, source_dir, "customer_bronze"))
    log_merge(store, "customer_silver", history.merge_stats(existing, batch, CUSTOMERS.key, CUSTOMERS.tracked), as_of)
    merged = merge_batch(existing, batch, CUSTOMERS, as_of, CUSTOMER_COLUMNS)
    store.replace("customer_silver", merged)
    return store.read("customer_silver")


def customer_merge_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What merging the customer feed into the history does: new, changed, unchanged, closed, absent."""
    existing = read_source(spark, source_dir, "customer_silver")
    batch = CUSTOMERS.batch(read_source(spark, source_dir, "customer_bronze"))
    return history.merge_stats(existing, batch, CUSTOMERS.key, CUSTOMERS.tracked)


def current_version_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of the customer history that break type-2 invariants."""
    return history.version_audit(read_source(spark, source_dir, "customer_silver"), ["customer_id"])


def silver_transaction_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All of bronze as one batch into a new silver transaction table, opened at the run time."""
    store = TableStore(spark, new_run_root(spark, "silver"))
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    silver_flow(
        store,
        read_source(spark, source_dir, "txn_bronze"),
        "transactions_silver",
        TRANSACTIONS,
        batch_size=None,
        change_time=run_time,
        columns=TRANSACTIONS.columns,
    )
    return HistoryTable(store, "transactions_silver").read()


def silver_backlog_drain(spark: SparkSession, source_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Drain the bronze backlog into silver in capped slices until nothing newer remains."""
    store = TableStore(spark, new_run_root(spark, "silver"))
    silver_flow(
        store,
        read_source(spark, source_dir, "txn_bronze"),
        "transactions_silver",
        TRANSACTIONS,
        batch_size=batch_size,
        columns=BACKLOG_COLUMNS,
    )
    return HistoryTable(store, "transactions_silver").read()


def monthly_backfill_runs(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Back-fill the transactions month by month; one summary row per run.

    With ``root`` the runs continue the tables in that folder, else they start new ones.
    """
    return backfill_months(spark, read_source(spark, source_dir, "txn_bronze"), root or new_run_root(spark, "backfill"))


def customer_history_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the customer history from its versions and the whole change feed, in order of source change.

    The new table replaces the stored one only once it is written in full.
    """
    stored = read_source(spark, source_dir, "customer_silver").select(*CUSTOMER_COLUMNS, F.lit(1).alias("_source"), F.col("_valid_from").alias("_seen"), F.lit("").alias("_hash"))
    feed = read_source(spark, source_dir, "customer_bronze").withColumns(
        {"signup_date": parse_date("signup_date"), "updated_at": F.coalesce(parse_timestamp("updated_at"), "_ingestion_timestamp")}
    )
    feed = feed.select(*CUSTOMER_COLUMNS, F.lit(0).alias("_source"), F.col("_ingestion_timestamp").alias("_seen"), F.col("_record_hash").alias("_hash"))
    states = feed.unionByName(stored).where(F.col("customer_id").isNotNull()).withColumn("email", normalize_email("email"))
    priority = [F.col("_source"), F.col("_seen").desc(), F.col("_hash").desc()]
    rebuilt = history.rebuild_history(states, "customer_id", "updated_at", CUSTOMERS.tracked, priority)
    store = TableStore(spark, new_run_root(spark, "silver"))
    store.replace("customer_silver", rebuilt.select(*CUSTOMER_COLUMNS, *history.SCD2_COLUMNS))
    return store.read("customer_silver")
