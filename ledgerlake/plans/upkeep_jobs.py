"""Table upkeep and bronze audit jobs: ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import parse_timestamp
from ledgerlake.operators import history, upkeep
from ledgerlake.sources import TableStore, file_stats, new_run_root, read_source

PURGE_AS_OF = dt.datetime(2025, 4, 1)
MAINTENANCE_AS_OF = dt.datetime(2025, 7, 1)
AS_OF_READ = dt.datetime(2024, 6, 30)
ROLLBACK_TO = dt.datetime(2024, 12, 31)
ZORDER_COLUMNS = ("customer_id", "updated_at")


def _source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


# -- history ---------------------------------------------------------------------------


def history_purge(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = PURGE_AS_OF, retain_hours: float = 168
) -> DataFrame:
    """Drop closed customer versions past retention, write to a new location and repoint."""
    store = TableStore(spark, new_run_root(spark, "upkeep"))
    kept = history.purge_history(read_source(spark, source_dir, "customer_silver"), as_of, retain_hours)
    store.replace("customer_silver", kept)
    return store.read("customer_silver")


def customer_change_history(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    """The latest change instants of the customer history as numbered versions."""
    return upkeep.change_history(read_source(spark, source_dir, "customer_silver"), limit)


def customer_as_of_read(
    spark: SparkSession, source_dir: str, timestamp: dt.datetime | None = AS_OF_READ, version: int | None = None
) -> DataFrame:
    """The customer history as it stood at an instant or a version."""
    table = read_source(spark, source_dir, "customer_silver")
    return history.as_of(table, upkeep.resolve_instant(table, version, timestamp))


def customer_rollback(
    spark: SparkSession, source_dir: str, timestamp: dt.datetime | None = ROLLBACK_TO, version: int | None = None
) -> DataFrame:
    """Roll the customer history back to an instant or version; write it anew and repoint."""
    table = read_source(spark, source_dir, "customer_silver")
    store = TableStore(spark, new_run_root(spark, "upkeep"))
    store.replace("customer_silver", history.rollback(table, upkeep.resolve_instant(table, version, timestamp)))
    return store.read("customer_silver")


# -- files -------------------------------------------------------------------------------


def table_deep_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the customer history into its own table and verify the rows match."""
    store = TableStore(spark, new_run_root(spark, "upkeep"))
    return upkeep.deep_copy(store, "customer_silver_copy", read_source(spark, source_dir, "customer_silver"))


def table_file_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Storage figures of the customer history as stored."""
    return upkeep.table_stats(spark, "customer_silver", _source_path(source_dir, "customer_silver"))


def table_compaction(spark: SparkSession, source_dir: str, target_bytes: int = upkeep.TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the fraud feature table into few large files at a new location; report both sides."""
    store = TableStore(spark, new_run_root(spark, "upkeep"))
    return upkeep.compact_table(store, "fraud_features", _source_path(source_dir, "fraud_features"), target_bytes)


def zorder_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer version's two-column z-order key from quantile buckets."""
    keyed = upkeep.zorder_key(read_source(spark, source_dir, "customer_silver"), ZORDER_COLUMNS)
    return keyed.select("customer_id", "_valid_from", "updated_at", "bucket_a", "bucket_b", "z_key")


def zorder_clustering(spark: SparkSession, source_dir: str, files: int | None = None) -> DataFrame:
    """Rewrite the customer history clustered on (customer_id, updated_at) and repoint it."""
    store = TableStore(spark, new_run_root(spark, "upkeep"))
    table = read_source(spark, source_dir, "customer_silver")
    upkeep.zorder_rewrite(store, "customer_silver", table, ZORDER_COLUMNS, files=files)
    return store.read("customer_silver")


@dataclass(frozen=True)
class MaintenanceTarget:
    """One table of the maintenance run: clustering columns (or none) and retention."""

    name: str
    z_order: tuple[str, ...] | None
    retain_hours: float


MAINTENANCE_CONFIG = [
    MaintenanceTarget("customer_silver", ("customer_id", "updated_at"), 168),
    MaintenanceTarget("fraud_features", None, 720),
]


def maintenance_flow(
    store: TableStore,
    tables: dict[str, DataFrame],
    config: list[MaintenanceTarget],
    as_of: dt.datetime,
    target_bytes: int = upkeep.TARGET_FILE_BYTES,
) -> DataFrame:
    """Per configured table, in order: purge past retention, rewrite clustered or
    compacted into a new location, and report rows and size.  The first
    failure stops the run and is raised; tables before it stay rewritten."""
    spark = store.spark
    rows = []
    for target in config:
        table = tables[target.name]
        rows_before = table.count()
        kept = history.purge_history(table, as_of, target.retain_hours)
        if target.z_order:
            loc = upkeep.zorder_rewrite(store, target.name, kept, target.z_order, files=None, target_bytes=target_bytes)
        else:
            loc = store.replace(target.name, kept.repartition(upkeep.target_files(upkeep.scan_bytes(table), target_bytes)))
        stats = file_stats(spark, loc).first()
        rows.append((target.name, rows_before, stats["rows"], stats["num_files"], stats["size_in_bytes"],
                     round(stats["size_in_bytes"] / upkeep.GIB, 2)))
    return spark.createDataFrame(
        rows,
        "table_name string, rows_before bigint, rows_after bigint, num_files bigint, size_in_bytes bigint, size_gb double",
    )


def table_maintenance_run(spark: SparkSession, source_dir: str, as_of: dt.datetime = MAINTENANCE_AS_OF) -> DataFrame:
    """Purge, rewrite and report the configured tables in order."""
    store = TableStore(spark, new_run_root(spark, "upkeep"))
    tables = {t.name: read_source(spark, source_dir, t.name) for t in MAINTENANCE_CONFIG}
    return maintenance_flow(store, tables, MAINTENANCE_CONFIG, as_of)


# -- bronze audits ----------------------------------------------------------------------


def ingestion_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ingestion day: how late records arrive after their source change time."""
    bronze = read_source(spark, source_dir, "txn_bronze")
    micros = F.timestamp_diff("MICROSECOND", parse_timestamp("updated_at"), F.col("_ingestion_timestamp"))
    hours_per_micro = 3_600_000_000.0
    lagged = bronze.withColumn("_lag_us", micros).withColumn("_lag_h", F.col("_lag_us").cast("double") / F.lit(hours_per_micro))
    return lagged.groupBy("_ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_lag_us").alias("rows_with_lag"),
        F.count_if(F.col("_lag_h") > 24).alias("late_rows"),
        F.count_if(F.col("_lag_h") > 480).alias("very_late_rows"),
        F.max("_lag_h").alias("max_lag_hours"),
        (F.try_divide(F.sum("_lag_us").cast("double"), F.count("_lag_us").cast("double")) / F.lit(hours_per_micro)).alias(
            "mean_lag_hours"
        ),
    )


def out_of_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose newest-ingested record is not their newest source change."""
    bronze = read_source(spark, source_dir, "txn_bronze").withColumn("_upd", parse_timestamp("updated_at"))
    per_key = bronze.groupBy("transaction_id").agg(
        F.max_by(F.struct("status", "_upd", "_record_hash"), F.struct("_ingestion_timestamp", "_record_hash")).alias("ing"),
        F.max_by(F.struct("status", "_upd", "_record_hash"), F.struct("_upd", "_ingestion_timestamp", "_record_hash")).alias("chg"),
        F.countDistinct("_record_hash").alias("versions"),
    )
    return per_key.filter(~F.col("ing._record_hash").eqNullSafe(F.col("chg._record_hash"))).select(
        "transaction_id",
        F.col("ing.status").alias("ingested_status"),
        F.col("ing._upd").alias("ingested_updated_at"),
        F.col("chg.status").alias("latest_status"),
        F.col("chg._upd").alias("latest_updated_at"),
        F.col("versions").cast("bigint"),
    )


def replayed_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bronze batch file: repeats within the file and records already seen earlier."""
    bronze = read_source(spark, source_dir, "txn_bronze")
    first_seen = bronze.groupBy("_record_hash").agg(F.min("_ingestion_timestamp").alias("_first_seen"))
    per_file_hash = bronze.groupBy("_source_file", "_record_hash").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_ingestion_timestamp").alias("_ts")
    )
    joined = per_file_hash.join(first_seen, "_record_hash", "left")
    return joined.groupBy("_source_file").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_records"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeats_in_batch"),
        F.count_if(F.col("_first_seen") < F.col("_ts")).cast("bigint").alias("replayed_records"),
        F.min("_ts").alias("first_ingestion"),
    )
