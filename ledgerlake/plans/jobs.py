"""One entry point per job: ``job(spark, source_dir, **parameters) -> DataFrame``.

``source_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write
tables put them under a fresh run folder inside the session's shared
``spark.checkpoint.dir`` and return the written result read back, so what a
caller sees is what was committed.  Parameters default to the platform's
standard settings (as-of instants, thresholds, batch sizes).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import marts, purchases, quality
from ledgerlake.operators.cleanse import standardize_types
from ledgerlake.operators.history import dedup_latest
from ledgerlake.operators.upkeep import compact_table
from ledgerlake.sources import TableStore, new_run_root, read_source

MART_AS_OF = dt.date(2025, 7, 1)
KPI_AS_OF = dt.date(2025, 6, 30)
REVENUE_KNOWN_AT = dt.datetime(2025, 4, 1)


def _txns(spark: SparkSession, source_dir: str, known_at: dt.datetime | None = None) -> DataFrame:
    return marts.current_transactions(read_source(spark, source_dir, "txn_bronze"), known_at)


# -- gold marts -------------------------------------------------------------------


def gold_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue mart over current transactions, written over the previous mart."""
    out = marts.daily_revenue(_txns(spark, source_dir))
    store = TableStore(spark, new_run_root(spark, "gold"))
    store.replace("daily_revenue_summary", out, rebalance=True)
    compact_table(store, "daily_revenue_summary", force=False)
    return store.read("daily_revenue_summary")


def gold_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly product figures with previous observed month and growth."""
    out = marts.product_performance(marts.product_monthly(_txns(spark, source_dir)))
    store = TableStore(spark, new_run_root(spark, "gold"))
    store.replace("product_performance", out, rebalance=True)
    return store.read("product_performance")


def gold_operational_kpis(spark: SparkSession, source_dir: str, as_of: dt.date = KPI_AS_OF) -> DataFrame:
    """Trailing 30-day KPI row, replacing the previous one."""
    out = marts.operational_kpis(_txns(spark, source_dir), as_of)
    store = TableStore(spark, new_run_root(spark, "gold"))
    store.replace("operational_kpis", out, files=1)
    return store.read("operational_kpis")


def gold_customer_360(spark: SparkSession, source_dir: str, as_of: dt.date = MART_AS_OF) -> DataFrame:
    """Customer 360 mart: current customers with RFM scores and segment."""
    scores = marts.rfm_scores(marts.rfm_base(_txns(spark, source_dir), as_of))
    out = marts.customer_360(read_source(spark, source_dir, "customer_silver"), scores)
    store = TableStore(spark, new_run_root(spark, "gold"))
    store.replace("customer_360", out, rebalance=True)
    return store.read("customer_360")


def customer_rfm_base(spark: SparkSession, source_dir: str, as_of: dt.date = MART_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per buyer."""
    return marts.rfm_base(_txns(spark, source_dir), as_of)


def customer_rfm_scores(spark: SparkSession, source_dir: str, as_of: dt.date = MART_AS_OF) -> DataFrame:
    """Quartile scores per buyer and their sum."""
    return marts.rfm_scores(marts.rfm_base(_txns(spark, source_dir), as_of)).select(
        "customer_id", "recency_days", "frequency", "monetary_value", "r_score", "f_score", "m_score", "rfm_score"
    )


def rfm_segment_counts(spark: SparkSession, source_dir: str, as_of: dt.date = MART_AS_OF) -> DataFrame:
    """Buyers per named RFM segment."""
    return marts.segment_counts(marts.rfm_scores(marts.rfm_base(_txns(spark, source_dir), as_of)))


def product_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, orders and buyers per product and category."""
    return marts.product_monthly(_txns(spark, source_dir))


def daily_revenue_as_of(spark: SparkSession, source_dir: str, known_at: dt.datetime = REVENUE_KNOWN_AT) -> DataFrame:
    """Daily revenue as known at an earlier instant of the bronze history."""
    return marts.daily_revenue_totals(_txns(spark, source_dir, known_at))


# -- data quality ---------------------------------------------------------------------


QUALITY_REPORT_TABLE = "data_quality_runs"
FRESHNESS_AS_OF = dt.datetime(2025, 7, 1)
TRANSACTION_ID_PATTERN = r"^TX[0-9A-F]{16}$"
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9-]+(\.[a-z0-9-]+)*\.[a-z]{2,}$"

# Declared column contracts per table: (column, Spark type name).
SCHEMA_CONTRACTS = {
    "txn_bronze": [
        quality.ColumnContract("transaction_id", "string"),
        quality.ColumnContract("transaction_date", "timestamp_ntz"),
        quality.ColumnContract("amount", "decimal(18,2)"),
        quality.ColumnContract("customer_id", "bigint"),
        quality.ColumnContract("status", "string"),
        quality.ColumnContract("event_time", "timestamp_ntz"),
        quality.ColumnContract("_ingestion_timestamp", "timestamp_ntz"),
        quality.ColumnContract("_record_hash", "string"),
    ],
}

# Columns a table must have, in check order.
EXPECTED_COLUMNS = {
    "txn_bronze": ["transaction_id", "transaction_date", "amount", "event_time", "_ingestion_timestamp", "_record_hash"],
}


def checked_transactions(bronze: DataFrame) -> DataFrame:
    """The newest bronze row per transaction id, typed as silver types it (timestamps, decimals).

    Keyless rows are kept, so the suite's key checks can see them.
    """
    cur = dedup_latest(bronze, ["transaction_id"])
    return standardize_types(cur, timestamp_cols=["transaction_date", "updated_at"], money_cols=["amount"], email_cols=[])


def run_quality_gate(
    store: TableStore,
    table: DataFrame,
    table_name: str,
    checks: list[dict],
    fail_on_error: bool = True,
) -> DataFrame:
    """Validate, append the report row, then raise if any check failed."""
    results = quality.validate(table, checks).cache()
    store.append(QUALITY_REPORT_TABLE, quality.suite_report(results, table_name))
    failed = results.filter(~F.col("success")).count()
    public = results.drop("details")
    if failed and fail_on_error:
        raise quality.QualityGateError(f"{failed} of {len(checks)} checks failed on {table_name}", public)
    return public


def silver_quality_gate(spark: SparkSession, source_dir: str, fail_on_error: bool = False) -> DataFrame:
    """The eight-check silver suite on current transactions; the report row is always written.

    The nightly flow runs it with ``fail_on_error=True`` and stops on a
    failed check; run alone it returns the per-check results.
    """
    store = TableStore(spark, new_run_root(spark, "quality"))
    table = checked_transactions(read_source(spark, source_dir, "txn_bronze"))
    checks = quality.silver_suite("transaction_id", "transaction_date", "amount")
    return run_quality_gate(store, table, "txn_bronze_current", checks, fail_on_error)


def quality_report_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise one suite run as a report row appended to the monitoring table."""
    store = TableStore(spark, new_run_root(spark, "quality"))
    table = checked_transactions(read_source(spark, source_dir, "txn_bronze"))
    checks = quality.silver_suite("transaction_id", "transaction_date", "amount")
    run_quality_gate(store, table, "txn_bronze_current", checks, fail_on_error=False)
    return store.read(QUALITY_REPORT_TABLE)


def not_null_check(spark: SparkSession, source_dir: str, mostly: float = 0.99) -> DataFrame:
    """Share of non-NULL values in every bronze transaction column against the 99% target."""
    return quality.not_null_report(read_source(spark, source_dir, "txn_bronze"), mostly)


def range_check(spark: SparkSession, source_dir: str, min_value: float = 0, max_value: float = 1_000_000) -> DataFrame:
    """Bronze transaction amounts within inclusive bounds; NULLs skipped."""
    return quality.range_report(read_source(spark, source_dir, "txn_bronze"), "amount", min_value, max_value)


def uniqueness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids of the current customer versions are unique; every row of a repeat counts."""
    current = read_source(spark, source_dir, "customer_silver").filter(F.col("_is_current"))
    return quality.uniqueness_report(current, "customer_id")


def unique_ratio_check(spark: SparkSession, source_dir: str, min_value: float = 0.99) -> DataFrame:
    """Distinct transaction ids make up at least ``min_value`` of the non-NULL ids."""
    return quality.unique_ratio_report(read_source(spark, source_dir, "txn_bronze"), "transaction_id", min_value)


ROW_COUNT_TABLES = ["landing_events", "txn_bronze", "customer_bronze", "customer_silver", "fraud_features", "merchants"]


def row_count_check(spark: SparkSession, source_dir: str, min_value: int = 1, max_value: int = 100_000_000) -> DataFrame:
    """Each platform table's size within inclusive bounds."""
    tables = [(t, read_source(spark, source_dir, t)) for t in ROW_COUNT_TABLES]
    return quality.row_count_report(tables, min_value, max_value)


def email_format_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer e-mails must match the e-mail pattern in full."""
    return quality.format_report(read_source(spark, source_dir, "customer_bronze"), "email", EMAIL_PATTERN)


def id_format_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids in bronze and in the feature table follow their documented format."""
    return quality.id_format_report(
        [
            ("txn_bronze", read_source(spark, source_dir, "txn_bronze"), "transaction_id", TRANSACTION_ID_PATTERN),
            ("fraud_features", read_source(spark, source_dir, "fraud_features"), "transaction_id", TRANSACTION_ID_PATTERN),
        ]
    )


def column_exists_check(spark: SparkSession, source_dir: str, table: str = "txn_bronze") -> DataFrame:
    """The columns a table is expected to have are present; reads no rows."""
    return quality.column_exists_report(spark, read_source(spark, source_dir, table), EXPECTED_COLUMNS[table])


def schema_contract_check(spark: SparkSession, source_dir: str, contract: str = "txn_bronze") -> DataFrame:
    """A table against its declared columns: missing columns, wrong types, values that fail to convert."""
    if contract not in SCHEMA_CONTRACTS:
        raise ValueError(f"unknown schema contract {contract!r}")
    return quality.schema_contract_report(read_source(spark, source_dir, contract), SCHEMA_CONTRACTS[contract])


FRESHNESS_COLUMNS = [
    ("landing_events", "file_modified_at"),
    ("txn_bronze", "_ingestion_timestamp"),
    ("customer_bronze", "_ingestion_timestamp"),
    ("customer_silver", "_valid_from"),
]


def freshness_sla_check(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = FRESHNESS_AS_OF, max_lag_minutes: int = 60
) -> DataFrame:
    """Each feed's newest timestamp no older than the allowed lag at ``as_of``."""
    checks = [(t, read_source(spark, source_dir, t), c) for t, c in FRESHNESS_COLUMNS]
    return quality.freshness_report(checks, as_of, max_lag_minutes)


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide numeric profile of bronze transactions with exact percentiles."""
    return quality.profile(read_source(spark, source_dir, "txn_bronze"), "txn_bronze", exact=True)


def profile_approx_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide numeric profile of bronze transactions with approximate percentiles, for very large tables."""
    return quality.profile(read_source(spark, source_dir, "txn_bronze"), "txn_bronze", exact=False)


def merchant_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per merchant risk tier and country: merchants, transactions, revenue, refund and completion
    shares, and the share of labelled transactions marked as fraud."""
    labels = marts.latest_labels(read_source(spark, source_dir, "fraud_features"))
    return marts.merchant_risk_summary(_txns(spark, source_dir), read_source(spark, source_dir, "merchants"), labels)


def customer_segment_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers moved between CRM segments each month, from the type-2 history."""
    return marts.segment_moves(read_source(spark, source_dir, "customer_silver"))


def revenue_by_segment_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue by the CRM segment each customer belonged to when buying."""
    return purchases.revenue_by_segment(read_source(spark, source_dir, "txn_bronze"), read_source(spark, source_dir, "customer_silver"))


def merchant_onboarding_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly active merchants and revenue by onboarding month."""
    return purchases.onboarding_cohorts(read_source(spark, source_dir, "txn_bronze"), read_source(spark, source_dir, "merchants"))


def daily_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ingestion day, the purchase days whose published revenue changed, before and after."""
    return marts.revenue_restatements(read_source(spark, source_dir, "txn_bronze"))
