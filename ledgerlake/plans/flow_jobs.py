"""End-to-end flows as jobs: ``job(spark, source_dir) -> DataFrame`` (a step report or a mart)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import marts
from ledgerlake.plans import jobs
from ledgerlake.plans.nightly import RunReport, customer_flow, transaction_flow
from ledgerlake.sources import TableStore, new_run_root, read_source

MERGE_AS_OF = dt.datetime(2025, 7, 1)


def transaction_feed_to_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze transactions through silver history into the four marts; returns the step report."""
    store = TableStore(spark, f"{new_run_root(spark, 'flow')}/tables")
    report = RunReport()
    transaction_flow(
        spark, store, read_source(spark, source_dir, "txn_bronze"), read_source(spark, source_dir, "customer_silver"), report
    )
    if report.error:
        raise report.error
    return report.frame(spark)


def customer_360_from_feeds(spark: SparkSession, source_dir: str, as_of: dt.datetime = MERGE_AS_OF) -> DataFrame:
    """Merge the customer feed into the history, then rebuild customer 360 on the merged history."""
    store = TableStore(spark, f"{new_run_root(spark, 'flow')}/tables")
    report = RunReport()
    customer_flow(
        store, read_source(spark, source_dir, "customer_bronze"), read_source(spark, source_dir, "customer_silver"), report, as_of
    )
    if report.error:
        raise report.error
    txns = marts.current_transactions(read_source(spark, source_dir, "txn_bronze"))
    scores = marts.rfm_scores(marts.rfm_base(txns, jobs.MART_AS_OF))
    store.replace("customer_360", marts.customer_360(store.read("customer_silver"), scores))
    return store.read("customer_360")
