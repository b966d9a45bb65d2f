"""Back-filling transactions month by month over tables that last from run to run.

Under ``root`` lie the silver history, the daily revenue mart, one table of
quality reports and one of run summaries.  Each run continues where the runs
before it ended, whichever session they ran in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import marts, quality
from ledgerlake.operators.history import merge_stats
from ledgerlake.plans.silver import TRANSACTIONS
from ledgerlake.sources.keyed_history import KeyedHistory
from ledgerlake.sources.tables import exclusive_lock, path_exists

RUN_COLUMNS = ["run_month", "rows_read", "inserted", "updated", "unchanged", "current_rows", "total_revenue"]


def silver_table(spark: SparkSession, root: str) -> KeyedHistory:
    return KeyedHistory(spark, f"{root}/transactions_silver", TRANSACTIONS.key)


def high_water_mark(spark: SparkSession, root: str) -> dt.datetime | None:
    """The newest ingestion time that finished runs have merged."""
    runs = f"{root}/runs"
    return spark.read.parquet(runs).agg(F.max("mark").alias("mark")).first()["mark"] if path_exists(spark, runs) else None


def backfill_month(spark: SparkSession, bronze: DataFrame, root: str, month: dt.date) -> None:
    """Merge the transactions ingested in one month, then rebuild the mart and add a quality report.

    The run's summary is written last, and the high-water mark with it: a run
    that died is repeated in full, which changes nothing that is there already.
    """
    following = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    rows = bronze.where((F.col("_ingestion_date") >= F.lit(month.replace(day=1))) & (F.col("_ingestion_date") < F.lit(following)))
    read = rows.agg(F.count(F.lit(1)).alias("n"), F.max("_ingestion_timestamp").alias("mark")).first()
    silver = silver_table(spark, root)
    silver.recover()
    batch = TRANSACTIONS.batch(rows).persist()
    merged = merge_stats(silver.current_beside(batch), batch, TRANSACTIONS.key, TRANSACTIONS.tracked).first()
    silver.merge(batch, TRANSACTIONS.tracked, "_ingestion_timestamp")
    batch.unpersist()

    current = silver.current()
    marts.daily_revenue(marts.open_transactions(current)).hint("rebalance").write.mode("overwrite").parquet(f"{root}/daily_revenue_summary")
    checks = quality.silver_suite("transaction_id", "transaction_date", "amount")
    quality.suite_report(quality.validate(current, checks), "transactions_silver").write.mode("append").parquet(f"{root}/data_quality_runs")

    totals = spark.read.parquet(f"{root}/daily_revenue_summary").agg(
        F.coalesce(F.sum("transaction_count"), F.lit(0)).alias("current_rows"), F.sum("total_revenue").cast("decimal(28,2)").alias("total_revenue")
    )
    found = {"run_month": f"{month:%Y-%m}", "rows_read": read["n"], "inserted": merged["inserted"], "updated": merged["updated"], "unchanged": merged["unchanged"]}
    summary = totals.withColumns({name: F.lit(value) for name, value in found.items()})
    summary = summary.withColumns({c: F.col(c).cast("bigint") for c in RUN_COLUMNS[1:6]}).withColumn("mark", F.lit(read["mark"]).cast("timestamp_ntz"))
    summary.select(*RUN_COLUMNS, "mark", F.current_timestamp().alias("finished_at")).coalesce(1).write.mode("append").parquet(f"{root}/runs")


def backfill_months(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """One run per month with rows newer than the high-water mark, oldest first; returns all run summaries so far."""
    with exclusive_lock(spark, f"{root}/locks"):
        mark = high_water_mark(spark, root)
        newer = bronze if mark is None else bronze.where(F.col("_ingestion_timestamp") > F.lit(mark).cast("timestamp_ntz"))
        months = newer.select(F.trunc("_ingestion_date", "month").alias("month")).distinct().orderBy("month").collect()
        for row in months:  # one per calendar month
            backfill_month(spark, bronze, root, row["month"])
    return spark.read.parquet(f"{root}/runs").select(*RUN_COLUMNS)
