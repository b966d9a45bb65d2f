"""The four gold marts and the table upkeep on a few made-up rows with expected values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from ledgerlake.plans import jobs, upkeep_jobs

COLUMNS = (
    "transaction_id string, transaction_date string, product_id long, category string, region string, channel string, customer_id long, "
    "merchant_id long, amount double, status string, updated_at string, _ingestion_timestamp timestamp_ntz, _record_hash string"
)
T0 = dt.datetime(2025, 6, 1)


def purchase(i, date, product, region, customer, amount, status, hour=0, category="toys"):
    return (f"T{i}", date, product, category, region, "web", customer, 1, amount, status, date, T0 + dt.timedelta(hours=hour), f"h{hour}")


ROWS = [
    purchase(1, "2025-06-10 08:00:00", 1, "north", 7, 10.005, "pending"),
    purchase(1, "2025-06-10 08:00:00", 1, "north", 7, 10.005, "completed", hour=1),  # the version that counts
    purchase(2, "2025-06-10 23:59:59", 1, "north", 7, 20.0, "refunded"),
    purchase(3, "2025-06-10 00:00:00", 1, "north", 8, None, "completed"),
    purchase(4, "2025-06-10 12:00:00", 1, None, None, 5.0, "failed"),
    purchase(5, "2025-04-30 12:00:00", 1, "north", 7, 40.0, "completed"),
    purchase(6, "10/06/2025", 2, "south", 9, 7.0, "completed"),
    ("", *purchase(0, "2025-06-10 12:00:00", 1, "north", 7, 99.0, "completed")[1:]),  # no key
]


@pytest.fixture
def source(spark, tmp_path):
    spark.createDataFrame(ROWS, COLUMNS).write.parquet(f"{tmp_path}/txn_bronze.parquet")
    customers = [
        (7, "Ann", "vip", T0, None, True), (7, "Ann", "retail", T0 - dt.timedelta(days=9), T0, False),
        (10, "Bea", "smb", T0, None, True),
    ]
    schema = "customer_id long, full_name string, segment string, _valid_from timestamp_ntz, _valid_to timestamp_ntz, _is_current boolean"
    spark.createDataFrame(customers, schema).write.parquet(f"{tmp_path}/customer_silver.parquet")
    return str(tmp_path)


def test_daily_revenue(spark, source):
    out = {(r["transaction_date"], r["region"]): r for r in jobs.gold_daily_revenue(spark, source).collect()}
    assert len(out) == 4
    day = out[dt.date(2025, 6, 10), "north"]
    assert (day["total_revenue"], day["transaction_count"], day["unique_customers"]) == (D("30.01"), 3, 2)
    assert (day["refund_amount"], day["net_revenue"], day["completed_count"]) == (D("20.00"), D("10.01"), 2)
    assert day["completion_rate"] == pytest.approx(2 / 3) and day["avg_transaction_value"] == pytest.approx(15.005)
    nowhere = out[dt.date(2025, 6, 10), None]
    assert (nowhere["unique_customers"], nowhere["refund_amount"]) == (0, D("0.00"))
    assert out[None, "south"]["total_revenue"] == D("7.00")


def test_product_performance(spark, source):
    out = {(r["year_month"], r["product_id"]): r for r in jobs.gold_product_performance(spark, source).collect()}
    june = out["2025-06", 1]
    assert (june["monthly_revenue"], june["monthly_orders"], june["monthly_buyers"]) == (D("35.01"), 4, 2)
    assert june["prev_month_revenue"] == D("40.00") and june["mom_growth_pct"] == pytest.approx(-12.475)
    assert out["2025-04", 1]["prev_month_revenue"] is None and out["2025-04", 1]["mom_growth_pct"] is None


def test_operational_kpis(spark, source):
    (row,) = jobs.gold_operational_kpis(spark, source, dt.date(2025, 6, 30)).collect()
    assert (row["revenue_30d"], row["orders_30d"], row["active_customers_30d"], row["net_revenue_30d"]) == (D("35.01"), 4, 2, D("10.01"))
    assert row["aov_30d"] == pytest.approx(35.01 / 3)


def test_upkeep_keeps_every_row(spark, small_dir):
    history = spark.read.parquet(f"{small_dir}/customer_silver.parquet")
    stats = upkeep_jobs.table_file_stats(spark, small_dir).first()
    assert stats["num_files"] == 1 and stats["size_in_bytes"] > 0
    compacted = upkeep_jobs.table_compaction(spark, small_dir)
    features = spark.read.parquet(f"{small_dir}/fraud_features.parquet").count()
    assert [(r["rows_before"], r["rows_after"]) for r in compacted.collect()] == [(features, features)]
    runs = {r["table_name"]: r for r in upkeep_jobs.table_maintenance_run(spark, small_dir).collect()}
    assert runs["customer_silver"]["rows_before"] == history.count() >= runs["customer_silver"]["rows_after"] >= history.where("_is_current").count()
