"""Purchases seen against what was known when they were made: model features, segments and merchant cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import parse_timestamp, to_money
from ledgerlake.operators.cleanse import require_keys
from ledgerlake.operators.history import dedup_latest
from ledgerlake.operators.timeline import earlier_totals, value_at, value_changes


def timed_transactions(bronze: DataFrame) -> DataFrame:
    """The newest bronze row per transaction id, with the purchase time ``t`` and a money ``amount``."""
    latest = dedup_latest(require_keys(bronze, ["transaction_id"], ts_col=None), ["transaction_id"])
    return latest.withColumns({"t": parse_timestamp("transaction_date"), "amount": to_money("amount")})


def transaction_features(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """Each purchase with its buyer's behaviour up to that moment, for the fraud model.

    ``txn_count_24h`` and ``avg_amount_30d`` look at the buyer's purchases
    before this one, so later purchases never change a row.  Purchases without
    a readable time have only their amount, those without a buyer also the hour.
    """
    txns = timed_transactions(bronze).select("transaction_id", "customer_id", "amount", "t")
    signups = customers.groupBy("customer_id").agg(F.min("signup_date").alias("signup_date"))
    # known at any time, so purchases before the sign-up see it too
    always = signups.withColumn("since", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
    dated = value_at(txns, always, "customer_id", "t", "signup_date")
    measures = {"purchases": F.lit(1).cast("bigint"), "amounts": F.col("amount").isNotNull().cast("bigint"), "total": F.col("amount").cast("decimal(28,2)")}
    windows = {"24h": "INTERVAL 24 HOURS", "30d": "INTERVAL 30 DAYS"}
    known = earlier_totals(dated, "transaction_id", "customer_id", "t", windows, measures)
    rest = dated.where(F.col("customer_id").isNull() | F.col("t").isNull())
    mean = F.try_divide(F.col("total_30d").cast("double"), F.col("amounts_30d").cast("double"))
    return known.unionByName(rest, allowMissingColumns=True).select(
        "transaction_id",
        "customer_id",
        "amount",
        F.hour("t").alias("hour_of_day"),
        F.col("purchases_24h").alias("txn_count_24h"),
        mean.alias("avg_amount_30d"),
        F.when(mean > 0, F.col("amount").cast("double") / mean).alias("amount_to_avg_ratio"),
        F.datediff(F.to_date("t"), "signup_date").alias("account_age_days"),
    )


def revenue_by_segment(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly transactions, buyers and revenue by the segment each buyer belonged to when buying.

    Purchases before the customer's first version, of unknown customers or
    without a readable time count under a NULL segment.
    """
    txns = timed_transactions(bronze).select("customer_id", "amount", "t")
    segmented = value_at(txns, value_changes(customers, "customer_id", "segment"), "customer_id", "t", "segment")
    month = F.date_format("t", "yyyy-MM").alias("year_month")
    # per buyer first, so that counting them moves one row each
    buyers = segmented.groupBy(month, "segment", "customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"))
    return buyers.groupBy("year_month", "segment").agg(
        F.sum("n").alias("transaction_count"), F.count("customer_id").alias("buyers"), F.sum("revenue").cast("decimal(28,2)").alias("total_revenue")
    )


def onboarding_cohorts(bronze: DataFrame, merchants: DataFrame) -> DataFrame:
    """Active merchants and revenue per month, by the month in which the merchants were onboarded.

    Sales of unknown merchants and sales without a readable time are left out.
    """
    month = F.date_format("t", "yyyy-MM").alias("activity_month")
    sales = timed_transactions(bronze).where(F.col("t").isNotNull()).groupBy("merchant_id", month).agg(F.sum("amount").alias("revenue"))
    known = merchants.select("merchant_id", F.date_format("onboarded_at", "yyyy-MM").alias("onboarding_month"))
    sizes = known.groupBy("onboarding_month").agg(F.count(F.lit(1)).alias("cohort_merchants"))
    # one row per merchant and month by now, so both joins are small
    active = sales.join(known, "merchant_id").groupBy("onboarding_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_merchants"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )
    months = [F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") for c in ("activity_month", "onboarding_month")]
    return active.join(sizes, "onboarding_month").select(
        "onboarding_month", "activity_month", (months[0] - months[1]).alias("months_since_onboarding"), "cohort_merchants", "active_merchants", "revenue"
    )
