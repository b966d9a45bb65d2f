"""Point-in-time values and sliding windows against plain Python over small and odd rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import purchases, timeline

T0 = dt.datetime(2025, 3, 1)
VERSIONS = "customer_id long, segment string, _valid_from timestamp_ntz, _valid_to timestamp_ntz, _is_current boolean"


def day(n: float) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def made_purchases(seed: int, n: int) -> list[tuple]:
    """Purchases of a few customers, one of them with most rows; times repeat, some are missing."""
    draw = random.Random(seed)
    times = [day(draw.randrange(200) / 4) for _ in range(40)]
    rows = []
    for i in range(n):
        customer = draw.choice([1, 1, 1, 1, 2, 3, 9, None])
        rows.append((f"T{i:05}", customer, draw.choice([*times, None]), draw.choice([Decimal("1.50"), Decimal("-2.00"), None, Decimal(draw.randrange(99))])))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_value_at_finds_the_version_valid_then(spark, seed):
    draw = random.Random(seed)
    versions = []
    for customer in (1, 2, 3, 4):  # intervals that overlap, nest, touch, are empty or leave gaps
        for i, start in enumerate(sorted(draw.sample(range(60), 6))):
            end = draw.choice([None, day(start), day(start + draw.randrange(1, 30))])
            versions.append((customer, draw.choice(["retail", "vip", None, f"s{i}"]), day(start), end, draw.random() < 0.5))
    events = made_purchases(seed, 400)

    def expected(customer, at):
        valid = [v for v in versions if at is not None and v[0] == customer and v[2] <= at and (v[3] is None or v[3] > at)]
        return max(valid, key=lambda v: v[2])[1] if valid else None

    changes = timeline.value_changes(spark.createDataFrame(versions, VERSIONS), "customer_id", "segment")
    frame = spark.createDataFrame(events, "id string, customer_id long, t timestamp_ntz, amount decimal(18,2)")
    found = timeline.value_at(frame, changes, "customer_id", "t", "segment").collect()
    assert len(found) == len(events)
    assert {r["id"]: r["segment"] for r in found} == {i: expected(c, t) for i, c, t, _ in events}


@pytest.mark.parametrize("seed", [3, 4])
def test_earlier_totals_equal_a_look_at_every_pair(spark, seed):
    events = made_purchases(seed, 300)
    frame = spark.createDataFrame(events, "id string, customer_id long, t timestamp_ntz, amount decimal(18,2)")
    windows = {"day": "INTERVAL 24 HOURS", "month": "INTERVAL 30 DAYS"}
    found = timeline.earlier_totals(frame, "id", "customer_id", "t", windows, {"n": F.lit(1), "sum": F.col("amount")})
    expected = {}
    for i, customer, t, _ in events:
        if customer is not None and t is not None:
            past = {w: [a for _, c, u, a in events if c == customer and u is not None and t - dt.timedelta(days=d) <= u < t] for w, d in (("day", 1), ("month", 30))}
            expected[i] = tuple(f(past[w]) for f in (len, lambda x: sum(a for a in x if a is not None)) for w in past)
    assert {r["id"]: (r["n_day"], r["n_month"], r["sum_day"], r["sum_month"]) for r in found.collect()} == expected


def test_a_hot_customer_is_split_over_tasks(spark, monkeypatch):
    seen = []
    plain = timeline.running_totals

    def watched(rows, order, weights):
        pieces = rows.repartitionByRange(6, *order).select("_key", F.spark_partition_id().alias("task"))
        seen.append(pieces.where("_key = 1").distinct().count())
        return plain(rows, order, weights)

    monkeypatch.setattr(timeline, "running_totals", watched)
    events = [(f"T{i}", 1, day(i / 100)) for i in range(2000)]
    frame = spark.createDataFrame(events, "id string, customer_id long, t timestamp_ntz")
    found = timeline.earlier_totals(frame, "id", "customer_id", "t", {"day": "INTERVAL 24 HOURS"}, {"n": F.lit(1)})
    assert found.agg(F.max("n_day")).first()[0] == 100
    assert seen[0] >= 4


BRONZE = "transaction_id string, customer_id long, merchant_id long, transaction_date string, amount double, _ingestion_timestamp timestamp_ntz, _record_hash string"


def test_later_purchases_never_change_features(spark):
    rows = [(f"T{i}", 1 + i % 2, 1, f"{day(i / 3):%Y-%m-%d %H:%M:%S}", float(i), T0, "h") for i in range(60)]
    customers = spark.createDataFrame([(1, dt.date(2025, 3, 5))], "customer_id long, signup_date date")
    all_rows = {r["transaction_id"]: r for r in purchases.transaction_features(spark.createDataFrame(rows, BRONZE), customers).collect()}
    early = purchases.transaction_features(spark.createDataFrame(rows[:30], BRONZE), customers).collect()
    assert len(early) == 30 and all(all_rows[r["transaction_id"]] == r for r in early)
    assert all_rows["T0"]["account_age_days"] == -4 and all_rows["T1"]["account_age_days"] is None


def test_purchases_before_the_first_version_have_no_segment(spark):
    rows = [("A", 1, 1, "2025-03-01 00:00:00", 1.0, T0, "h"), ("B", 1, 1, "2025-03-03 00:00:00", 2.0, T0, "h"), ("C", None, 1, "N/A", None, T0, "h")]
    versions = [(1, "retail", day(1), None, False), (1, "vip", day(1.5), day(1.9), True)]
    found = purchases.revenue_by_segment(spark.createDataFrame(rows, BRONZE), spark.createDataFrame(versions, VERSIONS)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("2025-03", None, 1, 1, Decimal("1.00")), ("2025-03", "retail", 1, 1, Decimal("2.00")), (None, None, 1, 0, None)], key=str
    )
