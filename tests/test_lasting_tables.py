"""Tables that last from run to run: merges touch their own buckets only, repeats and crashes change nothing."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.history import apply_changes
from ledgerlake.plans import backfill, nightly
from ledgerlake.plans.silver import Feed, silver_flow
from ledgerlake.sources import TableStore, keyed_history, read_source
from ledgerlake.sources.history_table import HistoryTable
from ledgerlake.sources.keyed_history import KeyedHistory
from ledgerlake.sources.tables import exclusive_lock

T0 = dt.datetime(2025, 1, 1)
ROWS = "k long, v string, t timestamp_ntz"


def batch(spark, values: dict[int, str], day: int):
    return spark.createDataFrame([(k, v, T0 + dt.timedelta(days=day)) for k, v in values.items()], ROWS)


def files(root: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def versions(table: KeyedHistory) -> set[tuple]:
    return {(r["k"], r["v"], r["_valid_from"], r["_valid_to"], r["_is_current"]) for r in table.read().collect()}


def test_small_merges_leave_other_buckets_alone(spark, tmp_path):
    table = KeyedHistory(spark, str(tmp_path / "t"), ["k"], buckets=8)
    table.merge(batch(spark, {i: "a" for i in range(500)}, 0), ["v"], "t")
    before = files(f"{tmp_path}/t/table")
    table.merge(batch(spark, {1: "b", 1000: "n"}, 1), ["v"], "t")
    after = files(f"{tmp_path}/t/table")
    assert sum(path in after and after[path] == time for path, time in before.items()) >= 6
    assert table.current().count() == 501 and table.read().count() == 502
    once = versions(table)
    table.merge(batch(spark, {1: "b", 1000: "n"}, 1), ["v"], "t")
    assert versions(table) == once
    assert (1, "a", T0, T0 + dt.timedelta(days=1), False) in once


@pytest.mark.parametrize("moved", [False, True])
def test_a_merge_that_died_is_finished_by_the_next(spark, tmp_path, monkeypatch, moved):
    table = KeyedHistory(spark, str(tmp_path / "t"), ["k"], buckets=4)
    table.merge(batch(spark, {i: "a" for i in range(20)}, 0), ["v"], "t")

    def die(*_):
        raise InterruptedError

    with monkeypatch.context() as broken, pytest.raises(InterruptedError):
        if moved:  # all partitions are in place, but it isn't known yet
            broken.setattr(keyed_history, "create_marker", die)
        else:
            broken.setattr(KeyedHistory, "_move_in", die)
        table.merge(batch(spark, {1: "b"}, 1), ["v"], "t")
    table.merge(batch(spark, {2: "c"}, 2), ["v"], "t")
    assert table.read().count() == 22
    assert {r["k"]: r["v"] for r in table.current().where("k < 4").collect()} == {0: "a", 1: "b", 2: "c", 3: "a"}


def test_a_second_run_is_refused_and_a_stale_lock_is_not(spark, tmp_path):
    folder = str(tmp_path / "locks")
    with exclusive_lock(spark, folder):
        with pytest.raises(RuntimeError), exclusive_lock(spark, folder):
            pass
        with exclusive_lock(spark, folder, stale_after=dt.timedelta(0)):  # as if the first holder had been killed long ago
            pass
    with exclusive_lock(spark, folder):
        pass


def test_backfill_continues_repeats_and_equals_one_run(spark, odd_dir, tmp_path):
    bronze, root = read_source(spark, odd_dir, "txn_bronze"), str(tmp_path / "tables")
    first = bronze.where("_ingestion_date < '2025-03-01'")
    assert backfill.backfill_months(spark, first, root).count() == 2
    runs = backfill.backfill_months(spark, bronze.where("_ingestion_date < '2025-05-01'"), root)
    assert sorted(r["run_month"] for r in runs.collect()) == ["2025-01", "2025-02", "2025-03", "2025-04"]

    silver = backfill.silver_table(spark, root)
    state = sorted(map(str, silver.read().collect()))
    mart = spark.read.parquet(f"{root}/daily_revenue_summary").drop("_gold_updated_at").collect()
    backfill.backfill_month(spark, bronze, root, dt.date(2025, 4, 1))
    assert sorted(map(str, silver.read().collect())) == state
    assert sorted(map(str, spark.read.parquet(f"{root}/daily_revenue_summary").drop("_gold_updated_at").collect())) == sorted(map(str, mart))
    assert spark.read.parquet(f"{root}/data_quality_runs").count() == 5
    repeated = spark.read.parquet(f"{root}/runs").where("run_month = '2025-04'").orderBy(F.desc("finished_at")).first()
    assert repeated["inserted"] == repeated["updated"] == 0 and repeated["unchanged"] > 0

    columns = ["transaction_id", *backfill.TRANSACTIONS.tracked]
    at_once = backfill.TRANSACTIONS.batch(bronze.where("_ingestion_date < '2025-05-01'")).select(*columns)
    assert sorted(map(str, silver.current().select(*columns).collect())) == sorted(map(str, at_once.collect()))


def test_two_nightly_runs_share_reports_and_models(spark, small_dir, tmp_path):
    """On rows that pass the gate, each run adds one quality report and one model."""
    names = ("txn_bronze", "customer_bronze", "customer_silver", "fraud_features")
    tables = {name: read_source(spark, small_dir, name) for name in names}
    tables["txn_bronze"] = tables["txn_bronze"].where("amount between 0 and 1000000 and transaction_date like '____-__-__ __:__:__'")
    os.makedirs(f"{tmp_path}/landing/events")
    for run in (1, 2):
        with open(f"{tmp_path}/landing/events/{run}.json", "w", encoding="utf-8") as file:  # a made-up event per run
            file.write('{"id": "e%d", "event_time": "2025-01-01 00:00:00", "amount": 1.5}\nbroken\n' % run)
        report = nightly.nightly_run(spark, str(tmp_path / "root"), str(tmp_path / "landing"), tables, trials=1)
        rows = {(r["task"], r["table_name"]): (r["status"], r["rows"]) for r in report.collect()}
        assert {status for status, _ in rows.values()} == {"succeeded"}
        assert rows["data_quality_gate", "data_quality_runs"][1] == rows["train_model", "model_runs"][1] == run
        assert rows["ingest_bronze", "events_bronze"][1] == rows["transform_silver", "events_silver"][1] == run


def test_a_long_backlog_is_drained_in_few_writes(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    draw = random.Random(3)
    rows = [
        (str(draw.randrange(60)), draw.choice(["open", "paid", None]), at + dt.timedelta(hours=draw.randrange(400)), f"{i:04d}")
        for i in range(900)
    ]
    bronze = spark.createDataFrame(rows, "id string, status string, _ingestion_timestamp timestamp_ntz, _record_hash string")
    feed = Feed(key=["id"], tracked=["status"], columns=["id", "status", "_ingestion_timestamp", "_record_hash"])
    together, alone = [TableStore(spark, f"{tmp_path}/{name}") for name in ("together", "alone")]
    slices = silver_flow(together, bronze, "silver", feed, batch_size=20)
    # merge counts need a write for each slice
    assert [s["mark"] for s in silver_flow(alone, bronze, "silver", feed, batch_size=20, with_stats=True, max_slices=12)] == [s["mark"] for s in slices[:12]]
    assert [s["mark"] for s in silver_flow(together, bronze, "silver", feed, batch_size=20)] == []
    assert len(slices) > 35 and len(together.committed_paths("silver")) <= 8

    first = silver_flow(TableStore(spark, f"{tmp_path}/first"), bronze, "silver", feed, batch_size=20, max_slices=12)
    assert len(first) == 12
    found = [sorted(map(str, HistoryTable(s, "silver").read().collect())) for s in (TableStore(spark, f"{tmp_path}/first"), alone)]
    assert found[0] == found[1]


def test_a_merge_moves_the_history_and_the_batch_once(spark, tmp_path):
    table = KeyedHistory(spark, str(tmp_path / "t"), ["k"], buckets=4)
    table.merge(batch(spark, {i: "a" for i in range(3000)}, 0), ["v"], "t")
    small = batch(spark, {i: "b" if i % 2 else "a" for i in range(2990, 3010)}, 1).repartition("k").withColumns({"_turn": F.lit(0), "_at": F.col("t")})
    merged = apply_changes(table.current(), small, ["k"], ["v"], "_turn", "_at", ["k", "v", "t"])
    plan = merged.select("k", "_is_current")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    found = {(r["k"], r["v"], r["_is_current"]) for r in merged.collect()}
    assert merged.count() == len(found) == 3000 + 10 + 5
    assert {(k, v, c) for k, v, c in found if k >= 2990} == (
        {(k, "a", k % 2 == 0) for k in range(2990, 3000)} | {(k, "b", True) for k in range(2991, 3010, 2)} | {(k, "a", True) for k in range(3000, 3010, 2)}
    )
