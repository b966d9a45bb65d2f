"""Streams: many micro-batches equal one, restarts repeat nothing, and bronze accepts new columns."""

from __future__ import annotations

import glob
import json
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from compare import rows
from ledgerlake.plans import bronze
from ledgerlake.plans.silver import TRANSACTIONS
from ledgerlake.plans.stream_jobs import STREAM_SILVER_COLUMNS
from ledgerlake.sources import TableStore
from ledgerlake.sources.history_table import HistoryTable
from ledgerlake.streaming import jobs as streams


def _split_into_files(spark, src: str, folder: str, parts: int) -> list[str]:
    """Write the table as ``parts`` Parquet files, each a later range of ingestion times."""
    df = spark.read.parquet(src)
    times = sorted(r[0] for r in df.select("_ingestion_timestamp").distinct().collect())
    cuts = [times[(len(times) * (i + 1)) // parts - 1] for i in range(parts - 1)]
    bounds = [None] + cuts + [None]
    files = []
    for i in range(parts):
        part = df
        if bounds[i] is not None:
            part = part.filter(F.col("_ingestion_timestamp") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.filter(F.col("_ingestion_timestamp") <= F.lit(bounds[i + 1]))
        tmp = f"{folder}_tmp{i}"
        part.coalesce(1).write.parquet(tmp)
        (produced,) = glob.glob(f"{tmp}/part-*.parquet")
        files.append((produced, f"part-{i:03d}.parquet"))
    return files


def _deliver(files, folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for produced, name in files:
        shutil.move(produced, os.path.join(folder, name))
        time.sleep(0.02)


def _silver(spark, source, store, checkpoint):
    streams.scd2_stream(spark, source, store, "silver", TRANSACTIONS, STREAM_SILVER_COLUMNS, checkpoint).awaitTermination()
    return HistoryTable(store, "silver").read()


@pytest.fixture()
def delivered(spark, small_dir, tmp_path):
    folder = str(tmp_path / "bronze")
    files = _split_into_files(spark, f"{small_dir}/txn_bronze.parquet", str(tmp_path / "stage"), 4)
    return folder, files


def test_many_micro_batches_equal_one(spark, small_dir, tmp_path, delivered):
    folder, files = delivered
    _deliver(files, folder)
    schema = spark.read.parquet(f"{small_dir}/txn_bronze.parquet").schema
    one = _silver(
        spark, streams.table_stream(spark, f"{small_dir}/txn_bronze.parquet"), TableStore(spark, str(tmp_path / "a"), False),
        str(tmp_path / "ck_a"),
    )
    many_store = TableStore(spark, str(tmp_path / "b"), False)
    many = _silver(spark, streams.table_stream(spark, folder, schema, max_files_per_trigger=1), many_store, str(tmp_path / "ck_b"))
    assert HistoryTable(many_store, "silver").version() == 4
    assert rows(many.collect()) == rows(one.collect())


def test_restart_reads_only_new_files_and_replays_nothing(spark, small_dir, tmp_path, delivered):
    folder, files = delivered
    schema = spark.read.parquet(f"{small_dir}/txn_bronze.parquet").schema
    store = TableStore(spark, str(tmp_path / "s"), False)
    ck = str(tmp_path / "ck")
    _deliver(files[:2], folder)
    _silver(spark, streams.table_stream(spark, folder, schema, max_files_per_trigger=1), store, ck)
    _deliver(files[2:], folder)
    restarted = _silver(spark, streams.table_stream(spark, folder, schema, max_files_per_trigger=1), store, ck)
    once = _silver(
        spark, streams.table_stream(spark, f"{small_dir}/txn_bronze.parquet"), TableStore(spark, str(tmp_path / "o"), False),
        str(tmp_path / "ck_o"),
    )
    assert rows(restarted.collect()) == rows(once.collect())
    keys = restarted.groupBy("transaction_id", "_valid_from").count().filter("count > 1").count()
    assert keys == 0


def test_replayed_batch_is_skipped(spark, small_dir, tmp_path, delivered):
    folder, files = delivered
    _deliver(files, folder)
    schema = spark.read.parquet(f"{small_dir}/txn_bronze.parquet").schema
    store = TableStore(spark, str(tmp_path / "s"), False)
    ck = str(tmp_path / "ck")
    first = rows(_silver(spark, streams.table_stream(spark, folder, schema, max_files_per_trigger=2), store, ck).collect())
    # forget that the last micro-batch committed, as if the job died after writing its table
    commits = sorted(glob.glob(f"{ck}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    versions = HistoryTable(store, "silver").version()
    again = rows(_silver(spark, streams.table_stream(spark, folder, schema, max_files_per_trigger=2), store, ck).collect())
    assert again == first
    assert HistoryTable(store, "silver").version() == versions


def test_completed_revenue_and_watermark_counts_do_not_depend_on_batching(spark, small_dir, tmp_path, delivered):
    folder, files = delivered
    _deliver(files, folder)
    schema = spark.read.parquet(f"{small_dir}/txn_bronze.parquet").schema
    results = []
    for label, source in (
        ("one", streams.table_stream(spark, f"{small_dir}/txn_bronze.parquet")),
        ("many", streams.table_stream(spark, folder, schema, max_files_per_trigger=1)),
    ):
        store = TableStore(spark, str(tmp_path / f"r_{label}"), False)
        streams.completed_revenue_stream(spark, source, store, str(tmp_path / f"ck_r_{label}")).awaitTermination()
        store_h = TableStore(spark, str(tmp_path / f"h_{label}"), False)
        src2 = (
            streams.table_stream(spark, f"{small_dir}/txn_bronze.parquet")
            if label == "one"
            else streams.table_stream(spark, folder, schema, max_files_per_trigger=1)
        )
        streams.hourly_counts_stream(spark, src2, store_h, str(tmp_path / f"ck_h_{label}")).awaitTermination()
        results.append(
            (
                rows(store.read("daily_completed").collect()),
                rows(store_h.read("hourly_counts").select("window_start", "window_end", "records").collect()),
            )
        )
    assert results[0] == results[1]


def _write_lines(folder: str, name: str, lines: list[dict | str]) -> None:
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        for line in lines:
            fh.write((json.dumps(line) if isinstance(line, dict) else line) + "\n")


def test_bronze_restart_accepts_a_new_column_without_duplicates(spark, tmp_path):
    from pyspark.sql import types as T

    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    declared = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "event_time")] + [T.StructField("amount", T.DoubleType())])
    # made-up event lines; the second file adds a key
    _write_lines(landing, "events/a.json", [{"id": "1", "event_time": "2025-01-01 00:00:00", "amount": 1.0}, "", "{broken"])
    bronze.bronze_flow(spark, landing, out, schema=declared).await_all()
    time.sleep(0.05)
    _write_lines(landing, "events/b.json", [{"id": "2", "event_time": "2025-01-02 00:00:00", "amount": 2.0, "channel": "web"}])
    bronze.bronze_flow(spark, landing, out, schema=declared).await_all()
    good, bad = bronze.read_bronze(spark, out)
    got = {r["id"]: r["channel"] for r in good.collect()}
    assert got == {"1": None, "2": "web"}
    assert bad.count() == 2
    assert {r["_source_file"] for r in good.collect()} == {"events/a.json", "events/b.json"}


def test_event_dedup_keeps_the_first_line_across_micro_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # made-up event lines: id "a" repeats in a later file with a new status, "b" repeats within a file
    first = [{"id": "a", "event_time": "t1", "amount": 1.0, "status": "pending"}, {"id": "b", "event_time": "t1", "amount": 2.0, "status": "x"},
             {"id": "b", "event_time": "t1", "amount": 3.0, "status": "y"}]
    second = [{"id": "a", "event_time": "t2", "amount": 1.0, "status": "completed"}, {"id": "c", "event_time": "t2", "amount": 4.0}, "junk"]
    _write_lines(landing, "events/1.json", first)
    time.sleep(0.05)
    _write_lines(landing, "events/2.json", second)
    store = TableStore(spark, str(tmp_path / "s"), register_in_catalog=False)
    streams.event_dedup_stream(spark, landing, store, str(tmp_path / "ck"), max_files_per_trigger=1).awaitTermination()
    got = {r["id"]: (r["status"], r["amount"], r["_source_file"]) for r in streams.read_log(store, "events_dedup", streams.DEDUP_EVENT).collect()}
    assert got == {"a": ("pending", 1.0, "events/1.json"), "b": ("x", 2.0, "events/1.json"), "c": (None, 4.0, "events/2.json")}
    _write_lines(landing, "events/3.json", [{"id": "c", "event_time": "t3", "amount": 9.0}])
    streams.event_dedup_stream(spark, landing, store, str(tmp_path / "ck"), max_files_per_trigger=1).awaitTermination()
    again = streams.read_log(store, "events_dedup", streams.DEDUP_EVENT)
    assert again.count() == 3 and again.filter("id = 'c'").first()["amount"] == 4.0


def test_quarantine_counts_survive_a_restart_without_double_counting(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # made-up lines: one valid, one failing a rule, one corrupt
    _write_lines(landing, "events/1.json", [{"id": "a", "event_time": "t", "amount": 1.0}, {"id": "", "event_time": "t", "amount": 1.0}, "{"])
    store = TableStore(spark, str(tmp_path / "s"), register_in_catalog=False)
    ck = str(tmp_path / "ck")
    streams.quarantine_counts_stream(spark, landing, store, ck, max_files_per_trigger=1).awaitTermination()
    time.sleep(0.05)
    _write_lines(landing, "events/2.json", [{"id": "b", "event_time": "t", "amount": 2.0}])
    streams.quarantine_counts_stream(spark, landing, store, ck, max_files_per_trigger=1).awaitTermination()
    rows_ = store.read("quarantine_counts").collect()
    assert len(rows_) == 1
    r = rows_[0]
    assert (r["lines"], r["valid_lines"], r["quarantined_lines"], r["corrupt_lines"]) == (4, 2, 2, 1)


def test_file_stream_reads_any_format_with_its_source_file(spark, tmp_path):
    from ledgerlake.sources.landing import file_stream

    folder = tmp_path / "csv" / "day=1"
    folder.mkdir(parents=True)
    # made-up delivery files in CSV
    (folder / "a.csv").write_text("id,amount\n1,2.5\n2,3.0\n", encoding="utf-8")
    (folder / "b.csv").write_text("id,amount\n3,4.0\n", encoding="utf-8")
    seen = []
    stream = file_stream(spark, str(tmp_path / "csv"), fmt="csv", options={"header": "true"}, max_files_per_trigger=1)
    query = (
        stream.writeStream.foreachBatch(lambda b, i: seen.extend(b.select("id", "_source_file").collect()))
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sorted(r["id"] for r in seen) == ["1", "2", "3"]
    assert {r["_source_file"].rsplit("/", 1)[-1] for r in seen} == {"a.csv", "b.csv"}
