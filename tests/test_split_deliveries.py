"""Results don't depend on how a delivery's files fall into micro-batches; strict parsing and formats."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.operators.quality import full_match
from ledgerlake.sources.landing import is_json_object_text
from ledgerlake.sources.tables import TableStore
from ledgerlake.streaming import jobs as streams

SCHEMA = (
    "transaction_id string, transaction_date string, amount double, status string, updated_at string, "
    "_ingestion_timestamp timestamp_ntz, _record_hash string"
)


def _row(key: str, amount: float, updated: str, hour: int, digest: str) -> tuple:
    return key, "2025-01-01 00:00:00", amount, "completed", updated, dt.datetime(2025, 1, 2, hour), digest


# one delivery at 01:00 in two files, then a file that comes late with an older delivery
FILES = [
    [_row("a", 10.0, "2025-01-05 00:00:00", 1, "b")],
    [_row("b", 5.0, "2025-01-01 00:00:00", 1, "a"), _row("a", 7.0, "2025-01-01 01:00:00", 1, "a")],
    [_row("c", 1.0, "2025-01-05 00:30:00", 0, "a")],
]


@pytest.mark.parametrize("files", [1, 2, None])
def test_split_and_late_files_lose_nothing(spark, tmp_path, files):
    folder = str(tmp_path / "bronze")
    for part in FILES:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    schema = spark.read.parquet(folder).schema
    store = TableStore(spark, str(tmp_path / "tables"), register_in_catalog=False)
    source = streams.table_stream(spark, folder, schema, max_files_per_trigger=files)
    streams.completed_revenue_stream(spark, source, store, str(tmp_path / "ck")).awaitTermination()
    (day,) = store.read("daily_completed").collect()
    assert (day.completed_orders, float(day.completed_amount)) == (3, 13.0)


@pytest.mark.parametrize("files", [1, None])
def test_rows_of_one_delivery_do_not_make_each_other_late(spark, tmp_path, files):
    folder = str(tmp_path / "bronze")
    for part in FILES[:2]:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    schema = spark.read.parquet(folder).schema
    store = TableStore(spark, str(tmp_path / "tables"), register_in_catalog=False)
    source = streams.table_stream(spark, folder, schema, max_files_per_trigger=files)
    streams.hourly_counts_stream(spark, source, store, str(tmp_path / "ck")).awaitTermination()
    assert sum(r.records for r in store.read("hourly_counts").collect()) == 3


def test_only_a_single_object_is_a_json_line(spark):
    lines = ['{"a": 1}', ' {"a": {"b": []}} ', '{"a": 1} {"b": 2}', '{"a": 1}}', '{"a": 1}, {"b": 2}', "[1]", "", None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, x string")
    found = {r.i for r in rows.where(is_json_object_text(rows.x)).collect()}
    assert found == {0, 1}


def test_an_empty_string_matches_no_format(spark):
    rows = spark.createDataFrame([("",), ("ab",), ("ab\n",), (None,)], "x string")
    assert [r[0] for r in rows.select(full_match(rows.x, "[a-z]+")).collect()] == [False, True, False, None]
