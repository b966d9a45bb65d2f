"""Hand-made cases: each builds a few rows, including odd ones, and checks one rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.columns import row_hash
from ledgerlake.operators import cleanse, history, quality, ranking, upkeep
from ledgerlake.plans.silver import TRANSACTIONS
from ledgerlake.sources.landing import parse_lines

T0 = dt.datetime(2025, 1, 1)


def test_quarantine_keeps_every_row_and_names_rules(spark):
    df = spark.createDataFrame([(1.0,), (-1.0,), (None,)], "amount double")
    valid, bad = cleanse.split_quarantine(df, [("amount", "amount >= 0")])
    assert valid.count() == 1
    reasons = sorted(r["_quarantine_reason"] for r in bad.collect())
    assert reasons == ["amount", "amount"]
    assert bad.filter(F.col("_quarantine_timestamp").isNull()).count() == 0


def test_quarantine_reason_lists_rules_in_order_then_corrupt(spark):
    df = spark.createDataFrame([(None, None, "x"), ("a", None, None)], "id string, event_time string, _corrupt_record string")
    out = cleanse.flag_quarantine(df, cleanse.EVENT_RULES[:2], corrupt_col="_corrupt_record")
    got = {r["id"]: r["_quarantine_reason"] for r in out.collect()}
    assert got == {None: "id,event_time,corrupt", "a": "event_time"}


def test_no_rules_means_every_row_is_valid(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert cleanse.flag_quarantine(df, []).filter("_quarantined").count() == 0


def test_strict_json_lines(spark):
    # made-up landing lines: a good one, text in a number field, broken, single-quoted, empty, trailing junk
    lines = spark.createDataFrame(
        [
            ('{"id": "a", "amount": 1.5, "customer_id": 7}',),
            ('{"id": "b", "customer_id": "C-123"}',),
            ('{"id": "c", "amount": 2.0,',),
            ("{'id': 'd'}",),
            ("",),
            ('{"id": "e"} trailing',),
        ],
        "payload string",
    )
    out = {r["payload"]: r for r in parse_lines(lines).collect()}
    good = out['{"id": "a", "amount": 1.5, "customer_id": 7}']
    assert good["_corrupt_record"] is None and good["customer_id"] == 7 and good["amount"] == 1.5
    for text in ['{"id": "b", "customer_id": "C-123"}', '{"id": "c", "amount": 2.0,', "{'id': 'd'}", "", '{"id": "e"} trailing']:
        assert out[text]["_corrupt_record"] == text
        assert out[text]["id"] is None


def test_standardize_types(spark):
    df = spark.createDataFrame(
        [("2024-01-01 01:02:03", "12.345", " A@B.COM "), ("2024-01-01", "x", "\tA@B.COM")],
        "event_date string, amount string, email string",
    )
    rows = cleanse.standardize_types(df).collect()
    assert rows[0]["event_date"] == dt.datetime(2024, 1, 1, 1, 2, 3)
    assert rows[1]["event_date"] is None
    assert rows[0]["amount"] == Decimal("12.35") and rows[1]["amount"] is None
    assert rows[0]["email"] == "a@b.com"
    assert rows[1]["email"] == "\ta@b.com"


def test_require_keys_tests_emptiness_on_text_only(spark):
    df = spark.createDataFrame([("", 1, T0), ("k", None, T0), ("k", 2, None), ("k", 3, T0)], "s string, n long, _ingestion_timestamp timestamp_ntz")
    assert cleanse.require_keys(df, ["s", "n"]).count() == 1


def test_slice_never_splits_a_timestamp(spark):
    df = spark.createDataFrame([(i, T0) for i in range(5)] + [(9, T0 + dt.timedelta(minutes=5))], "x int, _ingestion_timestamp timestamp_ntz")
    got = history.incremental_slice(df, dt.datetime(2024, 12, 31), batch_size=2, date_col=None)
    assert got.count() == 5
    assert history.incremental_slice(df, T0 + dt.timedelta(minutes=5), 2, date_col=None).count() == 0


def test_dedup_survivor_does_not_depend_on_partitioning(spark):
    rows = [("k", T0, "h1", 1), ("k", T0, "h2", 2), ("j", None, "h0", 3), ("j", T0, "h0", 4)]
    df = spark.createDataFrame(rows, "transaction_id string, _ingestion_timestamp timestamp_ntz, _record_hash string, v int")
    seen = set()
    for n in (1, 3, 7):
        got = history.dedup_latest(df.repartition(n), ["transaction_id"]).orderBy("transaction_id").collect()
        seen.add(tuple((r["transaction_id"], r["v"]) for r in got))
    assert seen == {(("j", 4), ("k", 2))}


def _changes(spark, values):
    rows = [("k", v, i, T0 + dt.timedelta(days=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, value string, _batch int, _t timestamp_ntz")


def test_scd2_a_b_b_a_gives_three_adjoining_versions(spark):
    out = history.apply_changes(None, _changes(spark, ["A", "B", "B", "A"]), ["key"], ["value"], "_batch", "_t", ["key", "value"])
    rows = out.orderBy("_valid_from").collect()
    assert [r["value"] for r in rows] == ["A", "B", "A"]
    assert rows[0]["_valid_to"] == rows[1]["_valid_from"] and rows[1]["_valid_to"] == rows[2]["_valid_from"]
    assert [r["_is_current"] for r in rows] == [False, False, True]


def test_batches_at_once_equal_batches_one_by_one(spark):
    values = ["A", "B", "B", None, None, "A"]
    at_once = history.apply_changes(None, _changes(spark, values), ["key"], ["value"], "_batch", "_t", ["key", "value"])
    target = None
    for i, v in enumerate(values):
        one = spark.createDataFrame([("k", v, i, T0 + dt.timedelta(days=i))], "key string, value string, _batch int, _t timestamp_ntz")
        target = history.apply_changes(target, one, ["key"], ["value"], "_batch", "_t", ["key", "value"])
        target = spark.createDataFrame(target.collect(), target.schema)
    assert sorted(map(tuple, at_once.collect()), key=str) == sorted(map(tuple, target.collect()), key=str)


def test_replaying_a_batch_changes_nothing(spark):
    first = history.apply_changes(None, _changes(spark, ["A"]), ["key"], ["value"], "_batch", "_t", ["key", "value"])
    first = spark.createDataFrame(first.collect(), first.schema)
    again = history.apply_changes(first, _changes(spark, ["A"]).withColumn("_t", F.lit(T0 + dt.timedelta(days=9))), ["key"], ["value"], "_batch", "_t", ["key", "value"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_merge_closes_every_differing_current_row_but_keeps_an_equal_one(spark):
    # made-up history: one key left with two open versions
    hist = spark.createDataFrame(
        [("k", "A", T0, None, True, "x"), ("k", "B", T0, None, True, "y")],
        "key string, value string, _valid_from timestamp_ntz, _valid_to timestamp_ntz, _is_current boolean, _checksum string",
    )
    out = history.apply_changes(hist, _changes(spark, ["A"]), ["key"], ["value"], "_batch", "_t", ["key", "value"])
    rows = {r["value"]: r for r in out.collect()}
    assert len(rows) == 2 and rows["A"]["_is_current"] and not rows["B"]["_is_current"]
    assert rows["B"]["_valid_to"] == T0


def test_checksum_sees_microseconds_and_ignores_added_null_columns(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 0, 0, 0, 1), None), (dt.datetime(2025, 1, 1, 0, 0, 0, 2), None)], "t timestamp_ntz, extra string"
    )
    hashes = [r[0] for r in df.select(row_hash(["t"])).collect()]
    assert hashes[0] != hashes[1]
    with_extra = [r[0] for r in df.select(row_hash(["t", "extra"])).collect()]
    assert with_extra == hashes
    null_vs_value = spark.createDataFrame([(None,), ("",)], "s string").select(row_hash(["s"])).collect()
    assert null_vs_value[0][0] != null_vs_value[1][0]


def test_ten_equal_customers_get_tiles_3_3_2_2_in_id_order(spark):
    df = spark.createDataFrame([(i, 5) for i in range(10, 0, -1)], "customer_id long, m long")
    out = ranking.ntile_global(df, [F.col("m").asc(), F.col("customer_id").asc()], "tile", partitions=3)
    tiles = [r["tile"] for r in out.orderBy("customer_id").collect()]
    assert tiles == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 11, 23])
def test_distributed_tiles_equal_ntile(spark, n):
    from pyspark.sql import Window

    df = spark.createDataFrame([(i, i % 3) for i in range(n)], "id long, v long")
    ours = ranking.ntile_global(df, [F.col("v").asc(), F.col("id").asc()], "t", partitions=4)
    ref = df.withColumn("t", F.ntile(4).over(Window.orderBy("v", "id")))
    assert sorted(map(tuple, ours.select("id", "t").collect())) == sorted(map(tuple, ref.select("id", "t").collect()))


def test_uniqueness_counts_every_repeated_row(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    row = quality.uniqueness_report(df, "c").first()
    assert row["unexpected_count"] == 2 and row["nonnull_count"] == 3
    ratio = quality.unique_ratio_report(df, "c").first()
    assert ratio["ratio"] == pytest.approx(2 / 3)


def test_freshness_boundaries(spark):
    as_of = dt.datetime(2025, 7, 1)
    exact = spark.createDataFrame([(as_of - dt.timedelta(minutes=60),)], "t timestamp_ntz")
    late = spark.createDataFrame([(as_of - dt.timedelta(minutes=61),)], "t timestamp_ntz")
    empty = spark.createDataFrame([], "t timestamp_ntz")
    rows = quality.freshness_report([("a", exact, "t"), ("b", late, "t"), ("c", empty, "t")], as_of).orderBy("table_name").collect()
    assert [r["is_fresh"] for r in rows] == [True, False, False]
    assert rows[0]["lag_minutes"] == 60.0


def test_profile_small_column(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x long")
    row = quality.profile(df, "t").first()
    assert row["x_count"] == 4 and row["x_nulls"] == 1 and row["x_mean"] == 2.5
    assert row["x_stddev"] == pytest.approx(1.290994, abs=1e-6)
    assert (row["x_p50"], row["x_p95"]) == (2, 4)
    only_text = spark.createDataFrame([("a",)], "s string")
    assert quality.profile(only_text, "t").columns == ["table"]


def test_suite_rejects_unknown_checks_and_fails_missing_columns(spark):
    df = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(ValueError):
        quality.validate(df, [{"expectation": "no_such_check", "column": "id"}])
    rows = quality.validate(df, [{"expectation": "not_null", "column": "nope"}, {"expectation": "exists", "column": "id"}]).collect()
    assert [r["success"] for r in rows] == [False, True]


def test_gate_writes_report_before_failing(spark, tmp_path):
    from ledgerlake.plans.jobs import QUALITY_REPORT_TABLE, run_quality_gate
    from ledgerlake.sources import TableStore

    store = TableStore(spark, str(tmp_path / "store"), register_in_catalog=False)
    df = spark.createDataFrame([(None,), ("a",)], "id string")
    with pytest.raises(quality.QualityGateError):
        run_quality_gate(store, df, "t", [{"expectation": "not_null", "column": "id"}], fail_on_error=True)
    report = store.read(QUALITY_REPORT_TABLE).first()
    assert report["checks_failed"] == 1 and report["pass_rate"] == 0.0 and report["details"].startswith("[")


def test_zorder_interleaves_a_in_the_low_bit(spark):
    df = spark.createDataFrame([(1, 0), (0, 1), (2, 1), (3, 3)], "a int, b int")
    got = [r[0] for r in df.select(upkeep.interleave_bits(F.col("a"), F.col("b"))).collect()]
    assert got == [1, 2, 6, 15]


def test_quantile_buckets_share_equal_values_and_keep_null_at_zero(spark):
    df = spark.createDataFrame([(5,), (5,), (7,), (None,)], "v long")
    got = sorted(((r["v"], r["b"]) for r in upkeep.quantile_bucket(df, "v", "b").collect()), key=str)
    assert got == [(5, 1), (5, 1), (7, 170), (None, 0)]


def test_transaction_feed_retypes(spark):
    rows = [("T1", "2025-01-01 00:00:00", 1, "c", "r", "web", 1, 1, 1.005, "completed", "2025-01-01 00:00:00", T0, "f", "s", T0.date(), "h")]
    schema = (
        "transaction_id string, transaction_date string, product_id long, category string, region string, channel string, "
        "customer_id long, merchant_id long, amount double, status string, updated_at string, _ingestion_timestamp timestamp_ntz, "
        "_source_file string, _source_name string, _ingestion_date date, _record_hash string"
    )
    row = TRANSACTIONS.batch(spark.createDataFrame(rows, schema)).first()
    assert row["amount"] == Decimal("1.01") and row["transaction_date"] == T0
