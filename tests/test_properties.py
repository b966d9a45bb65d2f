"""Properties: batched merges equal sequential ones, tiles equal ntile, results ignore partitioning,
and plans stay in the JVM with filters at the scan."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows
from ledgerlake.operators import history, ranking
from ledgerlake.plans import jobs, silver_jobs
from ledgerlake.sources import TableStore
from ledgerlake.sources.history_table import HistoryTable

T0 = dt.datetime(2025, 1, 1)
SCHEMA = "key string, value string, _batch int, _t timestamp_ntz"

changes_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y", None]), st.integers(0, 4)),
    min_size=1,
    max_size=25,
)


def _one_per_key_and_batch(raw):
    seen = {}
    for k, v, b in raw:
        seen[(k, b)] = v
    return [(k, v, b, T0 + dt.timedelta(hours=b)) for (k, b), v in sorted(seen.items())]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=changes_strategy)
def test_batched_merge_equals_sequential_merges(spark, raw):
    data = _one_per_key_and_batch(raw)
    all_at_once = history.apply_changes(None, spark.createDataFrame(data, SCHEMA), ["key"], ["value"], "_batch", "_t", ["key", "value"])
    target = None
    for b in sorted({r[2] for r in data}):
        one = spark.createDataFrame([r for r in data if r[2] == b], SCHEMA)
        target = history.apply_changes(target, one, ["key"], ["value"], "_batch", "_t", ["key", "value"])
        target = spark.createDataFrame(target.collect(), target.schema)
    assert rows(all_at_once.collect()) == rows(target.collect())
    # every key keeps exactly one open version and its intervals never overlap
    audit = history.version_audit(all_at_once, ["key"])
    assert audit.count() == 0


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(0, 3), min_size=1, max_size=40), parts=st.integers(1, 6))
def test_distributed_tiles_equal_ntile_with_ties(spark, values, parts):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long")
    ours = ranking.ntile_global(df.repartition(parts), [F.col("v").desc(), F.col("id").asc()], "t", partitions=parts)
    ref = df.withColumn("t", F.ntile(4).over(Window.orderBy(F.col("v").desc(), F.col("id").asc())))
    assert sorted(map(tuple, ours.select("id", "t").collect())) == sorted(map(tuple, ref.select("id", "t").collect()))


def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got.append(
                (
                    rows(jobs.customer_rfm_scores(spark, small_dir).collect()),
                    rows(silver_jobs.silver_backlog_drain(spark, small_dir).collect()),
                    rows(jobs.numeric_profile(spark, small_dir).collect()),
                )
            )
        assert got[0] == got[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plans_have_no_python_and_push_filters_to_the_scan(spark, small_dir):
    for df in (
        jobs.product_monthly_sales(spark, small_dir),
        jobs.daily_revenue_as_of(spark, small_dir),
        jobs.customer_rfm_base(spark, small_dir),
        silver_jobs.transaction_dedup_latest(spark, small_dir),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    plan = _plan(jobs.daily_revenue_as_of(spark, small_dir))
    assert "PushedFilters: [" in plan and "_ingestion_timestamp" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    # the top-1 per key is limited before its shuffle
    assert "WindowGroupLimit" in _plan(silver_jobs.transaction_dedup_latest(spark, small_dir))


def test_open_versions_read_only_their_partition(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "h"), register_in_catalog=False)
    table = HistoryTable(store, "customers")
    table.commit(spark.read.parquet(f"{small_dir}/customer_silver.parquet"))
    plan = _plan(table.current())
    assert "PartitionFilters: [" in plan and "_is_current" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    whole = table.read()
    assert whole.count() == spark.read.parquet(f"{small_dir}/customer_silver.parquet").count()


def test_compacted_history_reads_the_same(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "h"), register_in_catalog=False)
    table = HistoryTable(store, "customers")
    seed = spark.read.parquet(f"{small_dir}/customer_silver.parquet")
    table.commit(seed)
    changes = spark.createDataFrame(
        [(r["customer_id"], "moved", i, T0 + dt.timedelta(days=i)) for i, r in enumerate(seed.filter("_is_current").limit(3).collect())],
        "customer_id long, region string, _batch int, _t timestamp_ntz",
    )
    before_compact = None
    for step in range(2):
        current = table.current()
        business = [c for c in current.columns if c not in ("region", "_valid_from", "_valid_to", "_is_current", "_checksum")]
        batch = (
            current.select(*business)
            .dropDuplicates(["customer_id"])
            .join(changes.filter(F.col("_batch") == step), "customer_id")
        )
        merged = history.apply_changes(current, batch, ["customer_id"], ["full_name", "email", "region", "segment"], "_batch", "_t")
        table.commit(merged)
        if step == 0:
            table.compact()
            before_compact = rows(table.read().collect())
    whole = rows(table.read().collect())
    assert len(whole) == seed.count() + 2
    assert table.version() == 2 and store.committed_version("customers__base") == 1
    assert before_compact is not None and len(before_compact) == seed.count() + 1
