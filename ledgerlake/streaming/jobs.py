"""Structured Streaming jobs over bronze tables and landing files.

Every job is a checkpointed streaming query.  Jobs that merge into a table
use ``foreachBatch``: micro-batch ``k`` writes version ``k + 1`` of its
target (see ``sources.tables``), and a batch whose version is already
committed is skipped, so a restart that replays the last micro-batch repeats
no merge.  State that must outlive a micro-batch (ids already counted, the
latest event time) lives in versioned tables next to the output.

Source batches: a bronze table gains one ingestion timestamp per delivery,
and a Spark micro-batch may carry many of them (after a backlog, or with a
large ``maxFilesPerTrigger``).  Each job applies the deliveries inside a
micro-batch in ingestion order, with window functions over the whole
micro-batch, so the result is the same as one micro-batch per delivery.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.columns import parse_timestamp, to_money
from ledgerlake.operators.cleanse import EVENT_RULES, flag_quarantine, require_keys
from ledgerlake.operators.history import apply_changes, dedup_per_batch
from ledgerlake.operators.ranking import running_max_before
from ledgerlake.plans.silver import Feed
from ledgerlake.sources.landing import CORRUPT, EVENT_SCHEMA, parse_lines, read_landing_stream
from ledgerlake.sources.history_table import HistoryTable
from ledgerlake.sources.tables import TableStore, is_directory

COMPLETED = "completed"


# -- sources and sinks ----------------------------------------------------------------


def table_stream(
    spark: SparkSession, path: str, schema: T.StructType | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a Parquet table folder - or one Parquet file - picking up files as they arrive."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_batches(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    processing_time: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``fn(batch, batch_id)`` per micro-batch; process what is available and stop by default."""
    w = df.writeStream.outputMode(output_mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def _log_frame(store: TableStore, name: str, schema: T.StructType, below: int | None = None) -> DataFrame:
    paths = store.committed_paths(name, below)
    if not paths:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(*paths)


# -- type-2 history from a stream -----------------------------------------------------------


def scd2_stream(
    spark: SparkSession,
    source: DataFrame,
    store: TableStore,
    target: str,
    feed: Feed,
    columns: Sequence[str],
    checkpoint: str,
    initial: DataFrame | None = None,
    ts_col: str = "_ingestion_timestamp",
    processing_time: str | None = None,
    compact_every: int = 100,
) -> StreamingQuery:
    """Merge each micro-batch of a bronze stream into a type-2 table.

    Per delivery (ingestion timestamp) and key the row with the greatest
    record hash is the change; deliveries are applied in ingestion order,
    each at its own ingestion time.  ``initial`` seeds the table.  The target
    is a ``HistoryTable``: each merge reads only the open versions, and every
    ``compact_every`` merges the closed versions are folded into one base copy.
    """
    table = HistoryTable(store, target)
    if initial is not None and not table.exists():
        table.commit(initial, version=0)

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if table.has_version(version):
            return
        reps = dedup_per_batch(require_keys(batch, feed.key).repartition(*feed.key), feed.key, ts_col, feed.ties)
        typed = reps.withColumns({c: f(F.col(c)) for c, f in feed.retype.items()})
        changes = typed.withColumn("_change_time", F.col(ts_col))
        current = table.current() if table.exists() else None
        merged = apply_changes(current, changes, feed.key, feed.tracked, ts_col, "_change_time", list(columns))
        table.commit(merged, version=version)
        if compact_every and version % compact_every == 0:
            table.compact()

    return run_batches(source, merge, checkpoint, processing_time)


# -- first completed sale per transaction, running totals per day --------------------------


FIRST_SALE = "transaction_id string, transaction_date date, amount decimal(20,2), batch int"


def completed_revenue_stream(
    spark: SparkSession, source: DataFrame, store: TableStore, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Keep ``daily_completed`` (orders and amount per purchase day) up to date, each transaction once.

    A transaction counts at its first completed row by ingestion time (ties
    by the smallest record hash).  That first row is a keyed ``min_by``
    aggregate held in the query's state store; in update mode each micro-batch
    sees only the transactions it touched.  What each of them counted for
    before stands in ``completed_firsts``; the totals change by the difference.
    So it doesn't matter how a delivery's files fall into micro-batches, or
    whether a file comes late.
    """
    done = source.filter(
        (F.col("status") == COMPLETED) & F.col("transaction_id").isNotNull() & (F.col("transaction_id") != "")
    )
    firsts = done.groupBy("transaction_id").agg(
        F.min_by(F.struct("transaction_date", "amount"), F.struct("_ingestion_timestamp", "_record_hash")).alias("r")
    )
    schema = T.StructType.fromDDL(FIRST_SALE)

    def step(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.has_version("daily_completed", version):
            return
        now = batch.select(
            "transaction_id",
            F.to_date(parse_timestamp(F.col("r.transaction_date"))).alias("transaction_date"),
            to_money(F.col("r.amount")).cast("decimal(20,2)").alias("amount"),
            F.lit(version).alias("batch"),
        )
        store.replace("completed_firsts", now, version=version)
        now = spark.read.schema(schema).parquet(store.committed_paths("completed_firsts", below=version + 1)[-1])
        before = (
            _log_frame(store, "completed_firsts", schema, below=version)
            .join(now.select("transaction_id"), "transaction_id", "left_semi")
            .groupBy("transaction_id")
            .agg(F.max_by(F.struct("transaction_date", "amount"), "batch").alias("r"))
        )
        change = now.select("transaction_date", F.lit(1).alias("completed_orders"), F.col("amount").alias("completed_amount")).unionByName(
            before.select("r.transaction_date", F.lit(-1).alias("completed_orders"), (-F.col("r.amount")).alias("completed_amount"))
        )
        if store.exists("daily_completed"):
            change = store.read("daily_completed").unionByName(change)
        combined = change.groupBy("transaction_date").agg(
            F.sum("completed_orders").cast("bigint").alias("completed_orders"),
            F.sum("completed_amount").cast("decimal(28,2)").alias("completed_amount"),
        )
        store.replace("daily_completed", combined.where("completed_orders > 0"), version=version)

    return run_batches(firsts, step, checkpoint, processing_time, output_mode="update")


# -- event-time windows with a watermark ------------------------------------------------------


def hourly_counts_stream(
    spark: SparkSession,
    source: DataFrame,
    store: TableStore,
    checkpoint: str,
    delay: dt.timedelta = dt.timedelta(hours=24),
    event_col: str = "updated_at",
    ts_col: str = "_ingestion_timestamp",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Hourly record counts by event time, dropping rows at or before the watermark.

    Before each delivery the watermark is the greatest event time of all
    earlier deliveries minus ``delay``.  Windows whose end the watermark has
    passed are final (``is_final``); rows dropped as late are counted per
    micro-batch in ``late_rows``.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.has_version("hourly_counts", version):
            return
        paths = store.committed_paths("event_time_max", below=version)
        last = spark.read.parquet(paths[-1]).first() if paths else None
        prev_max = last["max_event"] if last else None
        rows = batch.withColumn("_event", parse_timestamp(event_col)).filter(F.col("_event").isNotNull())
        per_delivery = rows.groupBy(ts_col).agg(F.max("_event").alias("_delivery_max"))
        ordered = running_max_before(per_delivery, ts_col, "_delivery_max", "_before")
        before = F.col("_before")
        if last:
            # more of the delivery that the last micro-batch ended in: its own rows don't move its watermark
            earlier = F.when(F.col(ts_col) > F.lit(last["delivery"]).cast("timestamp_ntz"), F.lit(last["max_event"]).cast("timestamp_ntz"))
            before = F.greatest(before, earlier.otherwise(F.lit(last["max_before"]).cast("timestamp_ntz")))
        marks = ordered.withColumn("_prior", before).withColumn("_watermark", F.col("_prior") - F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS"))
        newest = marks.agg(F.max_by(F.struct(F.col(ts_col).alias("delivery"), F.col("_prior").alias("prior")), ts_col).alias("x")).first()["x"]
        judged = rows.join(marks.select(ts_col, "_watermark"), ts_col)
        late = F.col("_watermark").isNotNull() & (F.col("_event") <= F.col("_watermark"))
        judged = judged.withColumn("_late", late).cache()
        kept = judged.filter(~F.col("_late"))
        counts = kept.groupBy(F.window("_event", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("records")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records"
        )
        batch_max = rows.agg(F.max("_event").alias("m")).first()["m"]
        new_max = max([t for t in (prev_max, batch_max) if t is not None], default=None)
        if store.exists("hourly_counts"):
            counts = store.read("hourly_counts").select("window_start", "window_end", "records").unionByName(counts)
        merged = counts.groupBy("window_start", "window_end").agg(F.sum("records").cast("bigint").alias("records"))
        wm_after = new_max - delay if new_max is not None else None
        final = (F.col("window_end") <= F.lit(wm_after).cast("timestamp_ntz")) if wm_after is not None else F.lit(False)
        store.replace(
            "late_rows",
            judged.agg(F.lit(batch_id).cast("bigint").alias("batch_id"), F.count_if("_late").alias("late_rows")),
            version=version,
        )
        state = (newest["delivery"], newest["prior"], new_max) if newest else tuple(last) if last else (None, None, None)
        if newest and last and last["delivery"] and newest["delivery"] < last["delivery"]:
            state = (last["delivery"], last["max_before"], new_max)
        store.replace(
            "event_time_max",
            spark.createDataFrame([state], "delivery timestamp_ntz, max_before timestamp_ntz, max_event timestamp_ntz"),
            files=1,
            version=version,
        )
        store.replace("hourly_counts", merged.withColumn("is_final", final), version=version)
        judged.unpersist()

    return run_batches(source, step, checkpoint, processing_time)


# -- landing streams -----------------------------------------------------------------------------

DEDUP_EVENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("_source_file", T.StringType()),
    ]
)


def event_dedup_stream(
    spark: SparkSession,
    landing_root: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each valid event id once: its first line in delivery order; later repeats are dropped.

    Each id's first line (by file time, file path, line number) is a keyed
    ``min_by`` aggregate in the query's state store.  In update mode a
    micro-batch sees the ids it touched; those that no earlier log version
    holds are appended as this micro-batch's version.  A file that comes late,
    whatever its modification time, adds its new ids, and a restart never
    emits an id twice.
    """
    lines = read_landing_stream(spark, landing_root, max_files_per_trigger)
    valid = flag_quarantine(parse_lines(lines, EVENT_SCHEMA), EVENT_RULES, corrupt_col=CORRUPT).filter(~F.col("_quarantined"))
    order = F.struct("file_modified_at", "file_path", "line_no")
    firsts = valid.groupBy("id").agg(
        F.min_by(F.struct("event_time", "amount", "status", "customer_id", "updated_at", "email", "file_path"), order).alias("r"),
    )

    def step(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.has_version("events_dedup", version):
            return
        written = _log_frame(store, "events_dedup", DEDUP_EVENT, below=version).select("id")
        new = batch.join(written, "id", "left_anti")
        store.replace(
            "events_dedup",
            new.select("id", "r.event_time", "r.amount", "r.status", "r.customer_id", "r.updated_at", "r.email",
                       F.col("r.file_path").alias("_source_file")),
            version=version,
        )

    return run_batches(firsts, step, checkpoint, processing_time, output_mode="update")


def read_log(store: TableStore, name: str, schema: T.StructType) -> DataFrame:
    """Every committed micro-batch version of an append-only log table."""
    return _log_frame(store, name, schema)


def quarantine_counts_stream(
    spark: SparkSession,
    landing_root: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running line counts per file day - valid, quarantined, corrupt - as a stateful aggregation.

    Counts live in the query's state store; after every micro-batch the full
    table is written as the next version of ``quarantine_counts``.
    """
    lines = read_landing_stream(spark, landing_root, max_files_per_trigger)
    flagged = flag_quarantine(parse_lines(lines, EVENT_SCHEMA), EVENT_RULES, corrupt_col=CORRUPT)
    counts = flagged.groupBy(F.to_date("file_modified_at").alias("file_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("_quarantined")).alias("valid_lines"),
        F.count_if(F.col("_quarantined")).alias("quarantined_lines"),
        F.count_if(F.col(CORRUPT).isNotNull()).alias("corrupt_lines"),
    )

    def step(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if not store.has_version("quarantine_counts", version):
            store.replace("quarantine_counts", batch, version=version)

    return run_batches(counts, step, checkpoint, processing_time, output_mode="complete")
