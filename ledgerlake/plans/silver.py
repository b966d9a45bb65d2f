"""Bronze-to-silver flows for the transaction and customer feeds.

A feed definition says how raw bronze rows become one typed row per key:
key columns, tracked columns, the retyping, and the columns a silver version
keeps.  ``silver_flow`` drains the bronze backlog into a type-2 table in
capped slices.  One table write merges as many of them as the table's size is
worth, and the high-water mark is saved only after it, so that a crash replays
at most one write, which changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import normalize_email, parse_date, parse_timestamp, to_money
from ledgerlake.operators.cleanse import require_keys
from ledgerlake.operators.history import (
    EPOCH,
    SCD2_COLUMNS,
    apply_changes,
    dedup_latest,
    merge_stats,
    next_cutoff,
    rows_up_to,
)
from ledgerlake.sources.history_table import HistoryTable
from ledgerlake.sources.tables import TableStore

#: A merge takes waiting slices until they hold this many times the rows of the open versions, which it writes anew.
#: So a long backlog costs little more than a single merge.
MERGE_GROWTH = 4

LINEAGE = ["_ingestion_timestamp", "_source_file", "_source_name", "_ingestion_date", "_record_hash"]


@dataclass(frozen=True)
class Feed:
    """How one bronze feed maps onto its silver history."""

    key: list[str]
    tracked: list[str]
    retype: dict = field(default_factory=dict)
    columns: list[str] = field(default_factory=list)
    order: tuple[str, ...] = ("_ingestion_timestamp",)
    ties: tuple[str, ...] = ("_record_hash",)

    def batch(self, bronze: DataFrame, slice_col: str | None = None) -> DataFrame:
        """One typed row per key: keyed rows only, newest first by ``order``, then greatest ``ties``.

        With ``slice_col``, which stays a column, one per key and slice.
        """
        within = [slice_col] if slice_col else []
        # dealt by key alone, the rows needn't move again when they are merged
        latest = dedup_latest(require_keys(bronze, self.key).repartition(*self.key), [*self.key, *within], self.order, self.ties)
        typed = latest.withColumns({c: f(F.col(c)) for c, f in self.retype.items()})
        return typed.select(*self.columns, *within)


TRANSACTION_BUSINESS = [
    "transaction_id", "transaction_date", "product_id", "category", "region", "channel",
    "customer_id", "merchant_id", "amount", "status", "updated_at",
]

TRANSACTIONS = Feed(
    key=["transaction_id"],
    tracked=TRANSACTION_BUSINESS[1:],
    retype={"transaction_date": parse_timestamp, "updated_at": parse_timestamp, "amount": to_money},
    columns=TRANSACTION_BUSINESS + LINEAGE,
)

CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "region", "segment", "signup_date", "updated_at"]

CUSTOMERS = Feed(
    key=["customer_id"],
    tracked=["full_name", "email", "region", "segment"],
    retype={"email": normalize_email, "signup_date": parse_date, "updated_at": parse_timestamp},
    columns=CUSTOMER_COLUMNS,
)


EVENT_COLUMNS = [
    "id", "event_time", "amount", "status", "customer_id", "updated_at", "email", "channel",
    "_source_file", "_source_name", "_ingestion_timestamp",
]

# Landing events keyed by event id: the line of the latest file wins, then the
# greatest file path, then the greatest line number.
EVENTS = Feed(
    key=["id"],
    tracked=["status", "amount", "customer_id", "updated_at"],
    retype={"event_time": parse_timestamp, "updated_at": parse_timestamp, "amount": to_money, "email": normalize_email},
    columns=EVENT_COLUMNS,
    order=("_source_modified_at",),
    ties=("_source_file", "_source_line"),
)


def merge_batch(
    target: DataFrame | None, batch: DataFrame, feed: Feed, change_time: dt.datetime | Column, columns: list[str] | None = None
) -> DataFrame:
    """Merge one batch (one row per key) into a history at ``change_time``."""
    t = change_time if isinstance(change_time, Column) else F.lit(change_time)
    staged = batch.withColumns({"_batch": F.lit(0), "_change_time": t.cast("timestamp_ntz")})
    cols = columns or [c for c in batch.columns if c not in SCD2_COLUMNS]
    return apply_changes(target, staged, feed.key, feed.tracked, "_batch", "_change_time", cols)


def read_mark(store: TableStore, name: str) -> dt.datetime:
    """The saved high-water mark; a missing mark table means start from 1970."""
    if not store.exists(name):
        return EPOCH
    row = store.read(name).first()
    return row["mark"] if row is not None and row["mark"] is not None else EPOCH


def save_mark(store: TableStore, name: str, mark: dt.datetime) -> None:
    df = store.spark.createDataFrame([(mark,)], "mark timestamp_ntz")
    store.replace(name, df, files=1)


def in_slices(bronze: DataFrame, mark: dt.datetime, cuts: list[dt.datetime], ts_col: str) -> DataFrame:
    """The rows after ``mark`` up to the last of the ``cuts``, each with the end of its slice as ``_slice``.

    Rows find their slice among the few that touch their day, so that they stay where they are.
    """
    slices = bronze.sparkSession.createDataFrame([*zip([mark, *cuts], cuts)], "_after timestamp_ntz, _slice timestamp_ntz")
    days = slices.select("*", F.explode(F.sequence(F.to_date("_after"), F.to_date("_slice"))).alias("_day"))
    rows = bronze.filter((F.col(ts_col) > F.lit(mark).cast("timestamp_ntz")) & (F.col(ts_col) <= F.lit(cuts[-1]).cast("timestamp_ntz")))
    inside = (F.to_date(ts_col) == F.col("_day")) & (F.col(ts_col) > F.col("_after")) & (F.col(ts_col) <= F.col("_slice"))
    return rows.join(F.broadcast(days), inside).drop("_after", "_day")


def silver_flow(
    store: TableStore,
    bronze: DataFrame,
    target: str,
    feed: Feed,
    batch_size: int | None = 100_000,
    change_time: dt.datetime | None = None,
    columns: list[str] | None = None,
    ts_col: str = "_ingestion_timestamp",
    max_slices: int | None = None,
    with_stats: bool = False,
) -> list[dict]:
    """Drain bronze rows newer than the target's mark into the type-2 table.

    A slice holds whole ingestion timestamps, about ``batch_size`` rows (all
    newer rows when ``batch_size`` is None).  Each slice is deduplicated,
    retyped and merged at ``change_time`` (default: the slice's newest
    ingestion time) into the open versions of the ``HistoryTable`` ``target``.
    Slices that wait are merged together, in order and with the result of
    merging them one by one: every write repeats the open versions, so one
    write per slice would cost the square of the backlog.  The mark is saved
    after each write.  Returns each slice's mark; ``with_stats`` adds its merge
    counts, for which every slice is written alone.
    """
    mark_name = f"{target}__mark"
    mark = read_mark(store, mark_name)
    newer = bronze.filter(F.col(ts_col) > F.lit(mark).cast("timestamp_ntz"))
    store.replace(f"{target}__times", rows_up_to(newer, ts_col), publish=False)
    times = store.read(f"{target}__times")
    table = HistoryTable(store, target)
    slices, done = [], 0
    while True:
        current = table.current() if table.exists() else None
        enough = 0 if current is None or with_stats else MERGE_GROWTH * current.count()
        cuts, before = [], done
        while (not cuts or done - before < enough) and (max_slices is None or len(slices) + len(cuts) < max_slices):
            found = next_cutoff(times, done, batch_size, ts_col)
            if found is None:
                break
            cut, done = found
            cuts.append(cut)
        if not cuts:
            return slices
        batch = feed.batch(in_slices(bronze, mark, cuts, ts_col), "_slice")
        stats = merge_stats(current, batch, feed.key, feed.tracked).first().asDict() if with_stats else {}
        when = F.lit(change_time).cast("timestamp_ntz") if change_time is not None else F.col("_slice")
        table.commit(apply_changes(current, batch.withColumn("_change_time", when), feed.key, feed.tracked, "_slice", "_change_time", columns or feed.columns))
        mark = cuts[-1]
        save_mark(store, mark_name, mark)
        slices += [{**stats, "mark": cut} for cut in cuts]
