"""Incremental reads, deduplication and type-2 (SCD2) change history.

A type-2 history keeps one row per key version with a half-open validity
interval ``[_valid_from, _valid_to)``; ``_valid_to`` is NULL and
``_is_current`` true while a version is open.

``apply_changes`` merges one *or many* ordered change batches into a history
in one distributed pass.  For each key the batches are ordered, runs of equal
tracked values collapse into one version, and each version closes when the
next run starts.  The result equals merging the batches one at a time, so a
stream whose micro-batches hold many source batches, a backlog drain and a
single nightly merge all share the same code, and none loops over batches on
the driver.

Join and window keys are the business keys, so every shuffle is partitioned
by key; a hot key only ever carries its own versions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import nulls_safe_equal, row_hash

EPOCH = dt.datetime(1970, 1, 1)
SCD2_COLUMNS = ["_valid_from", "_valid_to", "_is_current", "_checksum"]


# -- bookmarks and slices ------------------------------------------------------


def high_water_mark(df: DataFrame, ts_col: str = "_ingestion_timestamp") -> DataFrame:
    """One row: ``mark`` = newest ``ts_col`` (1970-01-01 when empty) and ``rows_at_mark``."""
    # one scan: count rows per timestamp (map-side), then take the newest timestamp's count
    per_time = df.filter(F.col(ts_col).isNotNull()).groupBy(ts_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_time.agg(
        F.coalesce(F.max(ts_col), F.lit(EPOCH).cast("timestamp_ntz")).alias("mark"),
        F.coalesce(F.max_by("_n", ts_col), F.lit(0)).cast("bigint").alias("rows_at_mark"),
    )


def slice_cutoff(
    df: DataFrame,
    mark: dt.datetime,
    batch_size: int,
    ts_col: str = "_ingestion_timestamp",
    date_col: str | None = "_ingestion_date",
) -> dt.datetime | None:
    """Newest timestamp of the next slice after ``mark``, or None when nothing is newer.

    Distinct timestamps are taken in time order until the rows taken reach
    ``batch_size``; rows that share a timestamp are never split, so the size
    is a soft cap.  Only per-timestamp counts are ranked, never rows.
    """
    from ledgerlake.operators.ranking import running_total

    cand = df.filter(F.col(ts_col) > F.lit(mark).cast("timestamp_ntz"))
    if date_col is not None and date_col in df.columns:
        # lets the scan prune ingestion-date partitions older than the mark
        cand = cand.filter(F.col(date_col) >= F.lit(mark.date()))
    whole = cand.agg(F.count(F.lit(1)).alias("n"), F.max(ts_col).alias("newest")).first()
    if whole["n"] <= batch_size:
        # everything newer fits in one batch: no need to rank timestamps
        return whole["newest"]
    counts = cand.groupBy(ts_col).agg(F.count(F.lit(1)).alias("_n"))
    cum = running_total(counts, [F.col(ts_col).asc()], F.col("_n"), "_cum")
    row = cum.filter(F.col("_cum") - F.col("_n") < F.lit(batch_size)).agg(F.max(ts_col).alias("cut")).first()
    return row["cut"] if row is not None else None


def incremental_slice(
    df: DataFrame,
    mark: dt.datetime,
    batch_size: int,
    ts_col: str = "_ingestion_timestamp",
    date_col: str | None = "_ingestion_date",
) -> DataFrame:
    """Rows with ``mark < ts <= cutoff``: the next batch, cut only between timestamps."""
    cut = slice_cutoff(df, mark, batch_size, ts_col, date_col)
    if cut is None:
        return df.limit(0)
    return df.filter(
        (F.col(ts_col) > F.lit(mark).cast("timestamp_ntz")) & (F.col(ts_col) <= F.lit(cut).cast("timestamp_ntz"))
    )


def rows_up_to(df: DataFrame, ts_col: str = "_ingestion_timestamp") -> DataFrame:
    """``ts_col`` and ``rows``: for each timestamp, how many rows are as old or older."""
    from ledgerlake.operators.ranking import running_total

    counts = df.groupBy(ts_col).agg(F.count(F.lit(1)).alias("_n"))
    return running_total(counts, [F.col(ts_col).asc()], F.col("_n"), "rows").select(ts_col, "rows")


def next_cutoff(times: DataFrame, done: int, batch_size: int | None, ts_col: str = "_ingestion_timestamp") -> tuple[dt.datetime, int] | None:
    """Newest timestamp of the slice that follows the first ``done`` rows, and the rows up to it; None when none are left.

    ``times`` is what ``rows_up_to`` gives.  The slice is the one that ``slice_cutoff`` would take.
    """
    end = F.max(F.struct(ts_col, "rows"))
    if batch_size is not None:
        end = F.coalesce(F.min(F.when(F.col("rows") >= done + batch_size, F.struct(ts_col, "rows"))), end)
    row = times.where(F.col("rows") > done).agg(end.alias("end")).first()["end"]
    return None if row is None else (row[ts_col], row["rows"])


# -- deduplication --------------------------------------------------------------


def dedup_latest(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str] = ("_ingestion_timestamp",),
    tie_cols: Sequence[str] = ("_record_hash",),
) -> DataFrame:
    """Keep the newest row per key: order columns descending with NULLs last, then ties descending.

    With a tie-break that separates all distinct rows the survivor is the
    same under any partitioning; exact repeats collapse to one row.
    """
    order = [F.col(c).desc_nulls_last() for c in list(order_cols) + list(tie_cols)]
    w = Window.partitionBy(*key_cols).orderBy(*order)
    return df.withColumn("_dedup_rn", F.row_number().over(w)).filter(F.col("_dedup_rn") == 1).drop("_dedup_rn")


def dedup_per_batch(
    df: DataFrame,
    key_cols: Sequence[str],
    batch_col: str,
    tie_cols: Sequence[str] = ("_record_hash",),
) -> DataFrame:
    """One row per key and batch: the greatest tie-break value wins."""
    order = [F.col(c).desc_nulls_last() for c in tie_cols]
    w = Window.partitionBy(*key_cols, batch_col).orderBy(*order)
    return df.withColumn("_dedup_rn", F.row_number().over(w)).filter(F.col("_dedup_rn") == 1).drop("_dedup_rn")


# -- type-2 history -------------------------------------------------------------


def scd2_initial(df: DataFrame, tracked: Sequence[str], valid_from: Column) -> DataFrame:
    """Open one current version per row: valid from ``valid_from``, no end, checksummed."""
    return df.withColumns(
        {
            "_valid_from": valid_from.cast("timestamp_ntz"),
            "_valid_to": F.lit(None).cast("timestamp_ntz"),
            "_is_current": F.lit(True),
            "_checksum": row_hash(list(tracked)),
        }
    )


def apply_changes(
    target: DataFrame | None,
    changes: DataFrame,
    key_cols: Sequence[str],
    tracked: Sequence[str],
    batch_col: str,
    time_col: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ordered change batches into a type-2 history; return the whole new history.

    ``changes`` holds at most one row per key and batch; ``batch_col`` orders
    the batches and ``time_col`` is each batch's change time.  Per batch and
    key, as if batches were merged one after another:

    * a key without a current version opens one from the batch time;
    * every current version whose tracked values differ closes at that time,
      and unless a current version with equal values remains a new one opens;
    * equal values change nothing, even if untracked columns differ;
    * keys absent from a batch and closed versions are untouched.

    Tracked values are compared exactly, NULL equal to NULL.  ``columns``
    gives the business columns of new versions (default: the target's, or
    those of ``changes``), followed by the four type-2 columns.
    """
    keys = list(key_cols)
    tracked = list(tracked)
    if columns is None:
        base = target.columns if target is not None else changes.columns
        columns = [c for c in base if c not in SCD2_COLUMNS and c not in (batch_col,)]
    columns = list(columns)
    out_cols = columns + SCD2_COLUMNS

    # in each key's rows, the open versions come first; changes that are dealt by key already stay where they are
    named = [*columns, *[c for c in [*keys, *tracked] if c not in columns]]
    rows = changes.select(
        *named, F.lit(1).alias("_new"), F.col(batch_col).alias("_turn"), F.col(time_col).cast("timestamp_ntz").alias("_time"),
        row_hash(tracked).alias("_ck"), *[F.lit(None).alias(c) for c in SCD2_COLUMNS],
    )
    history = None
    if target is not None:
        is_open = F.coalesce(F.col("_is_current"), F.lit(False))
        history = target.filter(~is_open).select(*out_cols)
        rows = target.filter(is_open).repartition(*keys).select(
            *named, F.lit(0).alias("_new"), *[F.lit(None).alias(c) for c in ("_turn", "_time", "_ck")], *SCD2_COLUMNS
        ).unionByName(rows)

    in_order = Window.partitionBy(*keys).orderBy("_new", "_turn")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_new = F.col("_new") == 1
    staged = rows.withColumns({"_prev_ck": F.lag("_ck").over(in_order), "_first": is_new & (F.lag("_new", 1, 0).over(in_order) == 0)})
    # a run starts where the tracked values differ from the previous batch's
    runs = staged.filter(~is_new | F.col("_prev_ck").isNull() | (F.col("_prev_ck") != F.col("_ck")))
    runs = runs.withColumn("_next", F.lead("_time").over(in_order))
    if target is not None:
        change = F.struct(F.col("_time").alias("at"), F.col("_next").alias("until"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(tracked)])
        runs = runs.withColumn("_change", F.max_by(F.when(F.col("_first"), change), F.col("_first")).over(whole))
        met = ~is_new & F.col("_change.at").isNotNull() & reduce(and_, [F.col(c).isNotNull() for c in keys])
        equal = nulls_safe_equal([F.col(c) for c in tracked], [F.col(f"_change.v{i}") for i in range(len(tracked))])
        runs = runs.withColumns({"_met": met, "_equal": met & equal})
        runs = runs.withColumn("_known", F.max("_equal").over(whole)).filter(~(F.col("_first") & F.col("_known")))
        ended = F.when(F.col("_equal"), F.coalesce("_change.until", "_valid_to")).when(F.col("_met"), F.col("_change.at")).otherwise(F.col("_valid_to"))
        stays = ~F.col("_met") | (F.col("_equal") & F.col("_change.until").isNull())
    else:
        ended, stays = F.col("_valid_to"), F.lit(True)
    merged = runs.withColumns(
        {
            "_valid_from": F.when(is_new, F.col("_time")).otherwise(F.col("_valid_from")),
            "_valid_to": F.when(is_new, F.col("_next")).otherwise(ended),
            "_is_current": F.when(is_new, F.col("_next").isNull()).otherwise(stays),
            "_checksum": F.when(is_new, F.col("_ck")).otherwise(F.col("_checksum")),
        }
    ).select(*out_cols)
    return merged if history is None else history.unionByName(merged)


def merge_stats(
    target: DataFrame | None,
    batch: DataFrame,
    key_cols: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """What merging one batch (one row per key) into a history does, as one row.

    ``batch_keys``; ``inserted`` keys without a current version; ``updated``
    keys whose current versions all differ; ``unchanged`` keys with an equal
    current version; ``closed`` current versions that differ from their
    key's batch row; ``absent`` current keys not in the batch.
    """
    keys = list(key_cols)
    tracked = list(tracked)
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in tracked]).withColumn("_in_batch", F.lit(True))
    if target is None:
        return b.agg(
            F.count(F.lit(1)).alias("batch_keys"),
            F.count(F.lit(1)).alias("inserted"),
            F.lit(0).cast("bigint").alias("updated"),
            F.lit(0).cast("bigint").alias("unchanged"),
            F.lit(0).cast("bigint").alias("closed"),
            F.lit(0).cast("bigint").alias("absent"),
        )
    cur = target.filter(F.col("_is_current")).select(*keys, *tracked).withColumn("_has_cur", F.lit(True))
    j = cur.join(b, keys, "full_outer")
    both = F.col("_has_cur").isNotNull() & F.col("_in_batch").isNotNull()
    eq = both & nulls_safe_equal([F.col(c) for c in tracked], [F.col(f"_b_{c}") for c in tracked])
    per_key = j.groupBy(*keys).agg(
        F.max(F.col("_has_cur").isNotNull()).alias("has_cur"),
        F.max(F.col("_in_batch").isNotNull()).alias("in_batch"),
        F.max(eq).alias("any_equal"),
        F.count_if(both & ~eq).alias("differing"),
    )
    return per_key.agg(
        F.count_if(F.col("in_batch")).alias("batch_keys"),
        F.count_if(F.col("in_batch") & ~F.col("has_cur")).alias("inserted"),
        F.count_if(F.col("in_batch") & F.col("has_cur") & ~F.col("any_equal")).alias("updated"),
        F.count_if(F.col("in_batch") & F.col("any_equal")).alias("unchanged"),
        F.coalesce(F.sum("differing"), F.lit(0)).cast("bigint").alias("closed"),
        F.count_if(F.col("has_cur") & ~F.col("in_batch")).alias("absent"),
    )


def as_of(history: DataFrame, t: dt.datetime) -> DataFrame:
    """The versions valid at ``t``: ``_valid_from <= t`` and ``_valid_to`` NULL or after ``t``."""
    ts = F.lit(t).cast("timestamp_ntz")
    return history.filter((F.col("_valid_from") <= ts) & (F.col("_valid_to").isNull() | (F.col("_valid_to") > ts)))


def rollback(history: DataFrame, t: dt.datetime) -> DataFrame:
    """The history as it stood at ``t``: later versions dropped, those closed after ``t`` reopened."""
    ts = F.lit(t).cast("timestamp_ntz")
    reopen = F.col("_valid_to").isNull() | (F.col("_valid_to") > ts)
    return history.filter(F.col("_valid_from") <= ts).withColumns(
        {
            "_valid_to": F.when(reopen, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("_valid_to")),
            "_is_current": reopen,
        }
    )


def purge_history(history: DataFrame, t: dt.datetime, retain_hours: float) -> DataFrame:
    """Drop closed versions that ended before ``t - retain_hours``; keep every current one."""
    cutoff = F.lit(t - dt.timedelta(hours=retain_hours)).cast("timestamp_ntz")
    return history.filter(
        F.coalesce(F.col("_is_current"), F.lit(False)) | F.col("_valid_to").isNull() | (F.col("_valid_to") >= cutoff)
    )


def rebuild_history(states: DataFrame, key: str, time: str, tracked: Sequence[str], priority: Sequence[Column]) -> DataFrame:
    """A clean type-2 history from all known states of each key, in order of their own time.

    Per key and time the state that comes first in ``priority`` counts.  A
    state that repeats the tracked values before it opens no version.
    """
    first = Window.partitionBy(key, time).orderBy(*priority)
    in_order = Window.partitionBy(key).orderBy(time)
    single = states.withColumn("_place", F.row_number().over(first)).where("_place = 1").withColumn("_checksum", row_hash(list(tracked)))
    # hashes tell NULL from text, as the hashed JSON leaves NULL fields out
    changed = single.withColumn("_before", F.lag("_checksum").over(in_order)).where("_before is null or _before != _checksum")
    return changed.withColumns({"_valid_from": F.col(time), "_valid_to": F.lead(time).over(in_order)}).withColumn(
        "_is_current", F.col("_valid_to").isNull()
    ).drop("_place", "_before")


def version_audit(history: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Broken type-2 invariants per key, one row per (key, problem) with the rows involved.

    Problems: ``several_current``, ``no_current``, ``overlap`` (two intervals
    of the key intersect), ``open_not_current`` and ``closed_current``.
    Overlaps are found by a sweep in start order (the latest end so far and
    the next start), never by pairing rows.
    """
    keys = list(key_cols)
    far = F.lit(dt.datetime(9999, 12, 31)).cast("timestamp_ntz")
    end = F.coalesce(F.col("_valid_to"), far)
    nonempty = end > F.col("_valid_from")
    w = Window.partitionBy(*keys).orderBy(F.col("_valid_from").asc(), end.asc())
    swept = history.withColumns(
        {
            "_prev_end": F.max(F.when(nonempty, end)).over(w.rowsBetween(Window.unboundedPreceding, -1)),
            "_next_start": F.min(F.when(nonempty, F.col("_valid_from"))).over(w.rowsBetween(1, Window.unboundedFollowing)),
        }
    )
    cur = F.coalesce(F.col("_is_current"), F.lit(False))
    overlap = nonempty & ((F.col("_prev_end") > F.col("_valid_from")) | (F.col("_next_start") < end))
    per_key = swept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(cur).alias("_current"),
        F.count_if(F.coalesce(overlap, F.lit(False))).alias("_overlap"),
        F.count_if(F.col("_valid_to").isNull() & ~cur).alias("_open_not_current"),
        F.count_if(cur & F.col("_valid_to").isNotNull()).alias("_closed_current"),
    )
    problems = F.array(
        F.when(F.col("_current") > 1, F.struct(F.lit("several_current").alias("problem"), F.col("_current").alias("rows"))),
        F.when(F.col("_current") == 0, F.struct(F.lit("no_current").alias("problem"), F.col("_rows").alias("rows"))),
        F.when(F.col("_overlap") > 0, F.struct(F.lit("overlap").alias("problem"), F.col("_overlap").alias("rows"))),
        F.when(
            F.col("_open_not_current") > 0,
            F.struct(F.lit("open_not_current").alias("problem"), F.col("_open_not_current").alias("rows")),
        ),
        F.when(
            F.col("_closed_current") > 0,
            F.struct(F.lit("closed_current").alias("problem"), F.col("_closed_current").alias("rows")),
        ),
    )
    return (
        per_key.select(*keys, F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("_p"))
        .select(*keys, F.col("_p.problem").alias("problem"), F.col("_p.rows").cast("bigint").alias("rows"))
    )
