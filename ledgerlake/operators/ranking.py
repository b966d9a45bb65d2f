"""Exact global ranks and running totals without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.
Here the rows are range-partitioned on the full sort key instead, so each task
holds one contiguous slice of the order.  A tiny table of per-slice totals
(one row per partition) gives each slice its offset, and the running total
inside a slice is a window partitioned by slice.  The range boundaries come
from sampling, so the partitioned rows are checkpointed to shared storage
before the totals are taken: the offsets and the rows then always agree, even
if executors are lost and tasks rerun.

The sort key must be a total order (add a unique tie-break column), or rows
that tie would get an arbitrary order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_range_slice"
_W = "_range_weight"


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    weights: Mapping[str, Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``weights``: its sum over all rows up to and including this one."""
    held = {name: f"{_W}_{i}" for i, name in enumerate(weights)}
    weighted = df.withColumns({held[name]: weight for name, weight in weights.items()})
    # without a fixed count, adaptive execution merges neighbouring ranges to a sensible size;
    # merged partitions stay in key order, so partition ids still follow the sort
    ranged = weighted.repartitionByRange(partitions, *order) if partitions else weighted.repartitionByRange(*order)
    sliced = ranged.withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    totals = sliced.groupBy(_PID).agg(*[F.sum(w).alias(w) for w in held.values()])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *[F.coalesce(F.sum(w).over(before), F.lit(0)).alias(f"{w}_offset") for w in held.values()])
    inside = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced.withColumns({f"{w}_inside": F.sum(w).over(inside) for w in held.values()})
        # one row per range partition: a bounded broadcast
        .join(F.broadcast(offsets), _PID)
        .withColumns({name: F.col(f"{w}_offset") + F.col(f"{w}_inside") for name, w in held.items()})
        .drop(_PID, *[w + end for w in held.values() for end in ("", "_offset", "_inside")])
    )


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    weight: Column | None = None,
    out: str = "_running_total",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows up to and including this one.

    With no weight each row counts one, so ``out`` is the 1-based rank.
    """
    return running_totals(df, order, {out: weight if weight is not None else F.lit(1).cast("bigint")}, partitions)


def running_max_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = the greatest ``value`` of all rows before this one in ``order`` (null for the first)."""
    sliced = df.repartitionByRange(order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(_PID).agg(F.max(value).alias("_slice_max"))
    earlier = slices.select(_PID, F.max("_slice_max").over(before.orderBy(_PID)).alias("_earlier_max"))
    inside = F.max(value).over(Window.partitionBy(_PID).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    # one row per range partition: a bounded broadcast
    joined = sliced.withColumn("_inside_max", inside).join(F.broadcast(earlier), _PID)
    return joined.withColumn(out, F.greatest("_inside_max", "_earlier_max")).drop(_PID, "_inside_max", "_earlier_max")


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "_rank", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (a total order)."""
    return running_total(df, order, None, out, partitions)


def tile_of_rank(rank: Column, n: Column, tiles: int = 4) -> Column:
    """Tile 1..``tiles`` of a 1-based rank among ``n`` rows, as ``ntile`` does.

    Tile sizes differ by at most one and earlier tiles are the larger: with
    ``b = n div tiles`` and ``m = n mod tiles`` the first ``m`` tiles hold
    ``b + 1`` rows and the rest ``b``.
    """
    b = F.floor(n / F.lit(tiles)).cast("bigint")
    m = (n - b * F.lit(tiles)).cast("bigint")
    big = m * (b + F.lit(1))
    first = F.floor((rank - F.lit(1)) / (b + F.lit(1))) + F.lit(1)
    rest = m + F.floor((rank - big - F.lit(1)) / F.greatest(b, F.lit(1))) + F.lit(1)
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def ntile_global(
    df: DataFrame,
    order: Sequence[Column],
    out: str,
    tiles: int = 4,
    partitions: int | None = None,
    n: int | None = None,
) -> DataFrame:
    """Add ``out`` = tile of each row over the whole DataFrame in ``order``.

    Equals ``ntile(tiles) OVER (ORDER BY order)`` without gathering rows into
    one task.  Only the row count ``n``, a single number, reaches the driver.
    """
    ranked = global_rank(df, order, "_tile_rank", partitions)
    if n is None:
        n = ranked.count()
    return ranked.withColumn(out, tile_of_rank(F.col("_tile_rank"), F.lit(n).cast("bigint"), tiles)).drop("_tile_rank")
