"""Joining events to the past of their own key: point-in-time values and sliding windows.

A window or join per key puts all rows of a key into one task, and a customer
with a tenth of all purchases would hold up the job.  Here the rows are
sorted once over all keys by (key, time) and cut into ranges of even size,
wherever a key begins or ends.  What a row needs from earlier rows comes from
running values, which pass from range to range in one small row each.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import running_max_before, running_totals


def value_changes(history: DataFrame, key: str, value: str, start: str = "_valid_from", end: str = "_valid_to") -> DataFrame:
    """``key, since, value``: the value valid from each moment at which a version starts or ends.

    Of several versions valid at a moment the one that started last counts; the
    value is NULL where none is.  Versions may overlap or leave gaps.
    """
    versions = history.select(F.col(key).alias("_key"), F.col(value).alias("_value"), F.col(start).alias("_from"), F.col(end).alias("_to"))
    moments = history.select(key, F.explode(F.array(start, end)).alias("since")).where(F.col("since").isNotNull()).distinct()
    valid = (F.col("_key") == F.col(key)) & (F.col("_from") <= F.col("since")) & (F.col("_to").isNull() | (F.col("_to") > F.col("since")))
    latest = F.max(F.when(F.col("_from").isNotNull(), F.struct("_from", "_value")))
    return moments.join(versions, valid, "left").groupBy(key, "since").agg(latest.alias("_latest")).select(key, "since", F.col("_latest._value").alias(value))


def value_at(events: DataFrame, changes: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Add to each event the value its key had at its time, from ``changes`` (``key, since, value``).

    A change counts from its own moment on.  Events before the key's first
    change, of unknown keys, or without key or time get NULL.  Every event is
    returned exactly once.
    """
    dated = F.col(key).isNotNull() & F.col(time).isNotNull()
    rows = events.where(dated).select(
        F.struct(F.col(key).alias("key"), F.col(time).alias("at"), F.lit(1).alias("event")).alias("_place"),
        F.struct(*events.columns).alias("_event"),
    )
    known = changes.where(F.col(key).isNotNull()).select(
        F.struct(F.col(key).alias("key"), F.col("since").alias("at"), F.lit(0).alias("event")).alias("_place"),
        F.struct(F.col(key).alias("key"), F.col("since").alias("at"), F.col(value).alias("value")).alias("_change"),
    )
    ordered = running_max_before(known.unionByName(rows, allowMissingColumns=True), "_place", "_change", "_last").where(F.col("_event").isNotNull())
    valued = ordered.select("_event.*", F.when(F.col("_last.key") == F.col("_place.key"), F.col("_last.value")).alias(value))
    undated = events.where(~dated).withColumn(value, F.lit(None).cast(changes.schema[value].dataType))
    return valued.unionByName(undated)


def earlier_totals(
    events: DataFrame, event_id: str, key: str, time: str, windows: Mapping[str, str], measures: Mapping[str, Column]
) -> DataFrame:
    """Totals over each event's earlier events of the same key, for several windows before it.

    ``windows`` names lengths as intervals (``{"24h": "INTERVAL 24 HOURS"}``).
    An earlier event counts if its time is before the event's and at most the
    length away; equal times don't count.  Returns the events that have key
    and time, with one column ``<measure>_<window>`` for each pair.

    A window's total is the running total before the event less the running
    total before the window's start, so the cost doesn't depend on how many
    events a window holds.
    """
    dated = events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    marks = [F.struct(F.lit("").alias("mark"), F.col(time).alias("at"))]
    marks += [F.struct(F.lit(name).alias("mark"), (F.col(time) - F.expr(length)).alias("at")) for name, length in windows.items()]
    amounts = {f"_add_{m}": amount for m, amount in measures.items()}
    # a mark comes before the events of the same moment, so its running total holds earlier ones only
    asked = dated.select(F.col(event_id), F.struct(*events.columns).alias("_event"), F.col(key).alias("_key"), F.explode(F.array(*marks)).alias("_m"))
    asked = asked.select(event_id, F.when(F.col("_m.mark") == "", F.col("_event")).alias("_event"), "_key", F.col("_m.at").alias("_at"), F.col("_m.mark").alias("_mark"))
    happened = dated.select(F.col(key).alias("_key"), F.col(time).alias("_at"), *[a.alias(n) for n, a in amounts.items()])
    rows = asked.unionByName(happened, allowMissingColumns=True)
    place = [F.col("_key"), F.col("_at"), F.col("_mark").isNull(), F.col(event_id)]
    totals = running_totals(rows, place, {f"_upto_{m}": F.coalesce(F.col(f"_add_{m}"), F.lit(0)) for m in measures}).where(F.col("_mark").isNotNull())
    upto = {(m, w): F.max(F.when(F.col("_mark") == w, F.col(f"_upto_{m}"))) for m in measures for w in ("", *windows)}
    differences = [(upto[m, ""] - upto[m, w]).alias(f"{m}_{w}") for m in measures for w in windows]
    return totals.groupBy(event_id).agg(F.max_by("_event", F.col("_mark") == "").alias("_event"), *differences).select("_event.*", *[f"{m}_{w}" for m in measures for w in windows])
