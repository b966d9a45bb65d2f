"""Data-quality checks compiled to Spark aggregates.

A suite is a list of checks, each ``{"expectation": name, "column": c, ...}``.
All value checks of a suite are evaluated in one scan (one ``agg`` with a
``count_if`` per check); uniqueness needs one grouped count per checked
column.  Only the counts - one number per check - reach the driver, where the
per-check rows are assembled.

Bounds are inclusive; value checks other than not-null skip NULLs; a check
on a missing column fails; unknown check names are rejected before any work.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.columns import DEFAULT_TS_FORMAT, parse_timestamp, timestamp_diff_seconds
from ledgerlake.operators.ranking import running_total

# Long expectation names accepted as aliases of the short ones.
EXPECTATION_ALIASES = {
    "expect_column_to_exist": "exists",
    "expect_column_values_to_not_be_null": "not_null",
    "expect_column_values_to_be_unique": "unique",
    "expect_column_values_to_be_between": "between",
    "expect_table_row_count_to_be_between": "row_count",
    "expect_column_proportion_of_unique_values_to_be_between": "unique_ratio",
    "expect_column_values_to_match_regex": "format",
}
EXPECTATIONS = {"exists", "not_null", "unique", "between", "row_count", "unique_ratio", "format", "predicate"}

RESULT_SCHEMA = (
    "check_no int, expectation string, column string, success boolean, element_count bigint, "
    "unexpected_count bigint, observed_value double, details string"
)


class QualityGateError(RuntimeError):
    """Raised by a gate after its report is written, when a check failed."""

    def __init__(self, message: str, results: DataFrame):
        super().__init__(message)
        self.results = results


def silver_suite(key: str = "id", time_col: str = "event_time", amount_col: str = "amount") -> list[dict]:
    """The eight-check silver suite: key present, filled, unique and nearly unique;
    time present and filled; amount within 0-1,000,000; 1-100,000,000 rows."""
    return [
        {"expectation": "exists", "column": key},
        {"expectation": "not_null", "column": key},
        {"expectation": "unique", "column": key},
        {"expectation": "exists", "column": time_col},
        {"expectation": "not_null", "column": time_col},
        {"expectation": "between", "column": amount_col, "min_value": 0, "max_value": 1_000_000},
        {"expectation": "row_count", "min_value": 1, "max_value": 100_000_000},
        {"expectation": "unique_ratio", "column": key, "min_value": 0.99},
    ]


def _name(check: dict) -> str:
    raw = check["expectation"]
    name = EXPECTATION_ALIASES.get(raw, raw)
    if name not in EXPECTATIONS:
        raise ValueError(f"unknown expectation {raw!r}")
    return name


def full_match(c: Column, pattern: str) -> Column:
    """True when ``pattern`` matches the whole value (a final newline does not count as the end)."""
    return c.rlike(rf"\A(?:{pattern})\z")


def _bounds(c: Column, lo, hi) -> Column:
    out = F.lit(False)
    if lo is not None:
        out = out | (c < F.lit(lo))
    if hi is not None:
        out = out | (c > F.lit(hi))
    return c.isNotNull() & out


def value_counts_summary(df: DataFrame, column: str) -> dict:
    """Non-NULL count, distinct values and rows whose value repeats, from one grouped count."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    present = F.col(column).isNotNull()
    row = counts.agg(
        F.coalesce(F.sum(F.when(present, F.col("_n"))), F.lit(0)).cast("bigint").alias("nonnull"),
        F.count_if(present).alias("distinct"),
        F.coalesce(F.sum(F.when(present & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).cast("bigint").alias("repeated"),
    ).first()
    return {"nonnull": row["nonnull"], "distinct": row["distinct"], "repeated": row["repeated"]}


def validate(df: DataFrame, checks: Sequence[dict]) -> DataFrame:
    """Run ``checks`` on ``df``; one row per check in order.

    Columns: ``check_no``, ``expectation``, ``column``, ``success``,
    ``element_count`` (rows), ``unexpected_count`` (NULLs, repeated rows or
    out-of-bound / non-matching values; else NULL), ``observed_value`` (row
    count or distinct ratio; else NULL) and ``details`` (JSON of the check).
    """
    names = [_name(c) for c in checks]
    present_cols = set(df.columns)
    aggs = {"_rows": F.count(F.lit(1))}
    for i, (name, chk) in enumerate(zip(names, checks)):
        if name == "predicate":
            # any SQL condition; a NULL result counts as unexpected
            aggs[f"_c{i}"] = F.count_if(~F.coalesce(F.expr(chk["expr"]), F.lit(False)))
            continue
        col = chk.get("column")
        if col is None or col not in present_cols:
            continue
        c = F.col(f"`{col}`")
        if name == "not_null":
            aggs[f"_c{i}"] = F.count_if(c.isNull())
        elif name == "between":
            aggs[f"_c{i}"] = F.count_if(_bounds(c, chk.get("min_value"), chk.get("max_value")))
            aggs[f"_nn{i}"] = F.count(c)
        elif name == "format":
            aggs[f"_c{i}"] = F.count_if(c.isNotNull() & ~full_match(c, chk["regex"]))
            aggs[f"_nn{i}"] = F.count(c)
    got = df.agg(*[v.alias(k) for k, v in aggs.items()]).first().asDict()
    rows_n = got["_rows"]
    vc_cache: dict[str, dict] = {}

    def vc(col):
        if col not in vc_cache:
            vc_cache[col] = value_counts_summary(df, col)
        return vc_cache[col]

    out = []
    for i, (name, chk) in enumerate(zip(names, checks)):
        col = chk.get("column")
        present = col is None or col in present_cols
        unexpected = None
        observed = None
        success = False
        mostly = chk.get("mostly")
        if name == "row_count":
            observed = float(rows_n)
            lo, hi = chk.get("min_value"), chk.get("max_value")
            success = (lo is None or rows_n >= lo) and (hi is None or rows_n <= hi)
        elif not present:
            success = False
        elif name == "exists":
            success = True
        elif name == "not_null":
            unexpected = got[f"_c{i}"]
            if mostly is None:
                success = unexpected == 0
            else:
                success = rows_n == 0 or (rows_n - unexpected) / rows_n >= mostly
        elif name in ("between", "format"):
            unexpected = got[f"_c{i}"]
            nn = got[f"_nn{i}"]
            success = unexpected == 0 if mostly is None else (nn == 0 or (nn - unexpected) / nn >= mostly)
        elif name == "predicate":
            unexpected = got[f"_c{i}"]
            success = unexpected == 0 if mostly is None else (rows_n == 0 or (rows_n - unexpected) / rows_n >= mostly)
        elif name == "unique":
            unexpected = vc(col)["repeated"]
            success = unexpected == 0
        elif name == "unique_ratio":
            s = vc(col)
            observed = s["distinct"] / s["nonnull"] if s["nonnull"] else None
            lo, hi = chk.get("min_value"), chk.get("max_value")
            success = observed is not None and (lo is None or observed >= lo) and (hi is None or observed <= hi)
        detail = {"expectation": name, "kwargs": {k: v for k, v in chk.items() if k != "expectation"}, "success": success,
                  "element_count": rows_n, "unexpected_count": unexpected, "observed_value": observed}
        out.append((i + 1, name, col, bool(success), rows_n, unexpected, observed, json.dumps(detail, sort_keys=True)))
    return df.sparkSession.createDataFrame(out, RESULT_SCHEMA)


def suite_report(results: DataFrame, table_name: str, run_time: dt.datetime | None = None) -> DataFrame:
    """One summary row of a suite run, with every check's details as a JSON array in check order."""
    ts = (run_time or dt.datetime.now(dt.timezone.utc)).isoformat()
    return results.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(ts).alias("run_timestamp"),
        F.coalesce(F.max("element_count"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("success")).alias("checks_passed"),
        F.count_if(~F.col("success")).alias("checks_failed"),
        F.coalesce(
            F.try_divide(F.count_if(F.col("success")).cast("double"), F.count(F.lit(1)).cast("double")), F.lit(0.0)
        ).alias("pass_rate"),
        F.concat(
            F.lit("["),
            F.concat_ws(",", F.transform(F.array_sort(F.collect_list(F.struct("check_no", "details"))), lambda x: x["details"])),
            F.lit("]"),
        ).alias("details"),
    )


# -- single-purpose checks ---------------------------------------------------------


def not_null_report(df: DataFrame, mostly: float = 0.99) -> DataFrame:
    """Per column in table order: rows, NULLs, non-NULL share and whether it reaches ``mostly``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ]
    frac = F.try_divide((F.col("element_count") - F.col("null_count")).cast("double"), F.col("element_count").cast("double"))
    return (
        wide.select(F.col("_rows").alias("element_count"), F.explode(F.array(*entries)).alias("e"))
        .select("e.pos", "e.column", "element_count", F.col("e.null_count").cast("bigint").alias("null_count"))
        .withColumn("non_null_fraction", frac)
        .withColumn("success", F.coalesce(F.col("non_null_fraction") >= F.lit(mostly), F.lit(False)))
        .orderBy("pos")
        .drop("pos")
    )


def _unexpected_row(element: Column, nonnull: Column, unexpected: Column) -> list[Column]:
    return [
        element.cast("bigint").alias("element_count"),
        nonnull.cast("bigint").alias("nonnull_count"),
        unexpected.cast("bigint").alias("unexpected_count"),
        F.try_divide(F.lit(100.0) * unexpected.cast("double"), nonnull.cast("double")).alias("unexpected_percent"),
        (unexpected == 0).alias("success"),
    ]


def range_report(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Inclusive bounds on one column; NULLs skipped."""
    c = F.col(column)
    return df.agg(*_unexpected_row(F.count(F.lit(1)), F.count(c), F.count_if(_bounds(c, min_value, max_value))))


def format_report(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Values of ``column`` must match ``pattern`` in full; NULLs skipped."""
    c = F.col(column)
    return df.agg(*_unexpected_row(F.count(F.lit(1)), F.count(c), F.count_if(c.isNotNull() & ~full_match(c, pattern))))


def uniqueness_report(df: DataFrame, column: str) -> DataFrame:
    """Every row of a repeated non-NULL value is unexpected."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    present = F.col(column).isNotNull()
    return counts.agg(
        *_unexpected_row(
            F.coalesce(F.sum("_n"), F.lit(0)),
            F.coalesce(F.sum(F.when(present, F.col("_n"))), F.lit(0)),
            F.coalesce(F.sum(F.when(present & (F.col("_n") > 1), F.col("_n"))), F.lit(0)),
        )
    )


def unique_ratio_report(df: DataFrame, column: str, min_value: float = 0.99, max_value: float | None = None) -> DataFrame:
    """Distinct non-NULL values over non-NULL values, against ``min_value``."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    present = F.col(column).isNotNull()
    summary = counts.agg(
        F.coalesce(F.sum(F.when(present, F.col("_n"))), F.lit(0)).cast("bigint").alias("nonnull_count"),
        F.count_if(present).cast("bigint").alias("distinct_count"),
    )
    ratio = F.try_divide(F.col("distinct_count").cast("double"), F.col("nonnull_count").cast("double"))
    ok = ratio >= F.lit(min_value)
    if max_value is not None:
        ok = ok & (ratio <= F.lit(max_value))
    return summary.withColumn("ratio", ratio).withColumn("success", F.coalesce(ok, F.lit(False)))


def row_count_report(tables: Sequence[tuple[str, DataFrame]], min_value: int = 1, max_value: int = 100_000_000) -> DataFrame:
    """Per table: all rows including repeats, and whether they lie within the bounds."""
    parts = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")) for name, df in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("success", F.col("row_count").between(min_value, max_value))


def column_exists_report(spark: SparkSession, df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """One row per expected column: present under exactly that name.  Reads no rows."""
    have = set(df.columns)
    return spark.createDataFrame(
        [(i + 1, c, c in have) for i, c in enumerate(expected)], "check_no int, column string, success boolean"
    )


def id_format_report(checks: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Per (table, column): non-NULL values and those not matching the id pattern in full."""
    parts = []
    for table, df, column, pattern in checks:
        c = F.col(column)
        parts.append(
            df.agg(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column"),
                F.count(c).cast("bigint").alias("nonnull_count"),
                F.count_if(c.isNotNull() & ~full_match(c, pattern)).cast("bigint").alias("unexpected_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("success", F.col("unexpected_count") == 0)


# -- schema contracts -----------------------------------------------------------------


@dataclass(frozen=True)
class ColumnContract:
    name: str
    type: str


def _conversion_failures(c: Column, actual: T.DataType, expected: str, ts_format: str) -> Column:
    if expected in ("timestamp_ntz", "timestamp") and isinstance(actual, T.StringType):
        converted = parse_timestamp(c, ts_format)
    else:
        converted = c.try_cast(expected)
    return F.count_if(c.isNotNull() & converted.isNull())


def schema_contract_report(
    df: DataFrame, contract: Sequence[ColumnContract], ts_format: str = DEFAULT_TS_FORMAT
) -> DataFrame:
    """Per contract column, sorted by name: expected and actual type, presence,
    type match and how many non-NULL values fail to convert (NULL when absent)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    ordered = sorted(contract, key=lambda cc: cc.name)
    aggs = []
    for i, cc in enumerate(ordered):
        if cc.name in fields:
            aggs.append(_conversion_failures(F.col(f"`{cc.name}`"), fields[cc.name], cc.type, ts_format).alias(f"_f{i}"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"_f{i}"))
    wide = df.agg(*aggs)
    entries = []
    for i, cc in enumerate(ordered):
        actual = fields[cc.name].simpleString() if cc.name in fields else None
        entries.append(
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(cc.name).alias("column"),
                F.lit(cc.type).alias("expected_type"),
                F.lit(actual).cast("string").alias("actual_type"),
                F.lit(cc.name in fields).alias("present"),
                F.lit(actual == cc.type).alias("type_ok"),
                F.col(f"_f{i}").cast("bigint").alias("cast_failures"),
            )
        )
    return (
        wide.select(F.explode(F.array(*entries)).alias("e"))
        .select("e.*")
        .orderBy("pos")
        .drop("pos")
    )


# -- freshness ------------------------------------------------------------------------


def freshness_report(
    checks: Sequence[tuple[str, DataFrame, str]], as_of: dt.datetime, max_lag_minutes: int = 60
) -> DataFrame:
    """Per (table, column): newest value, its lag behind ``as_of`` in minutes, and freshness.

    The lag is computed in Spark on zone-less times; a future time has a
    negative lag and passes; a column without values is not fresh.
    """
    parts = []
    for table, df, col in checks:
        parts.append(
            df.agg(F.max(F.col(col).cast("timestamp_ntz")).alias("newest")).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("ts_column"), "newest"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    lag = timestamp_diff_seconds(F.col("newest"), F.lit(as_of).cast("timestamp_ntz")) / F.lit(60.0)
    return out.select(
        "table_name",
        "ts_column",
        "newest",
        lag.alias("lag_minutes"),
        F.lit(max_lag_minutes).cast("int").alias("max_lag_minutes"),
        F.coalesce(lag <= F.lit(float(max_lag_minutes)), F.lit(False)).alias("is_fresh"),
    )


# -- profiling ------------------------------------------------------------------------


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def exact_percentiles(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float]) -> dict[str, list]:
    """Per column, the smallest value ``v`` with at least ``q`` of its non-NULL values ``<= v``.

    All columns are ranked in one pass: values are unpivoted to
    ``(column, value)``, counted, and ranked by one distributed running
    total; each column's ranks start after the previous column's, and each
    quantile picks the first value whose rank reaches ``ceil(q * n)``.
    No task holds more than one range of values.
    """
    import math

    if not columns:
        return {}
    kinds = {}
    for c in columns:
        t = df.schema[c].dataType
        kinds[c] = "l" if isinstance(t, T.IntegralType) else "d" if isinstance(t, (T.FloatType, T.DoubleType)) else "m"
    parts = []
    for c in columns:
        x = F.col(f"`{c}`")
        parts.append(
            df.filter(x.isNotNull()).select(
                F.lit(c).alias("_name"),
                (x.cast("bigint") if kinds[c] == "l" else F.lit(None).cast("bigint")).alias("_lv"),
                (x.cast("double") if kinds[c] == "d" else F.lit(None).cast("double")).alias("_dv"),
                (x.cast("decimal(38,18)") if kinds[c] == "m" else F.lit(None).cast("decimal(38,18)")).alias("_mv"),
            )
        )
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    counts = values.groupBy("_name", "_lv", "_dv", "_mv").agg(F.count(F.lit(1)).alias("_vn"))
    order = [F.col("_name").asc(), F.col("_lv").asc(), F.col("_dv").asc(), F.col("_mv").asc()]
    cum = running_total(counts, order, F.col("_vn"), "_vcum")
    per_name = {
        r["_name"]: (r["start"], r["n"])
        for r in cum.groupBy("_name").agg(F.min(F.col("_vcum") - F.col("_vn")).alias("start"), F.sum("_vn").alias("n")).collect()
    }
    picks = []
    for c in columns:
        if c not in per_name:
            continue
        start, n = per_name[c]
        for i, q in enumerate(quantiles):
            k = start + max(1, math.ceil(q * n - 1e-12))
            value = {"l": "_lv", "d": "_dv", "m": "_mv"}[kinds[c]]
            picks.append(F.min(F.when((F.col("_name") == c) & (F.col("_vcum") >= F.lit(k)), F.col(value))).alias(f"{c}__{i}"))
    row = cum.agg(*picks).first() if picks else None
    out = {}
    for c in columns:
        out[c] = [row[f"{c}__{i}"] if row is not None and c in per_name else None for i in range(len(quantiles))]
    return out


def profile(df: DataFrame, table_name: str, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One wide row: ``table``, then per numeric column count, NULLs, min, max, mean,
    sample deviation and the 50th and 95th percentiles.

    ``exact`` ranks distinct values for exact percentiles; otherwise
    ``percentile_approx`` answers within ``1/accuracy`` of the rank.
    """
    cols = numeric_columns(df)
    aggs = [F.lit(table_name).alias("table")]
    for c in cols:
        x = F.col(f"`{c}`")
        aggs += [
            F.count(x).alias(f"{c}_count"),
            F.count_if(x.isNull()).alias(f"{c}_nulls"),
            F.min(x).alias(f"{c}_min"),
            F.max(x).alias(f"{c}_max"),
            F.avg(x.cast("double")).alias(f"{c}_mean"),
            F.stddev_samp(x.cast("double")).alias(f"{c}_stddev"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(x, [0.5, 0.95], accuracy).alias(f"_{c}_pq"))
    wide = df.agg(*aggs)
    selected = [F.col("table")]
    exact_values = exact_percentiles(df, cols, [0.5, 0.95]) if exact else {}
    for c in cols:
        dtype = df.schema[c].dataType
        selected += [F.col(f"{c}_{s}") for s in ("count", "nulls", "min", "max", "mean", "stddev")]
        if exact:
            p50, p95 = exact_values[c]
            selected += [F.lit(p50).cast(dtype).alias(f"{c}_p50"), F.lit(p95).cast(dtype).alias(f"{c}_p95")]
        else:
            selected += [
                F.col(f"_{c}_pq")[0].cast(dtype).alias(f"{c}_p50"),
                F.col(f"_{c}_pq")[1].cast(dtype).alias(f"{c}_p95"),
            ]
    return wide.select(*selected)
