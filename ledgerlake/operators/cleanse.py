"""Row-level cleansing: validation rules, type standardisation and key filters.

These are narrow transformations (no shuffle); each returns a new DataFrame
and composes with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.columns import (
    DEFAULT_TS_FORMAT,
    normalize_email,
    parse_timestamp,
    rule_failures,
    to_money,
)

Rule = tuple[str, str]

# The three validation rules of event ingestion, as (name, SQL predicate).
EVENT_RULES: list[Rule] = [
    ("id", "id IS NOT NULL AND id <> ''"),
    ("event_time", "event_time IS NOT NULL"),
    ("amount", "amount >= 0"),
]

# The same rules for bronze transactions.
TRANSACTION_RULES: list[Rule] = [
    ("transaction_id", "transaction_id IS NOT NULL AND transaction_id <> ''"),
    ("transaction_date", "transaction_date IS NOT NULL"),
    ("amount", "amount >= 0"),
]


def flag_quarantine(
    df: DataFrame,
    rules: Iterable[Rule] | None,
    corrupt_col: str | None = None,
    flag_col: str = "_quarantined",
    reason_col: str = "_quarantine_reason",
) -> DataFrame:
    """Add ``_quarantined`` and ``_quarantine_reason`` to every row.

    A row is quarantined when any rule fails (a NULL result fails) or, when
    ``corrupt_col`` is given, when that column is set.  The reason lists the
    failed rule names in rule order, then ``corrupt``, joined by ``,``; it is
    NULL for valid rows.  No row is lost: valid plus quarantined is the input.
    """
    failed = rule_failures(list(rules or []))
    if corrupt_col is not None:
        failed = F.when(
            F.col(corrupt_col).isNotNull(), F.concat(failed, F.array(F.lit("corrupt")))
        ).otherwise(failed)
    return (
        df.withColumn("_failed_rules", failed)
        .withColumn(flag_col, F.size("_failed_rules") > 0)
        .withColumn(reason_col, F.when(F.col(flag_col), F.concat_ws(",", "_failed_rules")))
        .drop("_failed_rules")
    )


def split_quarantine(
    df: DataFrame,
    rules: Iterable[Rule] | None,
    corrupt_col: str | None = None,
    quarantine_time=None,
) -> tuple[DataFrame, DataFrame]:
    """Return ``(valid, quarantined)``; quarantined rows carry reason and time."""
    flagged = flag_quarantine(df, rules, corrupt_col)
    valid = flagged.filter(~F.col("_quarantined")).drop("_quarantined", "_quarantine_reason")
    qtime = quarantine_time if quarantine_time is not None else F.current_timestamp().cast("timestamp_ntz")
    quarantined = flagged.filter(F.col("_quarantined")).drop("_quarantined").withColumn("_quarantine_timestamp", qtime)
    return valid, quarantined


def standardize_types(
    df: DataFrame,
    timestamp_cols: Sequence[str] | None = None,
    money_cols: Sequence[str] | None = None,
    email_cols: Sequence[str] | None = None,
    ts_format: str = DEFAULT_TS_FORMAT,
) -> DataFrame:
    """Retype columns by name rules, or by the explicit lists given.

    * string columns whose lower-cased name contains ``date`` become
      ``timestamp_ntz`` read as ``ts_format``; other forms become NULL;
    * columns whose name contains ``amount`` or ``value`` become
      ``decimal(18,2)``, rounded half up; values that do not fit become NULL;
    * columns whose name contains ``email`` are trimmed of spaces and
      lower-cased.

    Column order is kept.  No value raises an error.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    lower = {name: name.lower() for name in fields}
    if timestamp_cols is None:
        timestamp_cols = [n for n in fields if "date" in lower[n] and isinstance(fields[n], T.StringType)]
    if money_cols is None:
        money_cols = [n for n in fields if "amount" in lower[n] or "value" in lower[n]]
    if email_cols is None:
        email_cols = [n for n in fields if "email" in lower[n]]
    changes = {}
    for n in timestamp_cols:
        changes[n] = parse_timestamp(n, ts_format) if isinstance(fields[n], T.StringType) else F.col(n).cast("timestamp_ntz")
    for n in money_cols:
        changes[n] = to_money(n)
    for n in email_cols:
        changes[n] = normalize_email(n)
    return df.withColumns(changes) if changes else df


def normalize_emails(df: DataFrame) -> DataFrame:
    """Trim spaces from, and lower-case, every column whose name contains ``email``."""
    cols = [f.name for f in df.schema.fields if "email" in f.name.lower()]
    return df.withColumns({c: normalize_email(c) for c in cols}) if cols else df


def require_keys(df: DataFrame, key_cols: Sequence[str], ts_col: str | None = "_ingestion_timestamp") -> DataFrame:
    """Keep rows whose keys are all non-NULL (and non-empty text) and whose time is set.

    Emptiness is tested on string keys only, so integer keys never raise.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for k in key_cols:
        cond = cond & F.col(k).isNotNull()
        if isinstance(fields[k], T.StringType):
            cond = cond & (F.col(k) != F.lit(""))
    if ts_col is not None:
        cond = cond & F.col(ts_col).isNotNull()
    return df.filter(cond)


def current_rows(df: DataFrame, flag_col: str = "_is_current") -> DataFrame:
    """Open versions of a type-2 history: the start of every mart and of training."""
    return df.filter(F.col(flag_col))
