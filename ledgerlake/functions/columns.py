"""Column expressions: parsing, money, e-mail, content hashes, lineage and rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.  Every parser is a ``try_`` form:
under ANSI mode a malformed value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts of the source systems.
DEFAULT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
DEFAULT_DATE_FORMAT = "yyyy-MM-dd"

# JSON rendering used for content hashes: timestamps to the microsecond and in
# UTC, so that a one-microsecond change is seen and the session zone does not
# matter; NULL fields are left out, so adding an all-NULL column keeps hashes.
_HASH_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, fmt: str = DEFAULT_TS_FORMAT) -> Column:
    """Text in ``fmt`` to ``timestamp_ntz``; any other form gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz")


def parse_date(c: str | Column, fmt: str = DEFAULT_DATE_FORMAT) -> Column:
    """Text in ``fmt`` to ``date``; any other form gives NULL."""
    return F.call_function("try_to_date", _col(c), F.lit(fmt))


def to_money(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Any number or numeric text to ``decimal(18,2)``, rounded half up.

    Values that do not fit, and text that is not a number, become NULL.
    """
    return _col(c).try_cast(f"decimal({precision},{scale})")


def normalize_email(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces, then lower-case.

    Tabs, no-break spaces and inner spaces are kept: they are data errors a
    conformity check should still see.
    """
    return F.lower(F.trim(_col(c)))


def row_hash(cols: Sequence[str | Column], bits: int = 256) -> Column:
    """Lower-case hex SHA-2 of the JSON rendering of ``cols``.

    Equal values give equal hashes; a NULL against a value, or any other
    difference, gives a different one.  NULL fields are omitted from the text,
    so a newly added column that is NULL everywhere leaves hashes unchanged.
    """
    return F.sha2(F.to_json(F.struct(*[_col(c) for c in cols]), _HASH_JSON_OPTIONS), bits)


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL or empty text, else the value."""
    col = _col(c)
    return F.when(col == F.lit(""), F.lit(None)).otherwise(col)


def lineage_columns(
    source_name: str,
    ingestion_time: Column | None = None,
    file_col: Column | None = None,
) -> dict[str, Column]:
    """Bronze lineage: ingestion time and date, source file and source name.

    ``ingestion_time`` defaults to the current timestamp, which a streaming
    query fixes per micro-batch; tests inject a literal.
    """
    ts = ingestion_time if ingestion_time is not None else F.current_timestamp().cast("timestamp_ntz")
    return {
        "_ingestion_timestamp": ts,
        "_source_file": file_col if file_col is not None else F.col("_metadata.file_path"),
        "_source_name": F.lit(source_name),
        "_ingestion_date": ts.cast("date"),
    }


def rule_failures(rules: Iterable[tuple[str, str | Column]]) -> Column:
    """Array of the names of failed rules, in rule order.

    A rule is a ``(name, predicate)`` pair; the predicate is SQL text or a
    Column.  A predicate that evaluates to NULL fails.
    """
    checks = []
    for name, pred in rules:
        p = F.expr(pred) if isinstance(pred, str) else pred
        checks.append(F.when(F.coalesce(p, F.lit(False)), F.lit(None).cast("string")).otherwise(F.lit(name)))
    if not checks:
        return F.array().cast("array<string>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def timestamp_diff_seconds(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(1_000_000.0)


def nulls_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, NULL counting as equal to NULL."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond
