"""Column expressions shared by every layer."""

from ledgerlake.functions.columns import (
    DEFAULT_TS_FORMAT,
    DEFAULT_DATE_FORMAT,
    parse_timestamp,
    parse_date,
    to_money,
    normalize_email,
    row_hash,
    blank_to_null,
    lineage_columns,
    rule_failures,
    timestamp_diff_seconds,
    nulls_safe_equal,
)

__all__ = [
    "DEFAULT_TS_FORMAT",
    "DEFAULT_DATE_FORMAT",
    "parse_timestamp",
    "parse_date",
    "to_money",
    "normalize_email",
    "row_hash",
    "blank_to_null",
    "lineage_columns",
    "rule_failures",
    "timestamp_diff_seconds",
    "nulls_safe_equal",
]
