"""Column-level helpers: text cleaning, calendar attributes and money."""

from ledgerlake.functions.calendar import CALENDAR_COLUMNS, calendar_attributes, month_end, null_attributes
from ledgerlake.functions.text import (
    MISSING_TOKENS,
    STRIP_CHARS,
    capitalize,
    flatten_lines,
    normalize_missing,
    null_if_missing,
    round_money,
    sql_quote,
    strip,
    title_case,
)

__all__ = [
    "CALENDAR_COLUMNS",
    "MISSING_TOKENS",
    "STRIP_CHARS",
    "calendar_attributes",
    "capitalize",
    "flatten_lines",
    "month_end",
    "normalize_missing",
    "null_attributes",
    "null_if_missing",
    "round_money",
    "sql_quote",
    "strip",
    "title_case",
]
