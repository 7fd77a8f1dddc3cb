"""Lenient typing of text fields that arrive inside JSON payloads."""

from pyspark.sql import Column, functions as F

# ISO-8601 date-time with 'T' or space, optional fraction to microseconds
# and an optional 'Z'; read as UTC.
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"
_INTEGER = r"^-?\d+$"
_NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_time(text: Column | str) -> Column:
    """Timestamp from ISO text, NULL for any other form or impossible dates."""
    s = _c(text)
    normalised = F.regexp_replace(F.regexp_replace(s, "T", " "), "Z$", "")
    parsed = F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))
    return F.when(s.rlike(_ISO_TIME), parsed)


def whole_number(text: Column | str) -> Column:
    """bigint from digit text (a JSON number arrives as its digits)."""
    s = _c(text)
    return F.when(s.rlike(_INTEGER), s.try_cast("bigint"))


def numeric_text(text: Column | str) -> Column:
    """double from a number or numeric text; anything else is NULL."""
    s = _c(text)
    return F.when(s.rlike(_NUMBER), s.try_cast("double"))
