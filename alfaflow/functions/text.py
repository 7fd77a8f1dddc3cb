"""Text cleaning."""

from pyspark.sql import Column, functions as F

# Leading or trailing runs of Unicode whitespace (spaces, tabs, newlines,
# no-break spaces); (?U) makes \s follow the Unicode White_Space property.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def unicode_trim(col: Column | str) -> Column:
    """Strip Unicode whitespace at both ends; inner spaces and NULL stay."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def clean_code(col: Column | str) -> Column:
    """Trimmed, upper-cased code such as a state abbreviation."""
    return F.upper(unicode_trim(col))
