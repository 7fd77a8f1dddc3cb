"""Column expressions built only from Spark's native functions."""

from alfaflow.functions.text import clean_code, unicode_trim
from alfaflow.functions.numeric import (
    half_away_round,
    rate_share,
    safe_ge,
)
from alfaflow.functions.parse import (
    event_time,
    numeric_text,
    whole_number,
)

__all__ = [
    "clean_code",
    "unicode_trim",
    "half_away_round",
    "rate_share",
    "safe_ge",
    "event_time",
    "numeric_text",
    "whole_number",
]
