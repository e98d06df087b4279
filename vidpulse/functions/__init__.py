"""Column expressions shared by the operators: text, numbers and local time."""

from vidpulse.functions.numbers import (
    DECIMAL_TEXT,
    INT64_TEXT,
    decimal_or_null,
    long_or_null,
    percent_of,
    percent_text,
    plain_decimal_text,
    round2,
    share_percent,
    two_decimals_text,
)
from vidpulse.functions.text import (
    COMMENT_ELEMENT,
    comment_element_count,
    length_band,
    utf16_length,
)
from vidpulse.functions.time import (
    DEFAULT_TZ,
    calendar_seconds,
    day_type,
    hour_label,
    local_clock,
    local_datetime_text,
    local_from_millis,
    local_from_seconds,
)

__all__ = [
    "COMMENT_ELEMENT", "DECIMAL_TEXT", "DEFAULT_TZ", "INT64_TEXT", "calendar_seconds", "comment_element_count",
    "day_type", "decimal_or_null", "hour_label", "length_band", "local_clock",
    "local_datetime_text", "local_from_millis", "local_from_seconds", "long_or_null",
    "percent_of", "percent_text", "plain_decimal_text", "round2", "share_percent", "two_decimals_text", "utf16_length",
]
