"""Strict number parsing and fixed-decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else. \z (not $) so that a
# trailing carriage return or line feed fails the test.
INT64_TEXT = r"^[+-]?[0-9]+\z"
# An optional minus, digits, optionally a point followed by digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def long_or_null(text: Column) -> Column:
    """The text as a 64-bit integer when it is strictly sign-and-digits and fits, else NULL.

    Spark's own cast trims white space and control characters, so the pattern
    is checked first; ``try_cast`` then rejects values beyond 64 bits.
    """
    return F.when(text.rlike(INT64_TEXT), text.try_cast("bigint"))


def decimal_or_null(text: Column, plus: bool = False) -> Column:
    """The text as a double when it is a plain decimal: optional minus (with ``plus`` either sign), digits, optional fraction."""
    return F.when(text.rlike(DECIMAL_TEXT.replace("-?", "[+-]?") if plus else DECIMAL_TEXT), text.try_cast("double"))


def round2(value: Column) -> Column:
    """Round half up to two decimals, working on the value's shortest decimal form.

    Spark rounds a double through ``BigDecimal.valueOf``, i.e. on its shortest
    decimal text, so 0.145 gives 0.15.
    """
    return F.round(value, 2)


def two_decimals_text(value: Column, null_text: str = "") -> Column:
    """Exactly two decimals ('0.15', '20.00'), half up; ``null_text`` for NULL."""
    return F.when(value.isNull(), F.lit(null_text)).otherwise(F.format_string("%.2f", round2(value)))


def percent_of(part: Column, whole: Column) -> Column:
    """100 * part / whole, multiplied first, so that exact halves round up; NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def share_percent(part: Column, whole: Column) -> Column:
    """100 * (part / whole), divided first: 29 of 800 is just below 3.625 then. NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def percent_text(ratio: Column) -> Column:
    """100 * ratio with exactly two decimals and no sign; 'NaN' when the ratio is NULL."""
    return two_decimals_text(ratio * F.lit(100.0), "NaN")


def plain_decimal_text(value: Column) -> Column:
    """Shortest text that reads back as the same double, in plain notation with a point.

    Spark writes doubles like Java does ('12.0', '47.669'), switching to
    scientific notation below 1e-3 and from 1e7 on ('5.0E-4'). Those are
    rewritten by moving the point, so 5.0E-4 becomes 0.0005 and 1.25E7
    becomes 12500000.0.
    """
    text = value.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, sci, 1)
    digits_raw = F.concat(F.regexp_extract(text, sci, 2), F.regexp_extract(text, sci, 3))
    digits = F.regexp_replace(digits_raw, r"(?<=.)0+$", "")
    point = F.regexp_extract(text, sci, 4).try_cast("int") + 1
    n = F.length(digits)
    rebuilt = (
        F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    )
    return F.when(text.contains("E"), F.concat(sign, rebuilt)).otherwise(text)
