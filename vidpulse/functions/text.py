"""Text expressions: UTF-16 lengths, comment elements and length bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One comment element of a stored comment document: '<d p="P">T</d>', where P
# holds no double quote and T is the shortest text up to the next '</d>'.
# (?s) lets T span line breaks. Entities inside T are kept as written.
COMMENT_ELEMENT = r'(?s)<d p="([^"]*)">(.*?)</d>'


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units, so a character outside the basic plane counts 2."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1).cast("bigint")


def comment_element_count(body: Column) -> Column:
    """Number of comment elements in a document, repeats included; 0 when there are none."""
    return F.regexp_count(body, F.lit(COMMENT_ELEMENT)).cast("bigint")


def length_band(length: Column, max_len: int = 40, bands: int = 5) -> Column:
    """Equal-width band over [0, max_len]: lower edges inclusive, max_len in the last band.

    With the defaults lengths 0-7 give 1, 8-15 give 2, ..., 32-40 give 5 and
    anything longer gives NULL.
    """
    width = max_len // bands
    return (F.when(length < max_len, F.floor(length / F.lit(width)) + 1)
            .when(length == max_len, F.lit(bands))
            .cast("int"))
