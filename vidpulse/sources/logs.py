"""Raw text logs and the seed list: parsing with a reason for every rejected line.

Parsing never stops a job. Each parser returns every input line with its
typed fields and a ``reason`` that is NULL for accepted lines; ``accepted``
and ``rejected`` pick the two sides, and ``write_with_quarantine`` stores
both in one pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import decimal_or_null, long_or_null
from vidpulse.schemas import COMMENT_COLUMNS, SNAPSHOT_COLUMNS
from vidpulse.sources.store import write_parquet

REASON = "reason"


def parse_stat_lines(lines: DataFrame) -> DataFrame:
    """Counter-log lines: at least eight comma fields, the first eight strict 64-bit integers.

    Fields from the ninth on are ignored. reason is 'fields' for fewer than
    eight fields (a blank line has one) and 'number' when one of the first
    eight is not an optional sign and ASCII digits fitting 64 bits; a trailing
    carriage return makes the last field fail.
    """
    fields = F.split(F.col("line"), ",", -1)
    values = [long_or_null(F.get(fields, i)).alias(name) for i, name in enumerate(SNAPSHOT_COLUMNS)]
    parsed = lines.select("line", F.size(fields).alias("_n"), *values)
    any_bad = F.lit(False)
    for name in SNAPSHOT_COLUMNS:
        any_bad = any_bad | F.col(name).isNull()
    reason = F.when(F.col("_n") < 8, F.lit("fields")).when(any_bad, F.lit("number"))
    return parsed.withColumn(REASON, reason).drop("_n")


def parse_comment_lines(lines: DataFrame, plus: bool = False) -> DataFrame:
    """Comment-log lines: video_id, offset, content, posted_s; content may hold commas.

    The first two fields and the last are fixed and everything between the
    second and the last comma is content, verbatim and possibly empty. reason
    is 'fields' for fewer than three commas and 'number' when the id or the
    posting time is not a strict 64-bit integer or the offset is not an
    optional minus (with ``plus``, either sign), digits and an optional fraction.
    """
    parts = F.split(F.col("line"), ",", -1)
    n = F.size(parts)
    parsed = lines.select(
        "line",
        n.alias("_n"),
        long_or_null(F.get(parts, 0)).alias("video_id"),
        decimal_or_null(F.get(parts, 1), plus).alias("offset_s"),
        F.when(n >= 4, F.array_join(F.slice(parts, 3, n - 3), ",")).alias("content"),
        long_or_null(F.get(parts, n - 1)).alias("posted_s"),
    )
    bad = F.col("video_id").isNull() | F.col("offset_s").isNull() | F.col("posted_s").isNull()
    reason = F.when(F.col("_n") < 4, F.lit("fields")).when(bad, F.lit("number"))
    return parsed.withColumn(REASON, reason).drop("_n")


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col(REASON).isNull()).select(*columns)


def rejected(parsed: DataFrame, columns: tuple[str, ...] = ("line", REASON)) -> DataFrame:
    return parsed.where(F.col(REASON).isNotNull()).select(*columns)


def stat_rows(parsed: DataFrame) -> DataFrame:
    return accepted(parsed, SNAPSHOT_COLUMNS)


def comment_rows(parsed: DataFrame) -> DataFrame:
    return accepted(parsed, COMMENT_COLUMNS)


class RejectedLines(ValueError):
    """Raised in strict mode when input lines fail their layout."""


def write_with_quarantine(parsed: DataFrame, path: str, columns: list[str],
                          strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Store accepted rows and rejected lines in one pass; return both as read back.

    Rows go to ``status=accepted`` (typed columns) and ``status=rejected``
    (line and reason) partitions of one table, so the input is scanned once.
    With ``strict`` a job stops with ``RejectedLines`` (naming a few of them)
    when any line was rejected, after the quarantine table is written.
    """
    status = F.when(F.col(REASON).isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    keep_line = F.when(F.col(REASON).isNotNull(), F.col("line"))
    table = parsed.select(*columns, keep_line.alias("line"), REASON, status.alias("status"))
    stored = write_parquet(table, path, partition_by=["status"])
    bad = stored.where(F.col("status") == "rejected").select("line", REASON)
    if strict:
        sample = bad.limit(5).collect()
        if sample:
            raise RejectedLines(f"{len(sample)}+ rejected lines, e.g. {[(r.line, r.reason) for r in sample]}")
    return stored.where(F.col("status") == "accepted").select(*columns), bad


def parse_seeds(urls: DataFrame) -> DataFrame:
    """Seed addresses: trimmed text and the id after the first lower-case 'av' followed by digits.

    Leading and trailing white space is removed and rows that are then empty
    are dropped. reason is 'no_id' when no 'av' is followed by a digit (case
    matters, so 'AV12' has none) and 'out_of_range' when the digits exceed a
    signed 64-bit integer. Host, scheme and query string do not matter.
    """
    trimmed = F.regexp_replace(F.col("url"), r"^\s+|\s+\z", "")
    digits = F.regexp_extract(trimmed, r"av([0-9]+)", 1)
    video_id = F.when(digits != "", digits.try_cast("bigint"))
    reason = F.when(digits == "", F.lit("no_id")).when(video_id.isNull(), F.lit("out_of_range"))
    return (urls.select(trimmed.alias("url"))
            .where(F.col("url") != "")
            .select(video_id.alias("video_id"), "url", reason.alias(REASON)))


def seeds(parsed: DataFrame) -> DataFrame:
    return accepted(parsed, ["video_id", "url"])


def read_seed_file(spark: SparkSession, path: str) -> DataFrame:
    """A seed list kept as a text file (one address per line) as a ``url`` column."""
    return spark.read.text(path).withColumnRenamed("value", "url")
