"""Comma-joined text layouts: the counter log, the comment log, the timeline and the metric feeds.

Lines are unquoted and headerless. Writers append to text folders; readers
parse the same layouts back into typed rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import percent_of, plain_decimal_text, two_decimals_text
from vidpulse.schemas import SNAPSHOT_COLUMNS

# Text output folders split lines on '\n' only, so a carriage return inside a
# field survives a round trip.
LINE_SEP = "\n"


def _text(c) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def stat_lines(snapshots: DataFrame) -> DataFrame:
    """The counter log layout: eight plain decimal fields, an empty field for NULL."""
    return snapshots.select(F.concat_ws(",", *(_text(c) for c in SNAPSHOT_COLUMNS)).alias("line"))


def comment_lines(comments: DataFrame) -> DataFrame:
    """The comment log layout: video_id, offset, content (commas kept), posted_s."""
    return comments.select(F.concat_ws(
        ",", _text("video_id"), F.coalesce(plain_decimal_text(F.col("offset_s")), F.lit("")),
        F.coalesce(F.col("content"), F.lit("")), _text("posted_s")).alias("line"))


def timeline_lines(timeline: DataFrame) -> DataFrame:
    """The timeline layout: position (two decimals, empty when unknown), posted_s, video_id, length, content."""
    return timeline.select(F.concat_ws(
        ",", two_decimals_text(F.col("position")), _text("posted_s"), _text("video_id"),
        _text("content_len"), F.coalesce(F.col("content"), F.lit(""))).alias("line"))


def append_lines(lines: DataFrame, path: str) -> None:
    """Append the ``line`` column to a text folder, one line per row, no header."""
    lines.select("line").write.mode("append").option("lineSep", LINE_SEP).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder as a ``line`` column."""
    return spark.read.option("lineSep", LINE_SEP).text(path).withColumnRenamed("value", "line")


def parse_timeline_lines(lines: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Timeline lines back to typed rows; content is everything after the fourth comma.

    ``carry`` names columns passed through unchanged after the typed ones.
    """
    parts = F.split(F.col("line"), ",", 5)
    pos = F.get(parts, 0)
    return lines.select(
        F.when(pos != "", pos.try_cast("double")).alias("position"),
        F.get(parts, 1).try_cast("bigint").alias("posted_s"),
        F.get(parts, 2).try_cast("bigint").alias("video_id"),
        F.get(parts, 3).try_cast("bigint").alias("content_len"),
        F.get(parts, 4).alias("content"),
        *(carry or []),
    )


FEEDS = ("views", "growth", "ratio")


def metric_feed_lines(metrics: DataFrame, percent: Callable[[F.Column, F.Column], F.Column] = percent_of) -> DataFrame:
    """Fan window metrics out to the three feeds, one line per feed and window.

    A line is 'video_id,value,window_end_ms' per video with data in the
    window, ids descending, triples joined by commas. Values are the highest
    counter, the growth and the growth percent (two decimals, 'NaN' for a zero
    highest counter). ``metrics`` should hold a bounded set of videos (a
    watchlist): each window collects one triple per video. ``percent`` says how
    the growth percent is computed before it is rounded.
    """
    values = F.array(
        F.struct(F.lit("views").alias("feed"), F.col("total_views").cast("string").alias("value")),
        F.struct(F.lit("growth").alias("feed"), F.col("growth").cast("string").alias("value")),
        F.struct(F.lit("ratio").alias("feed"), two_decimals_text(percent(F.col("growth"), F.col("total_views")), "NaN").alias("value")),
    )
    triples = metrics.select("window_end_ms", "video_id", F.inline(values))
    triples = triples.select("feed", "window_end_ms", F.struct(
        F.col("video_id"),
        F.concat_ws(",", F.col("video_id").cast("string"), F.col("value"),
                    F.col("window_end_ms").cast("string")).alias("text")).alias("t"))
    grouped = triples.groupBy("feed", "window_end_ms").agg(F.sort_array(F.collect_list("t"), asc=False).alias("ts"))
    return grouped.select("feed", "window_end_ms",
                          F.array_join(F.transform("ts", lambda t: t["text"]), ",").alias("line"))


def write_metric_feeds(lines: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of feed lines, a folder per feed, replacing only this batch's files.

    Lines land under ``feed=<name>/batch=<id>``; writing the same batch again
    (a retry) replaces its own files and nothing else, so each batch is in
    the feeds exactly once.
    """
    (lines.withColumn("batch", F.lit(batch_id))
     .repartitionByRange("feed", "window_end_ms").sortWithinPartitions("feed", "window_end_ms")
     .select("feed", "batch", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", LINE_SEP)
     .partitionBy("feed", "batch").text(path))


def parse_metric_feeds(lines: DataFrame) -> DataFrame:
    """Feed lines back to one row per video, window and feed; 'NaN' reads as NULL."""
    fields = F.split(F.col("line"), ",")
    n = F.floor(F.size(fields) / 3).cast("int")
    starts = F.when(n >= 1, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    triples = F.transform(starts, lambda i: F.struct(
        F.get(fields, i * 3).try_cast("bigint").alias("video_id"),
        F.get(fields, i * 3 + 1).alias("value"),
        F.get(fields, i * 3 + 2).try_cast("bigint").alias("window_end_ms")))
    rows = lines.select("feed", F.inline(triples))
    return rows.select(
        "feed", "window_end_ms", "video_id",
        F.when(F.col("value") != "NaN", F.col("value").try_cast("double")).alias("value"))


def read_metric_feeds(spark: SparkSession, path: str) -> DataFrame:
    """The feed folders as (feed, line) rows."""
    return (spark.read.option("lineSep", LINE_SEP).text(path)
            .select(F.col("feed").cast("string").alias("feed"), F.col("value").alias("line")))


def write_hourly_profile(profile: DataFrame, path: str) -> None:
    """Write the hourly profile outputs: one folder per day type of 'HH:00,count' lines by hour.

    Each write is a new run folder (``run=<nanoseconds>``) holding both day
    types; readers take the newest run, so a new write replaces the earlier
    profile for every reader without deleting anything. Each day type has at
    most 24 rows, so it is written by one task in hour order.
    """
    run = time.time_ns()
    (profile.repartition("day_type").sortWithinPartitions("day_type", "hour_label")
     .select(F.lit(run).alias("run"), "day_type",
             F.concat_ws(",", "hour_label", F.col("n_comments").cast("string")).alias("line"))
     .write.mode("append").option("lineSep", LINE_SEP).partitionBy("run", "day_type").text(path))


def read_hourly_profile(spark: SparkSession, path: str) -> DataFrame:
    """The newest hourly profile outputs as (day_type, hour_label, n_comments)."""
    runs = spark.read.option("lineSep", LINE_SEP).text(path)
    lines = runs.join(runs.agg(F.max("run").alias("run")), "run", "left_semi")
    parts = F.split(F.col("value"), ",")
    return lines.select(F.col("day_type").cast("string").alias("day_type"),
                        F.get(parts, 0).alias("hour_label"),
                        F.get(parts, 1).try_cast("bigint").alias("n_comments"))


LAYOUTS = {"stats": stat_lines, "comments": comment_lines, "timeline": timeline_lines}


def append_log(rows: DataFrame, path: str, layout: str) -> None:
    """Append typed rows to a text folder in one of the log layouts: 'stats', 'comments' or 'timeline'."""
    append_lines(LAYOUTS[layout](rows), path)


def load_results(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a written result folder back into typed rows.

    'metrics' reads the three metric feeds (one row per feed, window and
    video), 'timeline' the timeline lines and 'hourly' the hourly profile
    outputs.
    """
    if layout == "metrics":
        return parse_metric_feeds(read_metric_feeds(spark, path))
    if layout == "timeline":
        return parse_timeline_lines(read_lines(spark, path))
    if layout == "hourly":
        return read_hourly_profile(spark, path)
    raise ValueError(f"unknown result layout {layout!r}")
