"""Comment queries: hourly profiles and the timeline, from the typed comment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.functions import DEFAULT_TZ
from vidpulse.operators import comments as ops
from vidpulse.operators.windows import comments_beside_growth
from vidpulse.session import scratch_dir
from vidpulse.sources import feeds
from vidpulse.sources.tables import read_table


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bullet_comments")


def _timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.comment_timeline(_comments(spark, tables_dir), read_table(spark, tables_dir, "video_dim"))


def tag_calendar(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each comment with its local hour label and day type."""
    return ops.tag_calendar(_comments(spark, tables_dir), tz)


def hourly_profile(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Comments per local hour, separately for workdays and weekends."""
    return ops.hourly_profile(_comments(spark, tables_dir), tz)


def hourly_comparison(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Workday and weekend hourly counts on one hour axis."""
    return ops.hourly_comparison(ops.hourly_profile(_comments(spark, tables_dir), tz))


def write_hourly_profile(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Write the two hourly profiles (a newer write replaces them for readers) and read them back."""
    out = scratch_dir(spark, "hourly_profile")
    feeds.write_hourly_profile(ops.hourly_profile(_comments(spark, tables_dir), tz), out)
    return feeds.read_hourly_profile(spark, out)


def join_video_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment with its video's duration from the dimension."""
    return ops.with_duration(_comments(spark, tables_dir), read_table(spark, tables_dir, "video_dim")).select(
        "video_id", "offset_s", "content", "posted_s", "duration_s")


def comment_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment placed on its video's timeline, with its UTF-16 length."""
    return _timeline(spark, tables_dir)


def label_timeline(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The timeline with length bands and local posting times, as the chart shows it."""
    return ops.label_timeline(_timeline(spark, tables_dir), tz)


def length_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video, comments in each length band."""
    return ops.length_band_counts(_comments(spark, tables_dir))


def export_stat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the snapshots as counter-log lines to a text folder; return the lines written."""
    out = scratch_dir(spark, "stat_lines")
    feeds.append_lines(feeds.stat_lines(read_table(spark, tables_dir, "view_snapshots")), out)
    return feeds.read_lines(spark, out)


def export_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the comments as comment-log lines to a text folder; return the lines written."""
    out = scratch_dir(spark, "comment_lines")
    feeds.append_lines(feeds.comment_lines(_comments(spark, tables_dir)), out)
    return feeds.read_lines(spark, out)


def export_timeline_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the timeline as text lines; return the lines written."""
    out = scratch_dir(spark, "timeline_lines")
    feeds.append_lines(feeds.timeline_lines(_timeline(spark, tables_dir)), out)
    return feeds.read_lines(spark, out)


def load_timeline_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the timeline feed, then parse it back into typed rows."""
    out = scratch_dir(spark, "timeline_feed")
    feeds.append_lines(feeds.timeline_lines(_timeline(spark, tables_dir)), out)
    return feeds.parse_timeline_lines(feeds.read_lines(spark, out))


def comment_position_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video, comments in each tenth of its timeline, beyond its end, or at an unknown position."""
    return ops.position_histogram(read_table(spark, tables_dir, "bullet_comments"), read_table(spark, tables_dir, "video_dim"))


def window_comment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments posted per video in each 1-hour window sliding by 30 minutes, beside its view growth."""
    return comments_beside_growth(_comments(spark, tables_dir), read_table(spark, tables_dir, "view_snapshots"))
