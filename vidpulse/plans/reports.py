"""Reports on how videos and their tracking do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import history, lateness, reports, trends
from vidpulse.session import scratch_dir
from vidpulse.sources import logs
from vidpulse.sources import responses as rsp
from vidpulse.sources.digest import add_digest, read_digest
from vidpulse.sources.store import write_parquet
from vidpulse.sources.tables import read_table


def _good_polls(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Fetch id and ``columns`` of each good poll, written once."""
    parsed = rsp.parse_video_responses(read_table(spark, tables_dir, "video_responses"))
    good = rsp.kept_polls(parsed, read_table(spark, tables_dir, "bullet_responses"), columns)
    return write_parquet(good.select("fetch_id", *columns), scratch_dir(spark, "good_polls"))


def late_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose published views or growth were wrong because rows arrived late.

    The metrics of all windows are written anew with the full values.
    """
    out = scratch_dir(spark, "window_metrics")
    rows = lateness.with_lateness(read_table(spark, tables_dir, "snapshot_arrivals"))
    windows = write_parquet(lateness.published_and_full(rows), out + "/compared")
    write_parquet(windows.select("window_end_ms", "video_id", "total_views", "growth"), out + "/metrics")
    return lateness.corrections(windows)


def launch_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of each video 1, 6, 24, 72 and 168 hours after upload, with its rank among all videos at that age."""
    return reports.launch_curves(read_table(spark, tables_dir, "view_snapshots"), read_table(spark, tables_dir, "video_dim"))


def video_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three ten-second stretches of each video that drew most comments, with the text repeated most often there."""
    return reports.video_highlights(read_table(spark, tables_dir, "bullet_comments"))


def tracking_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls made and succeeded, the last good one and the longest gap, for every listed or polled video."""
    listed = logs.seeds(logs.parse_seeds(read_table(spark, tables_dir, "watch_urls")))
    replies = read_table(spark, tables_dir, "video_responses")
    good = _good_polls(spark, tables_dir, "video_id", "fetched_ms")
    return reports.tracking_coverage(listed, replies.select("fetch_id", "video_id").distinct(), good)


def video_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A report row for every known video, written as a table."""
    tables = (read_table(spark, tables_dir, name) for name in ("view_snapshots", "bullet_comments", "video_dim"))
    return write_parquet(reports.video_scorecard(*tables), scratch_dir(spark, "video_scorecard"))


def daily_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line for each local day: polls made and good, new comments, views gained, and the video that gained most.

    The lines are added to a digest table, where they replace those of earlier runs.
    """
    replies, documents = read_table(spark, tables_dir, "video_responses"), read_table(spark, tables_dir, "bullet_responses")
    elements = write_parquet(rsp.poll_elements(rsp.parse_video_responses(replies), documents), scratch_dir(spark, "poll_elements"))
    polls = replies.select("fetch_id", "fetched_ms").distinct()
    table = scratch_dir(spark, "daily_digest")
    add_digest(history.daily_digest(polls, _good_polls(spark, tables_dir, "video_id", "fetched_ms", "views", "title"), elements), table)
    return read_digest(spark, table)


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of a video's title, owner, creation time and duration, when it applied and how many views it gained."""
    return history.description_versions(_good_polls(spark, tables_dir, "fetched_ms", *rsp.DESCRIPTIVE, "views"))


def missed_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls whose full comment document shares nothing with the one before, so that comments between them may be lost."""
    return history.missed_comments(read_table(spark, tables_dir, "video_responses"), read_table(spark, tables_dir, "bullet_responses"))


def viewing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views gained in each local hour of the day, on workdays and at weekends."""
    return trends.viewing_hours(read_table(spark, tables_dir, "view_snapshots"))


def weekly_comment_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty texts that appeared on most videos in each week, and where each was posted first."""
    return trends.weekly_comment_trends(read_table(spark, tables_dir, "bullet_comments"))
