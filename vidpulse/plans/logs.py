"""Jobs over the raw text logs and the seed list, with quarantined rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import DEFAULT_TZ
from vidpulse.operators import comments as comment_ops
from vidpulse.operators import ranking
from vidpulse.operators.windows import HOUR_WINDOW, window_metrics
from vidpulse.schemas import COMMENT_COLUMNS, SNAPSHOT_COLUMNS
from vidpulse.session import scratch_dir
from vidpulse.sources import feeds, logs
from vidpulse.sources.store import write_parquet
from vidpulse.sources.tables import read_table


def _stat_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parse_stat_lines(read_table(spark, tables_dir, "stat_log"))


def _comment_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parse_comment_lines(read_table(spark, tables_dir, "bullet_log"))


def load_stat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshot rows of the counter log; bad lines go to a quarantine table."""
    good, _ = logs.write_with_quarantine(_stat_parsed(spark, tables_dir), scratch_dir(spark, "stat_lines"),
                                         SNAPSHOT_COLUMNS)
    return good


def stat_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter-log lines that fail the eight-field layout, with the reason."""
    return logs.rejected(_stat_parsed(spark, tables_dir))


def load_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed comment rows of the comment log; bad lines go to a quarantine table."""
    good, _ = logs.write_with_quarantine(_comment_parsed(spark, tables_dir), scratch_dir(spark, "comment_lines"),
                                         COMMENT_COLUMNS)
    return good


def comment_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment-log lines that cannot be parsed, with the reason."""
    return logs.rejected(_comment_parsed(spark, tables_dir))


def load_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked video ids from the seed addresses; rows without a usable id are quarantined."""
    parsed = logs.parse_seeds(read_table(spark, tables_dir, "watch_urls"))
    good, _ = logs.write_with_quarantine(parsed.withColumn("line", F.col("url")), scratch_dir(spark, "seeds"),
                                         ["video_id", "url"])
    return good


def view_leaderboard_job(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Top three by total views, growth and growth ratio per hour window, from the counter log.

    Bad lines are quarantined, the rankings are stored as a table and one
    text report per window is appended in window order. Returns the rankings.
    """
    out = scratch_dir(spark, "view_leaderboard")
    good, _ = logs.write_with_quarantine(_stat_parsed(spark, tables_dir), out + "/lines", SNAPSHOT_COLUMNS)
    board = write_parquet(ranking.leaderboard(window_metrics(good, *HOUR_WINDOW)), out + "/leaderboard")
    reports = ranking.leaderboard_report(board, tz)
    (reports.orderBy("window_end_ms").select(F.regexp_replace("report", r"\n\z", "").alias("value"))
     .write.mode("append").text(out + "/reports"))
    return board


def hourly_profile_job(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Hourly comment profile from the comment log, written as two outputs by day type."""
    out = scratch_dir(spark, "hourly_profile_job")
    good, _ = logs.write_with_quarantine(_comment_parsed(spark, tables_dir), out + "/lines", COMMENT_COLUMNS)
    profile = comment_ops.hourly_profile(good, tz)
    feeds.write_hourly_profile(profile, out + "/profile")
    return feeds.read_hourly_profile(spark, out + "/profile")
