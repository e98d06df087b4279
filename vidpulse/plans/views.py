"""View-metric queries over the counter snapshots.

All of them share one sliding-window aggregate (``window_metrics``): per video
and window the highest and lowest counter. Rankings, comparisons and series
are cheap projections of that aggregate's output, which is small next to the
snapshots (one row per video and window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import DEFAULT_TZ, share_percent
from vidpulse.operators import comparison, ranking
from vidpulse.operators.watchlist import select_videos, watched
from vidpulse.operators.windows import (
    HOUR_WINDOW,
    LIVE_WINDOW,
    daily_metrics,
    metrics_from_extremes,
    window_extremes,
    window_metrics,
)
from vidpulse.session import scratch_dir
from vidpulse.sources import feeds
from vidpulse.sources.store import write_parquet
from vidpulse.sources.tables import read_table

LIVE_LIST = "live"


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_snapshots")


def hour_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per video in 1-hour windows sliding by 30 minutes."""
    return window_metrics(_snapshots(spark, tables_dir), *HOUR_WINDOW)


def view_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest counter, growth, ratio and percent per video and hour window, written as a table.

    The rankings and reports are projections of the same aggregate. The
    table is clustered by window end so that readers asking for recent
    windows skip the other row groups.
    """
    metrics = hour_metrics(spark, tables_dir).sortWithinPartitions("window_end_ms", "video_id")
    return write_parquet(metrics, scratch_dir(spark, "view_window_metrics"))


def window_total_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest view counter per video and hour window."""
    return hour_metrics(spark, tables_dir).select("window_end_ms", "video_id", "total_views")


def window_view_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest minus lowest counter per video and hour window."""
    return hour_metrics(spark, tables_dir).select("window_end_ms", "video_id", "growth")


def window_growth_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth as a fraction of the highest counter, and as a two-decimal percentage."""
    return hour_metrics(spark, tables_dir).select("window_end_ms", "video_id", "growth_ratio", "growth_pct")


def top_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three videos by total views per hour window."""
    return (ranking.top_by_views(hour_metrics(spark, tables_dir))
            .select("window_end_ms", "rank", "video_id", "total_views"))


def top_by_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three videos by view growth per hour window."""
    return (ranking.top_by_growth(hour_metrics(spark, tables_dir))
            .select("window_end_ms", "rank", "video_id", "growth"))


def top_by_growth_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three videos by (unrounded) growth ratio per hour window."""
    return (ranking.top_by_growth_ratio(hour_metrics(spark, tables_dir))
            .select("window_end_ms", "rank", "video_id", "growth_ratio", "growth_pct"))


def leaderboard_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three by growth per hour window, with title and owner from the video dimension.

    The ranked rows (three per window) are the small side; the lookup is a
    left join, so the dimension never adds or removes ranked rows.
    """
    top = ranking.top_by_growth(hour_metrics(spark, tables_dir))
    dim = read_table(spark, tables_dir, "video_dim").select("video_id", "title", "owner")
    return (top.join(dim, "video_id", "left")
            .select("window_end_ms", "rank", "video_id", "growth", "title", "owner"))


def owner_growth_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three owners per hour window by the summed view growth of their videos."""
    owners = ranking.owner_growth(hour_metrics(spark, tables_dir), read_table(spark, tables_dir, "video_dim"))
    return (ranking.top_by(owners, "growth", 3, tie="owner")
            .select("window_end_ms", "rank", "owner", "growth", "n_videos"))


def leaderboard_report(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """One printable report per hour window, appended to a text output in window order."""
    reports = ranking.leaderboard_report(ranking.leaderboard(hour_metrics(spark, tables_dir)), tz)
    out = scratch_dir(spark, "leaderboard_report")
    written = write_parquet(reports, out + "/table")
    (written.orderBy("window_end_ms")
     .select(F.regexp_replace("report", r"\n\z", "").alias("value"))
     .write.mode("append").text(out + "/text"))
    return written


def latest_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the ten most recent hour windows (all windows if fewer)."""
    return (comparison.latest_windows(_written(hour_metrics(spark, tables_dir), "hour_metrics"), 10)
            .select("window_end_ms", "video_id", "total_views", "growth"))


def daily_video_growth(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Highest counter and growth per video and local calendar day."""
    return daily_metrics(_snapshots(spark, tables_dir), tz)


def dedup_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot table without exact repeats, written as a new table.

    ``distinct`` aggregates partially before the shuffle, so repeats of one
    segment collapse on the task that read them.
    """
    return write_parquet(_snapshots(spark, tables_dir).distinct(), scratch_dir(spark, "dedup_snapshots"))


def select_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots of the videos on the live watchlist."""
    return select_videos(_snapshots(spark, tables_dir), read_table(spark, tables_dir, "watchlist"), LIVE_LIST)


def live_metrics(spark: SparkSession, tables_dir: str, skip_nulls: bool = True) -> DataFrame:
    """Live-list metrics (5-minute windows sliding by 2), keyed by list name too."""
    listed = watched(read_table(spark, tables_dir, "watchlist"), LIVE_LIST)
    rows = _snapshots(spark, tables_dir).join(listed, "video_id")
    keys = ("list_name", "video_id")
    return metrics_from_extremes(window_extremes(rows, *LIVE_WINDOW, skip_nulls=skip_nulls, keys=keys), keys)


def _written(metrics: DataFrame, name: str) -> DataFrame:
    """Window metrics as a table: what looks at them several times then scans the snapshots only once."""
    return write_parquet(metrics, scratch_dir(metrics.sparkSession, name))


def compare_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live watchlist side by side per 5-minute window, NULL where a video has no sample."""
    listed = watched(read_table(spark, tables_dir, "watchlist"), LIVE_LIST)
    return (comparison.side_by_side(_written(live_metrics(spark, tables_dir), "live_metrics"), listed)
            .select("window_end_ms", "video_id", "total_views", "growth", "growth_pct"))


def metric_series(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per live video, total views over the ten latest 5-minute windows, labelled 'HH:mm'."""
    return comparison.metric_series(_written(live_metrics(spark, tables_dir), "live_metrics"), "total_views", 10, tz)


def replay_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live-list window totals numbered by the page that serves them, oldest first."""
    return (comparison.replay_pages(_written(live_metrics(spark, tables_dir), "live_metrics"), 10)
            .select("page", "window_end_ms", "video_id", "total_views"))


def write_metric_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the live list's total, growth and percent feeds; return the lines as written."""
    out = scratch_dir(spark, "metric_feeds")
    feeds.write_metric_feeds(feeds.metric_feed_lines(live_metrics(spark, tables_dir), share_percent), out, batch_id=0)
    written = feeds.read_metric_feeds(spark, out)
    window_end = F.get(F.split(F.col("line"), ","), 2).try_cast("bigint")
    return written.select("feed", window_end.alias("window_end_ms"), "line")


def load_metric_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three metric feeds, then read them back as typed rows."""
    out = scratch_dir(spark, "metric_feeds")
    feeds.write_metric_feeds(feeds.metric_feed_lines(live_metrics(spark, tables_dir)), out, batch_id=0)
    return feeds.parse_metric_feeds(feeds.read_metric_feeds(spark, out))
