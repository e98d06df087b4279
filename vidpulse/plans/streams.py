"""The streaming jobs run over a folder of stored tables.

Each function follows its input table as a stream, drains everything that
is available into its outputs (under a fresh folder of the checkpoint root,
with the stream's checkpoint beside them) and returns the outputs as read
back. On a live deployment the same streaming functions run with a trigger
and without draining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import DEFAULT_TZ
from vidpulse.operators.windows import HOUR_WINDOW, LIVE_WINDOW
from vidpulse.plans.views import LIVE_LIST, live_metrics
from vidpulse.schemas import SNAPSHOT_COLUMNS, VIEW_SNAPSHOTS
from vidpulse.session import scratch_dir
from vidpulse.sources import logs
from vidpulse.sources.store import write_parquet
from vidpulse.sources.tables import read_table, stream_parquet, stream_table
from vidpulse.streaming import comments as comment_streams
from vidpulse.streaming import feeds as serving
from vidpulse.streaming import ingest as ingest_streams
from vidpulse.streaming import lateness, pairing, surges
from vidpulse.streaming import views as view_streams
from vidpulse.streaming.dashboard import Dashboard
from vidpulse.streaming.runner import read_latest_batch, read_output

TIMELINE_LIST = "timeline"
TIMELINE_COLUMNS = comment_streams.TIMELINE_COLUMNS


def stream_view_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 5-minute windows (sliding by 2) of every video, each emitted once."""
    out = scratch_dir(spark, "stream_view_metrics")
    view_streams.stream_view_metrics(stream_table(spark, tables_dir, "view_snapshots"), out + "/metrics",
                                     out + "/checkpoint", *LIVE_WINDOW)
    return view_streams.read_metrics(spark, out + "/metrics")


def event_time_watermark(spark: SparkSession, tables_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Closed-window metrics with a lateness allowance: late rows still count until their window closes."""
    out = scratch_dir(spark, "event_time_watermark")
    view_streams.stream_view_metrics(stream_table(spark, tables_dir, "view_snapshots"), out + "/metrics",
                                     out + "/checkpoint", *LIVE_WINDOW, delay=delay)
    return view_streams.read_metrics(spark, out + "/metrics")


def stream_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live watchlist side by side per closed 5-minute window."""
    out = scratch_dir(spark, "stream_comparison")
    view_streams.stream_comparison(stream_table(spark, tables_dir, "view_snapshots"),
                                   read_table(spark, tables_dir, "watchlist"), LIVE_LIST,
                                   out + "/comparison", out + "/checkpoint")
    return read_output(spark, out + "/comparison", view_streams.COMPARISON_COLUMNS)


def stream_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three by views, growth and ratio per closed 1-hour window."""
    out = scratch_dir(spark, "stream_leaderboard")
    view_streams.stream_leaderboard(stream_table(spark, tables_dir, "view_snapshots"), out + "/board",
                                    out + "/checkpoint", 3, *HOUR_WINDOW)
    return read_output(spark, out + "/board", view_streams.BOARD_COLUMNS)


def live_view_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: follow the counter log, compare the live list per closed window, write the feeds.

    Two queries: one reads the log into typed rows and quarantines the lines
    that fail the layout, the other follows the typed rows and writes the
    comparison of each closed window and the three text feeds.
    """
    out = scratch_dir(spark, "live_view_comparison")
    ingest_streams.stream_snapshot_table(stream_table(spark, tables_dir, "stat_log"), out + "/rows", out + "/rejects", out + "/checkpoint-rows")
    rows = stream_parquet(spark, out + "/rows", VIEW_SNAPSHOTS)
    view_streams.stream_comparison(rows, read_table(spark, tables_dir, "watchlist"), LIVE_LIST,
                                   out + "/comparison", out + "/checkpoint", feeds_out=out + "/feeds")
    return read_output(spark, out + "/comparison", view_streams.COMPARISON_COLUMNS)


def stream_comment_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline rows for the timeline watchlist, enriched about once a second."""
    out = scratch_dir(spark, "stream_comment_timeline")
    comment_streams.stream_comment_timeline(
        stream_table(spark, tables_dir, "bullet_comments"), read_table(spark, tables_dir, "watchlist"),
        TIMELINE_LIST, lambda: read_table(spark, tables_dir, "video_dim"),
        out + "/timeline", out + "/checkpoint", lines_out=out + "/lines")
    return read_output(spark, out + "/timeline", TIMELINE_COLUMNS)


def comment_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline of the watched videos from the comment log, quarantining bad lines."""
    out = scratch_dir(spark, "comment_timeline_job")
    comment_streams.stream_comment_timeline(
        stream_table(spark, tables_dir, "bullet_log"), read_table(spark, tables_dir, "watchlist"), TIMELINE_LIST,
        lambda: read_table(spark, tables_dir, "video_dim"), out + "/timeline", out + "/checkpoint", lines_out=out + "/lines",
        parse=lambda lines: logs.parse_comment_lines(lines, plus=True), rejects_out=out + "/rejects")
    return read_output(spark, out + "/timeline", TIMELINE_COLUMNS)


def timeline_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the timeline feed: the timeline job writes lines, a second stream keeps every line."""
    out = scratch_dir(spark, "timeline_feed_stream")
    comment_streams.stream_comment_timeline(
        stream_table(spark, tables_dir, "bullet_comments"), read_table(spark, tables_dir, "watchlist"),
        TIMELINE_LIST, lambda: read_table(spark, tables_dir, "video_dim"),
        out + "/timeline", out + "/checkpoint-timeline", lines_out=out + "/lines")
    serving.serve_results(spark, out + "/lines", "timeline", out + "/serving", out + "/checkpoint-serving")
    return read_output(spark, out + "/serving", TIMELINE_COLUMNS)


def stream_hourly_profile(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Workday and weekend hourly counts kept current as comments stream in."""
    out = scratch_dir(spark, "stream_hourly_profile")
    comment_streams.stream_hourly_profile(stream_table(spark, tables_dir, "bullet_comments"),
                                          out + "/profile", out + "/checkpoint", tz)
    return read_latest_batch(spark, out + "/profile", ["day_type", "hour_label", "n_comments"])


def stream_snapshot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter-log lines loaded into a typed snapshot table, bad lines quarantined."""
    out = scratch_dir(spark, "stream_snapshot_table")
    ingest_streams.stream_snapshot_table(stream_table(spark, tables_dir, "stat_log"), out + "/snapshots",
                                         out + "/quarantine", out + "/checkpoint")
    return read_output(spark, out + "/snapshots", SNAPSHOT_COLUMNS)


def _ingested(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The store that the stored responses give when both kinds arrive as streams."""
    out = scratch_dir(spark, name)
    pairing.live_response_ingest(stream_table(spark, tables_dir, "video_responses"), stream_table(spark, tables_dir, "bullet_responses"),
                                 out + "/store", out + "/checkpoint")
    write_parquet(pairing.stored_dimension(spark, out + "/store", read_table(spark, tables_dir, "video_dim")), out + "/video_dim")
    return out + "/store"


def stream_response_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls ingested as they arrive into snapshots, new comments and new videos."""
    return pairing.stored_snapshots(spark, _ingested(spark, tables_dir, "stream_response_ingest")).select(*SNAPSHOT_COLUMNS)


def live_response_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each poll whose comment document arrived, with its views and how many of its comments were new."""
    store = _ingested(spark, tables_dir, "live_response_ingest")
    new = pairing.stored_comments(spark, store).groupBy("fetch_id").agg(F.count("*").alias("new_count"))
    return pairing.stored_snapshots(spark, store).join(new, "fetch_id", "left").select(
        "fetch_id", "video_id", "ts_ms", "views", "comment_count", F.coalesce("new_count", F.lit(0)).alias("new_count"))


def dashboard_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live metric rows written to a result folder, streamed into a table of the ten latest windows."""
    out = scratch_dir(spark, "dashboard_feed")
    rows = live_metrics(spark, tables_dir).select("window_end_ms", "video_id", "total_views", "growth")
    write_parquet(rows, out + "/results")
    serving.serve_results(spark, out + "/results", "metrics", out + "/serving", out + "/checkpoint", keep=10)
    current = serving.current_serving(spark, out + "/serving")
    return current.select("window_end_ms", "video_id", "total_views", "growth")


def combined_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chart's points from one table: watched videos' latest windows, comments by hour and the comment timeline."""
    watchlist = read_table(spark, tables_dir, "watchlist")
    board = Dashboard(spark, scratch_dir(spark, "combined_dashboard"))
    board.follow_views(stream_table(spark, tables_dir, "view_snapshots"), watchlist, LIVE_LIST)
    board.follow_comments(stream_table(spark, tables_dir, "bullet_comments"), watchlist, TIMELINE_LIST, lambda: read_table(spark, tables_dir, "video_dim"))
    board.wait_for_input()
    board.stop()
    return board.points()


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots that arrived after their 5-minute windows were closed, counted per window and video."""
    out = scratch_dir(spark, "stream_late_rows")
    lateness.stream_late_rows(stream_table(spark, tables_dir, "snapshot_arrivals"), out, out + "/checkpoint")
    return lateness.read_late_rows(spark, out)


def surge_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots that show, as they arrive, a video gaining views at three times its usual pace or more."""
    out = scratch_dir(spark, "surge_alerts")
    surges.surge_alerts(stream_table(spark, tables_dir, "snapshot_arrivals"), out + "/alerts", out + "/checkpoint")
    return read_output(spark, out + "/alerts", surges.ALERT_COLUMNS)
