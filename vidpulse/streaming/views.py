"""Streaming view metrics: closed sliding windows, live comparison and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import comparison, ranking
from vidpulse.operators.watchlist import watched
from vidpulse.operators.windows import (
    HOUR_WINDOW,
    LIVE_WINDOW,
    metrics_from_extremes,
    window_extremes,
    with_event_time,
)
from vidpulse.sources import feeds
from vidpulse.streaming.runner import drain, read_output, write_batch

METRIC_COLUMNS = ["window_end_ms", "video_id", "total_views", "growth", "growth_ratio"]
COMPARISON_COLUMNS = ["window_end_ms", "video_id", "total_views", "growth", "growth_pct"]
BOARD_COLUMNS = ["window_end_ms", "metric", "rank", "video_id", "total_views", "growth", "growth_ratio"]


def closed_window_metrics(rows: DataFrame, size: str, slide: str, delay: str = "0 seconds",
                          keys: tuple[str, ...] = ("video_id",)) -> DataFrame:
    """Streaming window metrics, each (window, key) emitted once when the window closes.

    Event time is the poll time, and the watermark trails the largest event
    time seen by ``delay``. A window closes when its end is at or before the
    watermark; rows for a closed window are dropped from it. Windows whose
    counters are all NULL are kept (with NULL metrics) so that callers decide
    what a window with rows but no values means.
    """
    timed = with_event_time(rows, delay)
    extremes = window_extremes(timed, size, slide, skip_nulls=False, keys=keys)
    return metrics_from_extremes(extremes, keys)


def stream_view_metrics(snapshots: DataFrame, out: str, checkpoint: str,
                        size: str = LIVE_WINDOW[0], slide: str = LIVE_WINDOW[1], delay: str = "0 seconds") -> None:
    """Append closed-window metrics of every video with a counter in the window to Parquet."""
    metrics = (closed_window_metrics(snapshots, size, slide, delay)
               .where(F.col("total_views").isNotNull()).select(*METRIC_COLUMNS))
    drain(metrics.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)


def stream_comparison(snapshots: DataFrame, watchlist: DataFrame, list_name: str, out: str, checkpoint: str,
                      feeds_out: str | None = None, size: str = LIVE_WINDOW[0], slide: str = LIVE_WINDOW[1]) -> None:
    """The list's videos side by side per closed window, all videos of a window written together.

    Rows of listed videos feed a windowed aggregate keyed by list and video.
    All keys of a window close at the same watermark, so a window arrives in
    one micro-batch; there it is joined to the list's members (NULL metrics
    for a member without rows) and written under the batch id. With
    ``feeds_out`` the three text feeds are written too, under the same id.
    """
    listed = watched(watchlist, list_name)
    rows = snapshots.join(listed, "video_id")
    keys = ("list_name", "video_id")
    metrics = closed_window_metrics(rows, size, slide, keys=keys)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # The closed windows feed several outputs; keep them instead of
        # running the windowed aggregate once per output.
        closed = batch.persist()
        grid = comparison.side_by_side(closed, listed)
        write_batch(grid.select(*COMPARISON_COLUMNS), out, batch_id)
        if feeds_out is not None:
            present = closed.where(F.col("total_views").isNotNull())
            feeds.write_metric_feeds(feeds.metric_feed_lines(present), feeds_out, batch_id)
        closed.unpersist()

    drain(metrics.writeStream.outputMode("append").foreachBatch(per_batch), checkpoint)


def stream_leaderboard(snapshots: DataFrame, out: str, checkpoint: str, n: int = 3,
                       size: str = HOUR_WINDOW[0], slide: str = HOUR_WINDOW[1]) -> None:
    """Top n by views, growth and growth ratio for each closed window, each window ranked once.

    The ranking runs per micro-batch on the closed windows it received, as an
    ordinary batch ranking, so it keeps its top-n-before-shuffle plan however
    many videos a window has.
    """
    metrics = closed_window_metrics(snapshots, size, slide).where(F.col("total_views").isNotNull())

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(ranking.leaderboard(batch, n).select(*BOARD_COLUMNS), out, batch_id)

    drain(metrics.writeStream.outputMode("append").foreachBatch(per_batch), checkpoint)


def read_metrics(spark: SparkSession, out: str) -> DataFrame:
    return read_output(spark, out, METRIC_COLUMNS)
