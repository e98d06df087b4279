"""One serving table for all charts, kept current by streams that run until they are stopped.

The table has a row per chart point: chart, series, x and y. Each chart is a
part of its own, so the streams that feed the table never write to the same
place. Points that change (window metrics, hourly counts) are merged into a new
version of their part with each batch; points that only come (the comment
timeline) are added under the batch's id. A batch that is repeated after a
failure writes the same version again and counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.functions import DEFAULT_TZ, round2, share_percent
from vidpulse.operators import comments as comment_ops
from vidpulse.operators.comparison import latest_windows
from vidpulse.operators.watchlist import select_videos
from vidpulse.operators.windows import LIVE_WINDOW, window_extremes
from vidpulse.sources.store import read_if_there
from vidpulse.streaming.runner import BATCH, start, write_batch

POINTS = ["chart", "series", "x", "y"]


def _point(chart: str, series: Column, x: Column, y: Column) -> Column:
    return F.struct(F.lit(chart).alias("chart"), series.cast("string").alias("series"), x.cast("double").alias("x"), y.cast("double").alias("y"))


class Dashboard:
    """The streams that feed a dashboard's table, and the table itself."""

    def __init__(self, spark: SparkSession, path: str, keep_windows: int = 10, tz: str = DEFAULT_TZ):
        self.spark, self.path, self.keep_windows, self.tz = spark, path, keep_windows, tz
        self.queries: list[StreamingQuery] = []

    def _merge(self, part: str, rows: DataFrame, merge: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Write the next version of a part: what ``merge`` makes of its last version and ``rows`` together."""
        before = read_if_there(self.spark, f"{self.path}/{part}")
        if before is not None:
            rows = rows.unionByName(before.where(F.col(BATCH) == batch_id - 1).select(*rows.columns))
        write_batch(merge(rows), f"{self.path}/{part}", batch_id)

    def follow_views(self, snapshots: DataFrame, watchlist: DataFrame, list_name: str, every: str | None = "1 second") -> None:
        """Charts 'views', 'growth' and 'ratio': the listed videos' metrics in the latest windows that have any.

        Only the extremes of these windows are kept. A window that falls out
        can never come back, so rows may arrive in any order.
        """
        def merge(extremes: DataFrame) -> DataFrame:
            merged = extremes.groupBy("window_end_ms", "video_id").agg(F.max("highest").alias("highest"), F.min("lowest").alias("lowest"))
            return latest_windows(merged, self.keep_windows)

        def per_batch(batch: DataFrame, batch_id: int) -> None:
            extremes = window_extremes(select_videos(batch, watchlist, list_name), *LIVE_WINDOW).select(
                "window_end_ms", "video_id", F.col("total_views").alias("highest"), F.col("lowest_views").alias("lowest"))
            self._merge("windows", extremes, merge, batch_id)

        self.queries.append(start(snapshots.writeStream.foreachBatch(per_batch), f"{self.path}/checkpoints/views", every))

    def follow_comments(self, comments: DataFrame, watchlist: DataFrame, list_name: str, read_dim: Callable[[], DataFrame],
                        every: str | None = "1 second") -> None:
        """Charts 'hours', all comments by local hour, and 'timeline', each comment of the listed videos.

        A timeline point takes its video's duration from the dimension as it is when the comment arrives.
        """
        def per_batch(batch: DataFrame, batch_id: int) -> None:
            self._merge("hours", comment_ops.hourly_profile(batch, self.tz),
                        lambda counts: counts.groupBy("day_type", "hour_label").agg(F.sum("n_comments").alias("n_comments")), batch_id)
            timeline = comment_ops.comment_timeline(select_videos(batch, watchlist, list_name), read_dim())
            write_batch(timeline.select("video_id", "position", "posted_s"), f"{self.path}/timeline", batch_id)

        self.queries.append(start(comments.writeStream.foreachBatch(per_batch), f"{self.path}/checkpoints/comments", every))

    def wait_for_input(self) -> None:
        """Wait until all that has arrived so far is served."""
        for query in self.queries:
            if query.isActive:
                query.processAllAvailable()

    def stop(self) -> None:
        """Stop all streams. A new dashboard on the same path goes on from here."""
        for query in self.queries:
            query.stop()
        self.queries.clear()

    def points(self) -> DataFrame:
        """The table as it is now."""
        parts = {name: read_if_there(self.spark, f"{self.path}/{name}") for name in ("windows", "hours", "timeline")}
        for name in ("windows", "hours"):
            if (versions := parts[name]) is not None:
                parts[name] = versions.join(versions.agg(F.max(BATCH).alias(BATCH)), BATCH, "left_semi")
        growth, end = F.try_subtract("highest", "lowest"), F.col("window_end_ms")
        charts = {
            "windows": F.array(_point("views", F.col("video_id"), end, F.col("highest")), _point("growth", F.col("video_id"), end, growth),
                               _point("ratio", F.col("video_id"), end, round2(share_percent(growth, F.col("highest"))))),
            "hours": F.array(_point("hours", F.col("day_type"), F.substring("hour_label", 1, 2), F.col("n_comments"))),
            "timeline": F.array(_point("timeline", F.col("video_id"), F.col("position"), F.col("posted_s"))),
        }
        points = self.spark.createDataFrame([], "chart string, series string, x double, y double")
        for name, rows in parts.items():
            if rows is not None:
                points = points.union(rows.select(F.inline(charts[name])))
        return points
