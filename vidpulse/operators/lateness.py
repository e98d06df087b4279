"""Rows that arrive after a window they belong to was closed, and what that did to the window's metrics.

A window closes as soon as any row with a time at or past its end has arrived.
Which rows came too late therefore depends on the highest time among all rows
that arrived before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.operators.ordered import running_max
from vidpulse.operators.windows import window_ends

# Five minutes, sliding by two.
SIZE_MS, SLIDE_MS = 300_000, 120_000
ARRIVAL = ["arrived_ms", "arrival_id"]


def with_lateness(arrivals: DataFrame, carried: int | None = None) -> DataFrame:
    """Each arrival once per window it belongs to: window_end_ms, video_id, views and late_ms.

    late_ms says how far the highest time seen before was past the window's
    end; it is null for rows in time. ``carried`` is the highest time of
    arrivals before these.
    """
    rows = running_max(arrivals.select(*ARRIVAL, "ts_ms", "video_id", "views"), "ts_ms", ARRIVAL, "seen_ms")
    rows = rows.withColumn("seen_ms", F.greatest("seen_ms", F.lit(carried).cast("bigint")))
    rows = rows.select("seen_ms", "video_id", "views", F.explode(window_ends(F.col("ts_ms"), SIZE_MS, SLIDE_MS)).alias("window_end_ms"))
    late = F.when(F.col("seen_ms") >= F.col("window_end_ms"), F.col("seen_ms") - F.col("window_end_ms"))
    return rows.select("window_end_ms", "video_id", "views", late.alias("late_ms"))


def late_rows(rows: DataFrame) -> DataFrame:
    """Per window and video with late rows: how many there were and how late the latest was."""
    return (rows.where("late_ms is not null").groupBy("window_end_ms", "video_id")
            .agg(F.count("*").alias("n_late"), F.max("late_ms").alias("max_late_ms")))


def published_and_full(rows: DataFrame) -> DataFrame:
    """Per window and video the metrics from the rows in time, as a live job published them, and from all rows."""
    in_time = F.when(F.col("late_ms").isNull(), F.col("views"))
    extremes = rows.where("views is not null").groupBy("window_end_ms", "video_id").agg(
        F.max(in_time).alias("published_views"), F.min(in_time).alias("published_lowest"), F.max("views").alias("total_views"), F.min("views").alias("lowest"))
    return extremes.select("window_end_ms", "video_id", "published_views", F.try_subtract("published_views", "published_lowest").alias("published_growth"),
                           "total_views", F.try_subtract("total_views", "lowest").alias("growth"))


def corrections(windows: DataFrame) -> DataFrame:
    """The windows and videos whose published metrics differ from the full ones."""
    return windows.where(~F.col("published_views").eqNullSafe(F.col("total_views")) | ~F.col("published_growth").eqNullSafe(F.col("growth")))
