"""Sliding event-time windows over cumulative counters.

One aggregate serves every view metric: per video and window the highest and
lowest counter. Total views, growth and growth ratio are projections of it,
and Catalyst prunes whichever of the two aggregates a projection does not use.
The aggregate is partial before the shuffle and final after it, so a video
polled very often (a hot key) shrinks to one row per window and task before
anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import local_from_millis, round2
from vidpulse.functions.time import in_time_range

EVENT_TIME = "event_time"

# Window settings: the leaderboard job's hour sliding by half an hour, and
# the live comparison's five minutes sliding by two.
HOUR_WINDOW = ("1 hour", "30 minutes")
LIVE_WINDOW = ("5 minutes", "2 minutes")


def with_event_time(rows: DataFrame, delay: str | None = None, ts_ms: str = "ts_ms") -> DataFrame:
    """Add the poll time as an event-time column, with a watermark when ``delay`` is given.

    On a stream the watermark is the largest event time seen minus ``delay``;
    a window is final (and emitted once) when its end is at or before it, and
    rows for windows that are already final are dropped. Rows whose time lies
    outside Spark's timestamp range cannot be placed in a window and are left
    out.
    """
    out = (rows.where(in_time_range(F.col(ts_ms), "ms"))
           .withColumn(EVENT_TIME, F.timestamp_millis(F.col(ts_ms))))
    if delay is not None:
        out = out.withWatermark(EVENT_TIME, delay)
    return out


def interval_ms(interval: str) -> int:
    """Milliseconds of a window setting such as '5 minutes' or '1 hour'."""
    count, unit = interval.split()
    return int(count) * {"second": 1_000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}[unit.removesuffix("s")]


def window_ends(ts_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """The ends of all half-open windows that hold a time, for any time; windows start at multiples of ``slide_ms``.

    Left out are only windows that begin or end beyond 64 bits themselves.
    """
    latest = F.try_subtract(ts_ms, F.pmod(ts_ms, F.lit(slide_ms)))
    ends = F.array(*(F.try_add(latest, F.lit(size_ms - k * slide_ms)) for k in range(-(-size_ms // slide_ms))))
    return F.filter(ends, lambda end: (end > ts_ms) & F.try_subtract(end, F.lit(size_ms)).isNotNull())


def window_extremes(rows: DataFrame, size: str, slide: str, value: str = "views",
                    skip_nulls: bool = True, keys: tuple[str, ...] = ("video_id",)) -> DataFrame:
    """Highest and lowest ``value`` per sliding window and video: window_start_ms, window_end_ms, keys, total_views, lowest_views.

    Windows are half-open [start, end) with starts at multiples of ``slide``
    after the epoch; a row joins every window holding its time. ``rows`` needs
    ``video_id``, ``value`` and either the event-time column (streams) or
    ``ts_ms``, which may be any 64-bit time. With ``skip_nulls`` NULL counters
    are dropped before the shuffle; without it a window and video whose
    counters are all NULL still gives a row, with NULL extremes. ``keys`` are
    the grouping columns besides the window.
    """
    if skip_nulls:
        rows = rows.where(F.col(value).isNotNull())
    extremes = [F.max(value).alias("total_views"), F.min(value).alias("lowest_views")]
    if EVENT_TIME in rows.columns:
        found = rows.select(*keys, value, EVENT_TIME).groupBy(F.window(EVENT_TIME, size, slide).alias("window"), *keys).agg(*extremes)
        start, end = F.unix_millis("window.start"), F.unix_millis("window.end")
    else:
        ends = F.explode(window_ends(F.col("ts_ms"), interval_ms(size), interval_ms(slide)))
        found = rows.select(*keys, value, ends.alias("window_end_ms")).groupBy("window_end_ms", *keys).agg(*extremes)
        start, end = F.col("window_end_ms") - interval_ms(size), F.col("window_end_ms")
    return found.select(start.alias("window_start_ms"), end.alias("window_end_ms"), *keys, "total_views", "lowest_views")


def growth_ratio(total: Column, growth: Column) -> Column:
    """growth / total as a double; NULL when total is 0."""
    return F.try_divide(growth.cast("double"), total.cast("double"))


def metrics_from_extremes(extremes: DataFrame, keys: tuple[str, ...] = ("video_id",)) -> DataFrame:
    """Project the per-window extremes into the view metrics.

    growth is highest minus lowest (0 for one sample; a falling counter still
    gives a positive value), growth_ratio is growth over the highest counter
    and growth_pct is that ratio as a percentage rounded half up to two
    decimals.
    """
    total = F.col("total_views")
    growth = F.try_subtract(total, F.col("lowest_views"))
    ratio = growth_ratio(total, growth)
    return extremes.select(
        "window_start_ms",
        "window_end_ms",
        *keys,
        total.alias("total_views"),
        growth.alias("growth"),
        ratio.alias("growth_ratio"),
        round2(ratio * F.lit(100.0)).alias("growth_pct"),
    )


def window_metrics(snapshots: DataFrame, size: str = HOUR_WINDOW[0], slide: str = HOUR_WINDOW[1],
                   value: str = "views") -> DataFrame:
    """View metrics per video and sliding window, over non-NULL counters.

    Columns: window_start_ms, window_end_ms, video_id, total_views, growth,
    growth_ratio, growth_pct. Repeated snapshot rows change nothing because
    only the extremes matter.
    """
    return metrics_from_extremes(window_extremes(snapshots, size, slide, value))


def daily_metrics(snapshots: DataFrame, tz: str, value: str = "views") -> DataFrame:
    """Highest counter and growth per video and local calendar day (a tumbling day window)."""
    day = F.to_date(local_from_millis(F.col("ts_ms"), tz))
    return (snapshots.where(F.col(value).isNotNull() & in_time_range(F.col("ts_ms"), "ms"))
            .groupBy("video_id", day.alias("day"))
            .agg(F.max(value).alias("total_views"), F.min(value).alias("lowest_views"))
            .select("video_id", "day", "total_views",
                    F.try_subtract(F.col("total_views"), F.col("lowest_views")).alias("growth")))


def comments_beside_growth(comments: DataFrame, snapshots: DataFrame, size: str = HOUR_WINDOW[0],
                           slide: str = HOUR_WINDOW[1]) -> DataFrame:
    """Comments posted per video and sliding window, next to that window's view metrics.

    Both sides are aggregated on the same keys (the window and the video), so
    each arrives hash-partitioned on them and the join adds no shuffle of its
    own. Columns: window_end_ms, video_id, n_comments, total_views, growth
    (the last two NULL where the video has no counter in the window).
    """
    ends = F.explode(window_ends(F.col("posted_s") * 1000, interval_ms(size), interval_ms(slide)))
    counts = (comments.where(in_time_range(F.col("posted_s"), "s")).select("video_id", ends.alias("window_end_ms"))
              .groupBy("window_end_ms", "video_id").agg(F.count(F.lit(1)).alias("n_comments")))
    joined = counts.join(window_extremes(snapshots, size, slide), ["window_end_ms", "video_id"], "left")
    return joined.select("window_end_ms", "video_id", "n_comments", "total_views",
                         F.try_subtract(F.col("total_views"), F.col("lowest_views")).alias("growth"))
