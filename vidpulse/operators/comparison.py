"""Side-by-side comparisons, recent-window selections and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import DEFAULT_TZ, local_clock, local_from_millis, percent_of, round2


def side_by_side(metrics: DataFrame, listed: DataFrame,
                 columns: tuple[str, ...] = ("total_views", "growth", "growth_pct")) -> DataFrame:
    """One row per reported window and listed video, NULL metrics where a video has no row.

    ``metrics`` holds window rows of listed videos (list_name, window_end_ms,
    video_id and ``columns``); ``listed`` holds the lists (list_name,
    video_id, distinct). A list's reported windows are those where any of its
    videos has a row. Windows of a list are joined to the members of that
    list on the list name, which yields at most windows times list length
    rows, and the grid is then matched to the metrics.
    """
    windows = metrics.select("list_name", "window_end_ms").distinct()
    grid = windows.join(listed.select("list_name", "video_id"), "list_name")
    keys = ["list_name", "window_end_ms", "video_id"]
    if "growth_pct" in columns:
        metrics = metrics.withColumn("growth_pct", round2(percent_of(F.col("growth"), F.col("total_views"))))
    return (grid.join(metrics.select(*keys, *columns), keys, "left")
            .select(*keys, *columns))


def compare_videos(metrics: DataFrame, video_ids: list[int], metric: str = "total_views") -> DataFrame:
    """One row per window, one column per watched video (named by its id), ids descending.

    The wide form of the comparison: a pivot over the given ids, so the
    column set is fixed by the list, not by the data; a video without a row
    in a window gets NULL. Only windows holding a listed video appear.
    """
    ids = sorted(set(video_ids), reverse=True)
    listed = metrics.where(F.col("video_id").isin(ids))
    wide = listed.groupBy("window_end_ms").pivot("video_id", ids).agg(F.first(metric))
    return wide.select("window_end_ms", *[F.col(str(i)) for i in ids])


def latest_windows(metrics: DataFrame, n: int = 10) -> DataFrame:
    """Rows of the n most recent window ends that have any row (all, if fewer).

    The distinct ends are reduced to the n largest (a top-n of at most n
    rows, which bounds the broadcast), then the metrics are semi-joined to them.
    """
    ends = metrics.select("window_end_ms").distinct().orderBy(F.col("window_end_ms").desc()).limit(n)
    return metrics.join(F.broadcast(ends), "window_end_ms", "left_semi")


def number_in_order(values: DataFrame, column: str, bucket_width: int) -> DataFrame:
    """Number distinct values 1, 2, ... in ascending order without a single-task sort.

    Values are numbered within buckets of ``bucket_width`` (a window per
    bucket, spread over tasks); each bucket is then offset by the running
    total of the bucket sizes before it, a running sum over one small row
    per bucket.
    """
    bucketed = values.withColumn("_bucket", F.floor(F.col(column) / F.lit(bucket_width)))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(column))
    return (bucketed.withColumn("_n", within).join(offsets, "_bucket")
            .select(*values.columns, (F.col("_n") + F.col("_offset")).alias("n")))


DAY_MS = 86_400_000


def replay_pages(metrics: DataFrame, first_page: int = 10, after: int | None = None) -> DataFrame:
    """Number every row with the page that serves it when history is replayed oldest first.

    Page 1 holds the ``first_page`` oldest window ends, each later page the
    next single window end. With ``after`` (the last window end already
    served) paging starts strictly after it. The distinct window ends are
    numbered in order per day (``number_in_order``) and rows get their page
    by a join on the window end.
    """
    if after is not None:
        metrics = metrics.where(F.col("window_end_ms") > F.lit(after))
    ends = metrics.select("window_end_ms").distinct()
    numbered = number_in_order(ends, "window_end_ms", DAY_MS)
    pages = numbered.select("window_end_ms",
                            F.greatest(F.col("n") - F.lit(first_page - 1), F.lit(1)).cast("int").alias("page"))
    return metrics.join(pages, "window_end_ms")


def metric_series(metrics: DataFrame, value: str = "total_views", n: int = 10,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    """Per video, its ``value`` over the n latest windows, labelled with local 'HH:mm' of the end.

    Columns: video_id, labels (ascending by window end), vals (aligned). Each
    video collects at most n points.
    """
    recent = latest_windows(metrics, n)
    points = recent.select("video_id", F.struct(
        F.col("window_end_ms"),
        local_clock(local_from_millis(F.col("window_end_ms"), tz)).alias("label"),
        F.col(value).alias("val")).alias("p"))
    series = points.groupBy("video_id").agg(F.sort_array(F.collect_list("p")).alias("ps"))
    return series.select("video_id",
                         F.transform("ps", lambda p: p["label"]).alias("labels"),
                         F.transform("ps", lambda p: p["val"]).alias("vals"))
