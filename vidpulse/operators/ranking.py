"""Per-window top-N rankings and the printable leaderboard report.

Rankings use ``row_number`` over a window partitioned by the window end and
filtered to the first N. Spark plans this as a ``WindowGroupLimit`` on both
sides of the shuffle, so each task sends at most N rows per window, however
many videos a window holds. Ties break on the smaller video id, so results
do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import DEFAULT_TZ, local_datetime_text, local_from_millis, percent_text

# Metric names as they appear in the leaderboard, with the column each ranks on.
METRICS = {"views": "total_views", "growth": "growth", "ratio": "growth_ratio"}


def top_by(metrics: DataFrame, column: str, n: int = 3, per: str = "window_end_ms",
           tie: str = "video_id") -> DataFrame:
    """Rows ranked 1..n per ``per`` by ``column`` descending, NULLs last, ties by the smaller ``tie``."""
    order = Window.partitionBy(per).orderBy(F.col(column).desc_nulls_last(), F.col(tie).asc())
    return (metrics.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n))


def top_by_views(metrics: DataFrame, n: int = 3) -> DataFrame:
    return top_by(metrics, "total_views", n)


def top_by_growth(metrics: DataFrame, n: int = 3) -> DataFrame:
    return top_by(metrics, "growth", n)


def top_by_growth_ratio(metrics: DataFrame, n: int = 3) -> DataFrame:
    """Ranked on the unrounded ratio; a NULL ratio (highest counter 0) ranks last."""
    return top_by(metrics, "growth_ratio", n)


def owner_growth(metrics: DataFrame, video_dim: DataFrame) -> DataFrame:
    """Summed view growth and number of videos per window and owner.

    Videos without a dimension row have no known owner and are left out.
    The lookup joins one row per video and window to the dimension.
    """
    owned = metrics.join(video_dim.select("video_id", "owner"), "video_id")
    return (owned.groupBy("window_end_ms", "owner")
            .agg(F.sum("growth").alias("growth"), F.count(F.lit(1)).alias("n_videos")))


def leaderboard(metrics: DataFrame, n: int = 3) -> DataFrame:
    """Top n per window for each of the three metrics, in one shuffle.

    Each metric row is repeated once per metric name with that metric as its
    sort key (an integer key for views and growth, a double key for the
    ratio), then ranked per (window, metric). Every output row carries all
    three metrics of its video. Columns: window_end_ms, metric, rank,
    video_id, total_views, growth, growth_ratio.
    """
    keyed = F.array(
        F.struct(F.lit("views").alias("metric"), F.col("total_views").alias("int_key"),
                 F.lit(None).cast("double").alias("real_key")),
        F.struct(F.lit("growth").alias("metric"), F.col("growth").alias("int_key"),
                 F.lit(None).cast("double").alias("real_key")),
        F.struct(F.lit("ratio").alias("metric"), F.lit(None).cast("bigint").alias("int_key"),
                 F.col("growth_ratio").alias("real_key")),
    )
    stacked = (metrics.select("window_end_ms", "video_id", "total_views", "growth", "growth_ratio",
                              F.explode(keyed).alias("k"))
               .select("*", "k.metric", "k.int_key", "k.real_key").drop("k"))
    order = (Window.partitionBy("window_end_ms", "metric")
             .orderBy(F.col("int_key").desc_nulls_last(), F.col("real_key").desc_nulls_last(),
                      F.col("video_id").asc()))
    return (stacked.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("window_end_ms", "metric", "rank", "video_id", "total_views", "growth", "growth_ratio"))


def leaderboard_report(board: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One printable report per window from ``leaderboard`` rows.

    The report is a line of 36 '=' signs, the window end as local
    'yyyy-MM-dd HH:mm:ss' (in milliseconds where no calendar reaches), then the three numbered rankings (views, growth,
    ratio as a two-decimal percentage or 'NaN'), each line ending with a line
    feed. Grouping is per window over at most 3 * n ranked rows.
    """
    line = (F.when(F.col("metric") == "views",
                   F.format_string("No.%d: video %d total views: %d\n", "rank", "video_id", "total_views"))
            .when(F.col("metric") == "growth",
                  F.format_string("No.%d: video %d growth: %d\n", "rank", "video_id", "growth"))
            .otherwise(F.concat(F.format_string("No.%d: video %d ratio: ", "rank", "video_id"),
                                percent_text(F.col("growth_ratio")), F.lit("%\n"))))
    position = F.when(F.col("metric") == "views", 0).when(F.col("metric") == "growth", 1).otherwise(2)
    entry = F.struct(position.alias("pos"), F.col("rank"), line.alias("text"))
    lines = (board.select("window_end_ms", entry.alias("l"))
             .groupBy("window_end_ms")
             .agg(F.sort_array(F.collect_list("l")).alias("lines")))

    def section(pos: int):
        picked = F.filter(F.col("lines"), lambda x: x["pos"] == pos)
        return F.array_join(F.transform(picked, lambda x: x["text"]), "")

    report = F.concat(
        F.lit("=" * 36 + "\n"),
        F.coalesce(local_datetime_text(local_from_millis(F.col("window_end_ms"), tz)), F.col("window_end_ms").cast("string")), F.lit("\n"),
        F.lit("Top by total views:\n"), section(0),
        F.lit("Top by growth:\n"), section(1),
        F.lit("Top by growth ratio:\n"), section(2),
    )
    return lines.select("window_end_ms", report.alias("report"))
