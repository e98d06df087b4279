"""Trends over all videos: when people watch, and which comments spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.operators.ordered import with_previous
from vidpulse.session import scratch_dir
from vidpulse.sources.store import write_parquet

HOUR_MS = 3_600_000
WEEK_HOURS = 168
# Local time is UTC+8 all year.
LOCAL_MS = 8 * HOUR_MS


def counters(snapshots: DataFrame) -> DataFrame:
    """The view counter of each video and time, the highest of several; snapshots without one are left out."""
    return snapshots.where("views is not null").groupBy("video_id", "ts_ms").agg(F.max("views").alias("views"))


def whole(value: Column, unit: int) -> Column:
    """How many whole units lie in an integer, rounded down, without a detour over doubles."""
    return ((value - F.pmod(value, F.lit(unit))) / F.lit(unit)).cast("bigint")


def viewing_hours(snapshots: DataFrame) -> DataFrame:
    """Views gained in each local hour, on workdays and at weekends, the gain between two polls spread evenly over their time.

    A span between polls gives a row for each hour of the week that it
    touches, 168 at most, however long it is.
    """
    spans = with_previous(counters(snapshots), ["views"], ["ts_ms"], ["video_id"], "before").where("before is not null").select(
        (F.col("before.ts_ms") + LOCAL_MS).alias("start"), (F.col("ts_ms") + LOCAL_MS).alias("end"), (F.col("views") - F.col("before.views")).alias("gain"))
    first, last = whole(F.col("start"), HOUR_MS), whole(F.col("end") - 1, HOUR_MS)
    touched = spans.withColumn("hour", F.explode(F.sequence(first, F.least(last, first + WEEK_HOURS - 1))))

    def before(moment: Column) -> Column:
        """Time from the start of the hour to ``moment`` that falls into this hour of any week."""
        since, week = moment - F.col("hour") * HOUR_MS, WEEK_HOURS * HOUR_MS
        return whole(since, week) * HOUR_MS + F.least(F.pmod(since, F.lit(week)), F.lit(HOUR_MS))

    share = F.col("gain") * ((before(F.col("end")) - before(F.col("start"))) / (F.col("end") - F.col("start")))
    slot = F.pmod("hour", F.lit(WEEK_HOURS))
    # Hours are counted from a Thursday, so days 2 and 3 are the weekend.
    weekend = whole(slot, 24).isin(2, 3)
    return touched.groupBy(F.when(weekend, "weekend").otherwise("workday").alias("day_type"),
                           F.format_string("%02d:00", F.pmod("hour", F.lit(24))).alias("hour_label")).agg(F.sum(share).alias("views_gained"))


def weekly_comment_trends(comments: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` texts found on most videos in each local week from Monday on, and the video where each was posted first.

    Comments are first counted for each week, text and video, so a text that
    very many comments share is spread over tasks.
    """
    day = whole(F.col("posted_s") + LOCAL_MS // 1000, 86_400)
    week = F.date_add(F.lit("1970-01-01").cast("date"), (day - F.pmod(day + 3, F.lit(7))).cast("int"))
    counts = write_parquet(comments.where("content != ''").groupBy(week.alias("week"), "content", "video_id").agg(F.count("*").alias("n"), F.min("posted_s").alias("posted_s")),
                           scratch_dir(comments.sparkSession, "comment_texts"))
    texts = counts.groupBy("week", "content").agg(F.count("*").alias("n_videos"), F.sum("n").alias("n_comments"))
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("n_videos"), F.desc("n_comments"), "content"))
    top = texts.withColumn("rank", rank).where(F.col("rank") <= n)
    firsts = counts.groupBy("content").agg(F.min(F.struct("posted_s", "video_id")).alias("first"))
    return top.join(firsts, "content").select("week", "rank", "content", "n_videos", "n_comments", F.col("first.posted_s").alias("first_posted_s"),
                                              F.col("first.video_id").alias("first_video_id"))
