"""Reports on videos: how they take off, where they are commented, how well they are tracked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.operators.ordered import running_sum
from vidpulse.sources.store import write_parquet
from vidpulse.session import scratch_dir

LAUNCH_AGES = (1, 6, 24, 72, 168)
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def latest_known(value: str) -> Column:
    """The non-null value with the largest ts_ms, the highest of several; an aggregate that tasks prepare before the shuffle."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct("ts_ms", value)))[value]


def launch_curves(snapshots: DataFrame, video_dim: DataFrame, ages: tuple[int, ...] = LAUNCH_AGES) -> DataFrame:
    """Views of each video at fixed hours after its upload, and its rank among all videos of that age.

    An age is covered if snapshots lie both between the upload and that moment
    and at or after it. Videos with equal views share a rank.
    """
    videos = video_dim.select("video_id", (F.col("created_s") * 1000).alias("created_ms"))
    rows = snapshots.where("views is not null").select("video_id", "views", "ts_ms").join(videos, "video_id").where("ts_ms >= created_ms")
    at = {age: F.max(F.when(F.col("ts_ms") <= F.col("created_ms") + age * HOUR_MS, F.struct("ts_ms", "views"))) for age in ages}
    curves = rows.groupBy("video_id", "created_ms").agg(F.max("ts_ms").alias("last_ms"), *(value.alias(f"at{age}") for age, value in at.items()))
    points = F.inline(F.array(*(F.struct(F.lit(age).alias("age_hours"), F.col(f"at{age}.views").alias("views")) for age in ages)))
    curves = curves.select("video_id", "created_ms", "last_ms", points).where("views is not null and last_ms >= created_ms + age_hours * 3600000L")
    curves = write_parquet(curves.select("video_id", "age_hours", "views"), scratch_dir(snapshots.sparkSession, "launch_curves"))
    # A rank counts the videos with more views: all of the age, less those with as many or fewer.
    counts = running_sum(curves.groupBy("age_hours", "views").agg(F.count("*").alias("n")), "n", ["views"], ["age_hours"], "fewer")
    totals = curves.groupBy("age_hours").agg(F.count("*").alias("total"))
    ranks = counts.join(F.broadcast(totals), "age_hours").select("age_hours", "views", (F.col("total") - F.col("fewer") - F.col("n") + 1).alias("rank"))
    return curves.join(ranks, ["age_hours", "views"]).select("video_id", "age_hours", "views", "rank")


def video_highlights(comments: DataFrame, stretch_s: int = 10, n: int = 3) -> DataFrame:
    """The ``n`` stretches of each video with most comments, and the text that is repeated most often in each.

    Texts are counted first, so a stretch that draws a large share of all
    comments reaches one task only as its different texts, and those as what
    each task makes of them.
    """
    offset = F.col("offset_s")
    placed = comments.where((offset >= 0) & (offset < float("inf"))).select("video_id", (offset - offset % stretch_s).alias("start_s"), "content")
    texts = placed.groupBy("video_id", "start_s", "content").agg(F.count("*").alias("n"))
    # The smallest of (-n, text): the most frequent, then the first by its bytes.
    stretches = texts.groupBy("video_id", "start_s").agg(F.sum("n").alias("n_comments"), F.min(F.struct((-F.col("n")).alias("n"), "content")).alias("top"))
    rank = F.row_number().over(Window.partitionBy("video_id").orderBy(F.desc("n_comments"), "start_s"))
    return stretches.withColumn("rank", rank).where(F.col("rank") <= n).select("video_id", "rank", "start_s", "n_comments", F.col("top.content").alias("top_content"))


def longest_gaps(polls: DataFrame) -> DataFrame:
    """Per video the last of its polls (fetched_ms) and the longest time between two in a row, null for a single poll.

    A day of a video is summed up first (first and last poll, longest gap), so
    that a video with very many polls is spread over tasks; the days, few per
    video, are then put together.
    """
    day = F.floor(F.col("fetched_ms") / DAY_MS)
    polls = polls.select("video_id", "fetched_ms", day.alias("day"))
    gap = F.col("fetched_ms") - F.lag("fetched_ms").over(Window.partitionBy("video_id", "day").orderBy("fetched_ms"))
    days = polls.withColumn("gap", gap).groupBy("video_id", "day").agg(
        F.min("fetched_ms").alias("first"), F.max("fetched_ms").alias("last"), F.max("gap").alias("gap"))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("video_id").orderBy("day"))
    return days.withColumn("between", between).groupBy("video_id").agg(
        F.max("last").alias("last_good_ms"), F.max(F.greatest("gap", "between")).alias("longest_gap_ms"))


def tracking_coverage(listed: DataFrame, polls: DataFrame, good_polls: DataFrame) -> DataFrame:
    """How well each listed or polled video is tracked.

    ``listed`` has video_id; ``polls`` (fetch_id, video_id) and ``good_polls``
    (fetch_id, video_id, fetched_ms) hold each poll once.
    """
    counts = polls.groupBy("video_id").agg(F.count("*").alias("n_polls"))
    good = good_polls.groupBy("video_id").agg(F.count("*").alias("n_good"))
    listed = listed.select("video_id").distinct().withColumn("listed", F.lit(True))
    found = counts.join(listed, "video_id", "full").join(good, "video_id", "left").join(longest_gaps(good_polls), "video_id", "left")
    return found.fillna(False, ["listed"]).fillna(0, ["n_polls", "n_good"]).select(
        "video_id", "listed", "n_polls", "n_good", "last_good_ms", "longest_gap_ms")


def video_scorecard(snapshots: DataFrame, comments: DataFrame, video_dim: DataFrame) -> DataFrame:
    """Every video of any of the tables: title and owner, latest counters, engagement per view and comments per minute."""
    counters = ["views", "likes", "shares", "coins"]
    latest = snapshots.groupBy("video_id").agg(*(latest_known(name).alias(name) for name in counters))
    counts = comments.groupBy("video_id").agg(F.count("*").alias("n_comments"))
    dim = video_dim.select("video_id", "title", "owner", "duration_s")
    found = latest.join(counts, "video_id", "full").join(dim, "video_id", "full").fillna(0, ["n_comments"])
    acts = F.col("likes").cast("double") + F.col("shares") + F.col("coins")
    return found.select("video_id", "title", "owner", *counters, F.try_divide(acts, F.col("views").cast("double")).alias("engagement"), "n_comments",
                        F.try_divide(F.col("n_comments") * 60.0, F.col("duration_s").cast("double")).alias("comments_per_minute"))
