"""What stored polls tell over time: a digest of each day, versions of a video's description, and comments missed between polls.

A video may be polled far more often than all others, so polls are compared
with the ones before them over ranges of time, not in one task for each video.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import COMMENT_ELEMENT, local_from_millis, long_or_null
from vidpulse.operators.dedup import IDENTITY, POLL_ORDER, keep_first_poll
from vidpulse.operators.ordered import with_previous

DESCRIPTION = ["title", "owner", "created_s", "duration_s"]


def local_day(epoch_ms: Column) -> Column:
    return local_from_millis(epoch_ms).cast("date")


def daily_digest(polls: DataFrame, good_polls: DataFrame, elements: DataFrame) -> DataFrame:
    """A row for each local day with polls: how many were made and good, new comments, views gained, and who gained most.

    ``polls`` (fetch_id, fetched_ms) and ``good_polls`` (also video_id, views,
    title) hold each poll once; ``elements`` are the comments of good polls. A
    poll gains what its counter has above that of the video's good poll before
    it, nothing where either has none.
    """
    day = local_day(F.col("fetched_ms")).alias("day")
    made = polls.groupBy(day).agg(F.count("*").alias("n_polls"))
    new = keep_first_poll(elements, IDENTITY).groupBy(day).agg(F.count("*").alias("new_comments"))
    gains = with_previous(good_polls.select("fetch_id", "fetched_ms", "video_id", "views", "title"), ["views"], POLL_ORDER, ["video_id"], "before", known="views")
    gain = F.coalesce(F.col("views") - F.col("before.views"), F.lit(0))
    videos = gains.groupBy(day, "video_id").agg(F.count("*").alias("n_good"), F.sum(gain).alias("gain"), F.max(F.struct(*POLL_ORDER, "title")).alias("last"))
    good = videos.groupBy("day").agg(F.sum("n_good").alias("n_good"), F.sum("gain").alias("views_gained"),
                                     F.min(F.struct((-F.col("gain")).alias("loss"), "video_id", F.col("last.title").alias("title"))).alias("top"))
    return (made.join(good, "day", "left").join(new, "day", "left").fillna(0, ["n_good", "new_comments", "views_gained"])
            .select("day", "n_polls", "n_good", "new_comments", "views_gained", F.col("top.video_id").alias("top_video_id"), F.col("top.title").alias("top_title")))


def description_versions(good_polls: DataFrame) -> DataFrame:
    """Each version of a video's title, owner, creation time and duration: when it applied, and the views gained meanwhile.

    ``good_polls`` hold each poll once: fetch_id, fetched_ms, aid, views and
    the description. A version is an unbroken run of equal descriptions, nulls
    being equal; one that returns is a new version.
    """
    polls = good_polls.where("aid is not null").select(F.col("aid").alias("video_id"), *POLL_ORDER, *DESCRIPTION, "views")
    marked = with_previous(polls, DESCRIPTION, POLL_ORDER, ["video_id"], "before")
    same = F.col("before").isNotNull()
    for name in DESCRIPTION:
        same &= F.col(name).eqNullSafe(F.col(f"before.{name}"))
    # Few polls change a description, so one task may order those of a video.
    in_time = Window.partitionBy("video_id").orderBy(*POLL_ORDER)
    starts = marked.where(~same).withColumn("version", F.row_number().over(in_time)).withColumn("next", F.lead(F.struct("fetched_ms", "views")).over(in_time))
    last = polls.groupBy("video_id").agg(F.max(F.struct(*POLL_ORDER, "views")).alias("last"))
    end = F.when(F.col("next").isNotNull(), F.col("next.views")).otherwise(F.col("last.views"))
    return starts.join(last, "video_id").select("video_id", "version", *DESCRIPTION, F.col("fetched_ms").alias("from_ms"),
                                                F.col("next.fetched_ms").alias("until_ms"), (end - F.col("views")).alias("views_gained"))


def missed_comments(polls: DataFrame, documents: DataFrame) -> DataFrame:
    """Full comment documents that share no comment with the one before: the site may have dropped comments in between.

    ``polls`` has fetch_id, video_id and fetched_ms, ``documents`` fetch_id,
    cid and body; repeated rows count once. A document states the number of
    latest comments that it holds at most. Comments are compared by 64-bit
    hashes of their whole elements, so that no text is shuffled.
    """
    limit = F.regexp_extract("body", "<maxlimit>([0-9]+)</maxlimit>", 1).try_cast("bigint")
    posted = F.transform(F.regexp_extract_all("body", F.lit(COMMENT_ELEMENT), 1), lambda p: long_or_null(F.get(F.split(p, ","), F.lit(4))))
    comments = F.array_distinct(F.transform(F.regexp_extract_all("body", F.lit(COMMENT_ELEMENT), 0), lambda element: F.xxhash64(element)))
    read = (documents.withColumn("full_at", limit).where("full_at > 0").select("fetch_id", "cid", "full_at", comments.alias("comments"), posted.alias("posted"))
            .select("fetch_id", "cid", "full_at", "comments", F.array_min("posted").alias("first_s"), F.array_max("posted").alias("last_s")).distinct())
    placed = read.join(polls.select("fetch_id", "video_id", "fetched_ms").distinct(), "fetch_id")
    found = with_previous(placed, ["comments", "last_s"], POLL_ORDER, ["cid"], "before")
    lost = F.col("before").isNotNull() & (F.size("comments") >= F.col("full_at")) & ~F.arrays_overlap("comments", "before.comments")
    return found.where(lost).select("fetch_id", F.col("before.fetch_id").alias("prev_fetch_id"), "video_id", F.col("before.last_s").alias("from_s"), F.col("first_s").alias("to_s"))
