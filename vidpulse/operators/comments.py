"""Comment analytics: local calendar tags, hourly profiles, timeline placement and length bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import (
    DEFAULT_TZ,
    day_type,
    hour_label,
    length_band,
    local_datetime_text,
    calendar_seconds,
    local_from_seconds,
    round2,
    utf16_length,
)

DAY_TYPES = ("workday", "weekend")


def tag_calendar(comments: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Add the local 'HH:00' label and the day type ('workday' or 'weekend') of each posting time."""
    local = local_from_seconds(calendar_seconds(F.col("posted_s")), tz)
    return comments.withColumns({"hour_label": hour_label(local), "day_type": day_type(local)})


def hourly_profile(comments: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Comments per day type and local hour, over all videos and dates.

    Totals, not per-day means; hours without comments have no row. There are
    at most 48 groups, so the aggregate is almost entirely map-side.
    """
    return (tag_calendar(comments.select("posted_s"), tz)
            .groupBy("day_type", "hour_label")
            .agg(F.count(F.lit(1)).alias("n_comments")))


def hourly_comparison(profile: DataFrame) -> DataFrame:
    """Workday and weekend counts side by side on the hours either has, 0 where one has none."""
    def count_of(kind: str):
        return F.coalesce(F.sum(F.when(F.col("day_type") == kind, F.col("n_comments"))), F.lit(0)).cast("bigint")

    return profile.groupBy("hour_label").agg(*(count_of(k).alias(k) for k in DAY_TYPES))


def with_duration(comments: DataFrame, video_dim: DataFrame) -> DataFrame:
    """Each comment with its video's duration (NULL when the dimension lacks the video).

    A left join on the dimension key: comments are never dropped or
    multiplied. Spark broadcasts the dimension when its measured size is under
    the broadcast threshold and otherwise sort-merge joins; adaptive execution
    splits the partition of a hot video.
    """
    return comments.join(video_dim.select("video_id", "duration_s"), "video_id", "left")


def position(offset_s, duration_s):
    """offset / duration rounded half up to two decimals; not clamped; NULL for a NULL or 0 duration."""
    return round2(F.try_divide(offset_s.cast("double"), duration_s.cast("double")))


def comment_timeline(comments: DataFrame, video_dim: DataFrame) -> DataFrame:
    """One row per comment: position on its video's timeline, posting time, id, UTF-16 length, text."""
    joined = with_duration(comments, video_dim)
    return joined.select(
        position(F.col("offset_s"), F.col("duration_s")).alias("position"),
        "posted_s", "video_id",
        utf16_length(F.col("content")).alias("content_len"),
        "content",
    )


def label_timeline(timeline: DataFrame, tz: str = DEFAULT_TZ, max_len: int = 40, bands: int = 5) -> DataFrame:
    """Add the length band (1..bands over 0..max_len, NULL above) and the local posting time text."""
    return timeline.withColumns({
        "band": length_band(F.col("content_len"), max_len, bands),
        "posted_local": local_datetime_text(local_from_seconds(F.col("posted_s"), tz)),
    })


def length_band_counts(comments: DataFrame, max_len: int = 40, bands: int = 5) -> DataFrame:
    """Comments per video and length band (NULL band for texts longer than ``max_len`` code units)."""
    band = length_band(utf16_length(F.col("content")), max_len, bands)
    return (comments.select("video_id", band.alias("band"))
            .groupBy("video_id", "band").agg(F.count(F.lit(1)).alias("n_comments")))


def position_histogram(comments: DataFrame, video_dim: DataFrame, buckets: int = 10) -> DataFrame:
    """Comments per video and tenth of its timeline, by their exact positions.

    bucket 0 holds positions in [0, 0.1), ..., bucket 9 holds [0.9, 1.0]
    (the end itself included); bucket 10 holds positions beyond the end and
    NULL the unknown or negative ones.
    """
    offset, duration = F.col("offset_s").cast("double"), F.col("duration_s").cast("double")
    bucket = (F.when((offset < 0) | (duration == 0) | duration.isNull(), F.lit(None))
              .when(offset > duration, F.lit(buckets))
              .otherwise(F.least(F.floor(offset * buckets / duration).cast("int"), F.lit(buckets - 1))))
    return (with_duration(comments, video_dim).select("video_id", bucket.alias("bucket"))
            .groupBy("video_id", "bucket").agg(F.count(F.lit(1)).alias("n_comments")))
