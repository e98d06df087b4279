"""Explicit schemas of the stored tables and of the JSON video response body."""

from pyspark.sql import types as T

L, S, D = T.LongType(), T.StringType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Append-only time series of cumulative counters, one row per poll of a video.
VIEW_SNAPSHOTS = _struct(("video_id", L), ("likes", L), ("dislikes", L), ("views", L), ("shares", L),
                         ("coins", L), ("comment_count", L), ("ts_ms", L))
# Timed comments: pinned to a playback offset, posted at an epoch second.
BULLET_COMMENTS = _struct(("video_id", L), ("offset_s", D), ("content", S), ("posted_s", L))
# Video dimension: first-seen descriptive values per video.
VIDEO_DIM = _struct(("video_id", L), ("title", S), ("owner", S), ("created_s", L), ("duration_s", L))
WATCH_URLS = _struct(("url", S))
WATCHLIST = _struct(("video_id", L), ("list_name", S))
VIDEO_RESPONSES = _struct(("fetch_id", L), ("video_id", L), ("fetched_ms", L), ("body", S))
BULLET_RESPONSES = _struct(("fetch_id", L), ("cid", L), ("body", S))
LOG_LINES = _struct(("line", S))

# A delivery of a counter snapshot to storage, with its number and time.
SNAPSHOT_ARRIVALS = T.StructType([T.StructField("arrival_id", T.LongType()), T.StructField("arrived_ms", T.LongType()), *VIEW_SNAPSHOTS.fields])

TABLES = {
    "view_snapshots": VIEW_SNAPSHOTS,
    "bullet_comments": BULLET_COMMENTS,
    "video_dim": VIDEO_DIM,
    "watch_urls": WATCH_URLS,
    "watchlist": WATCHLIST,
    "video_responses": VIDEO_RESPONSES,
    "bullet_responses": BULLET_RESPONSES,
    "stat_log": LOG_LINES,
    "bullet_log": LOG_LINES,
    "snapshot_arrivals": SNAPSHOT_ARRIVALS,
}

SNAPSHOT_COLUMNS = [f.name for f in VIEW_SNAPSHOTS.fields]
COMMENT_COLUMNS = [f.name for f in BULLET_COMMENTS.fields]
DIM_COLUMNS = [f.name for f in VIDEO_DIM.fields]

# The fields of a video API reply that the jobs read. Leaves are read as
# text and cast afterwards, so one oddly typed field nulls only itself instead
# of failing the whole reply.
VIDEO_BODY = T.StructType([
    T.StructField("code", S),
    T.StructField("data", T.StructType([
        T.StructField("aid", S),
        T.StructField("cid", S),
        T.StructField("title", S),
        T.StructField("ctime", S),
        T.StructField("duration", S),
        T.StructField("owner", _struct(("name", S))),
        T.StructField("stat", _struct(("view", S), ("like", S), ("dislike", S), ("share", S), ("coin", S))),
    ])),
])
