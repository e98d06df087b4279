"""Deduplication across polls: new comments and first-seen video metadata.

Every poll returns the latest comments of a video, so successive polls repeat
earlier ones. A comment is new in the first poll (by poll time, then fetch
id) that holds it; all its copies in that poll stay, because identical
comments are legitimate. The first poll of each identity is found with an
aggregate, which runs partially before the shuffle, so a comment repeated in
every poll of a hot video costs one row per task, not one group in one task.
Elements are then matched to their first poll with a semi-join keyed by
identity and poll, which spreads that hot identity over the join's tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY = ["video_id", "offset_s", "content", "posted_s"]
POLL_ORDER = ["fetched_ms", "fetch_id"]


def _null_safe_keys(left: DataFrame, right: DataFrame, columns: list[str]):
    return [left[c].eqNullSafe(right[c]) for c in columns]


def first_polls(elements: DataFrame, identity: list[str]) -> DataFrame:
    """Fetch id of the earliest poll (by fetched_ms, then fetch id) per identity; NULLs group together."""
    return (elements.groupBy(*identity).agg(F.min(F.struct(*POLL_ORDER)).alias("first"))
            .select(*identity, F.col("first.fetch_id").alias("first_fetch_id")))


def keep_first_poll(elements: DataFrame, identity: list[str]) -> DataFrame:
    """Elements whose poll is the earliest poll holding their identity, copies included."""
    firsts = first_polls(elements, identity)
    keys = _null_safe_keys(elements, firsts, identity) + [elements["fetch_id"] == firsts["first_fetch_id"]]
    return elements.join(firsts, keys, "left_semi")


def new_comments(elements: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Comments no earlier poll of the same video returned, with all copies from their first poll.

    ``elements`` holds one row per comment element of a poll: fetch_id, idx,
    fetched_ms and the identity columns (video_id, offset_s, content,
    posted_s). Offsets compare as numbers, text exactly, NULLs as equal. With
    ``existing`` (a stored comment log from earlier ingests), comments it
    already holds are not new either.
    """
    kept = (keep_first_poll(elements, IDENTITY)
            .select("fetch_id", "idx", "video_id", "offset_s", "content", "posted_s"))
    if existing is None:
        return kept
    seen = existing.select(*IDENTITY).distinct()
    return kept.join(seen, _null_safe_keys(kept, seen, IDENTITY), "left_anti")


def fingerprint(columns: list[str], bits: int = 64):
    """A ``bits``-wide hash of the columns (xxHash64, truncated), NULL-aware."""
    h = F.xxhash64(*(F.struct(F.col(c).isNull(), F.col(c)) for c in columns))
    if bits >= 64:
        return h
    return h.bitwiseAND(F.lit((1 << bits) - 1))


def comment_fingerprints(comments: DataFrame, bits: int = 64) -> DataFrame:
    """The compact summary of comments: video id and a ``bits``-wide fingerprint per comment."""
    return comments.select("video_id", fingerprint(["offset_s", "content", "posted_s"], bits).alias("fp"))


def approximate_new_comments(elements: DataFrame, bits: int = 64) -> DataFrame:
    """New comments judged by a compact membership summary instead of the stored comments.

    The summary keeps, per video, a ``bits``-wide fingerprint of each comment
    with the first poll that held it, instead of the full text. A comment
    counts as seen when its fingerprint was held by an earlier poll. Two
    comments of one video sharing a fingerprint can make a new comment look
    seen, never a seen one look new, so the result is a subset of the exact
    one; with 64-bit fingerprints such collisions are vanishingly rare.
    """
    fp = elements.withColumn("fp", fingerprint(["offset_s", "content", "posted_s"], bits))
    return (keep_first_poll(fp, ["video_id", "fp"])
            .select("fetch_id", "idx", "video_id", "offset_s", "content", "posted_s"))


def first_seen_metadata(polls: DataFrame) -> DataFrame:
    """Per data.aid, the title, owner, creation time and duration of its earliest poll.

    ``polls`` needs fetch_id, fetched_ms, aid and the four descriptive fields.
    """
    meta = F.struct("title", "owner", "created_s", "duration_s")
    first = (polls.where(F.col("aid").isNotNull())
             .groupBy("aid")
             .agg(F.min_by(meta, F.struct(*POLL_ORDER)).alias("m")))
    return first.select(F.col("aid").alias("video_id"), "m.title", "m.owner", "m.created_s", "m.duration_s")


def insert_if_absent(existing: DataFrame, candidates: DataFrame, key: str = "video_id") -> DataFrame:
    """Candidate rows whose key the existing table lacks (existing rows are never changed)."""
    return candidates.join(existing.select(key), key, "left_anti")


def merge_dimension(existing: DataFrame, polls: DataFrame) -> DataFrame:
    """Existing dimension rows plus first-seen rows of videos it lacks; idempotent."""
    new = insert_if_absent(existing, first_seen_metadata(polls))
    return existing.unionByName(new)
