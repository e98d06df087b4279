"""Ingest of polls whose reply and comment document arrive separately, in any order.

A reply waits in the stream's state until the comment document it names is
there, and a document until a reply names it. What belongs together leaves the
state at once, and only a mark stays, so that copies that come later are known.
The tables that the stream appends to hold what each batch saw. Which poll was
the first to show a comment or a video is settled when they are read, by poll
time and not by arrival, so the result does not depend on order, batches or
restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vidpulse.operators import dedup
from vidpulse.schemas import DIM_COLUMNS
from vidpulse.sources import responses as rsp
from vidpulse.streaming.runner import BATCH, start, write_batch

# Text columns, so that missing values survive the way through pandas.
PAIRED = "fetch_id long, document string, video_id string, fetched_ms string, reply string, xml string"
_WAITING = "waits_for string, video_id string, fetched_ms string, body string"


def pair_as_they_arrive(replies: DataFrame, documents: DataFrame) -> DataFrame:
    """Each stored reply once, with the comment document it names, as soon as both are there.

    ``replies`` and ``documents`` are streams of stored responses. Replies that
    name no document (failed requests, errors, videos without comments) do not
    wait. A document without a body still counts as arrived; its poll then has
    no ``xml`` though it names a ``document``.
    """
    polls = replies.select("fetch_id", rsp.named_document(F.col("body")).cast("string").alias("document"), F.lit(True).alias("is_reply"),
                           F.col("video_id").cast("string"), F.col("fetched_ms").cast("string"), "body")
    missing = F.lit(None).cast("string")
    pages = documents.select("fetch_id", F.col("cid").cast("string").alias("document"), F.lit(False).alias("is_reply"),
                             missing.alias("video_id"), missing.alias("fetched_ms"), "body")

    def match(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waits_for, *kept = state.get if state.exists else (None, None, None, None)
        found = []
        for part in parts:
            # A poll has a row or two, so building another frame would take longer than matching them.
            for is_reply, *row in zip(*(part[name].tolist() for name in ("is_reply", "video_id", "fetched_ms", "body")), strict=True):
                row = [None if pd.isna(value) else value for value in row]
                if is_reply and not key[1] and waits_for != "nothing":
                    found.append((key[0], None, *row, None))
                    waits_for, kept = "nothing", [None] * 3
                elif waits_for is None:
                    waits_for, kept = "document" if is_reply else "reply", row
                elif waits_for == ("reply" if is_reply else "document"):
                    reply, page = (row, kept) if is_reply else (kept, row)
                    found.append((key[0], key[1], *reply, page[2]))
                    waits_for, kept = "nothing", [None] * 3
        state.update((waits_for, *kept))
        if found:
            yield pd.DataFrame(found, columns=["fetch_id", "document", "video_id", "fetched_ms", "reply", "xml"])

    return (polls.union(pages).withColumn("document", F.coalesce("document", F.lit(""))).groupBy("fetch_id", "document")
            .applyInPandasWithState(match, PAIRED, _WAITING, "append", GroupStateTimeout.NoTimeout))


def live_response_ingest(replies: DataFrame, documents: DataFrame, store: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Ingest replies and comment documents as they arrive into tables under ``store``.

    Each batch appends, under its own id, so that a retry replaces only itself:

    * ``snapshots``: the counters of each poll whose document is there;
    * ``rejects``: failed and error replies;
    * ``comments``: the comments of these polls, each from its earliest poll in the batch;
    * ``videos``: what these polls say about their videos.

    Runs until stopped, a batch about every ``every``; without it, until all
    that is there has been read.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # The rows come out of the stream's state, so they are kept for the four tables, and each reply is parsed once.
        paired = batch.select("fetch_id", F.col("document").try_cast("bigint").alias("cid"), F.col("video_id").cast("bigint"),
                              F.col("fetched_ms").cast("bigint"), F.col("reply").alias("body"), "xml").persist()
        parsed = rsp.parse_video_responses(paired).persist()
        pages = paired.where("cid is not null").select("fetch_id", "cid", F.col("xml").alias("body"))
        kept = rsp.kept_polls(parsed, pages, ("video_id", "fetched_ms", *rsp.COUNTERS, *rsp.DESCRIPTIVE)).persist()
        # Rejects go first, as they read all rows along one path. Tables that join the rows to themselves read
        # them in several stages at once, and each of these would run the state's step if nothing was kept yet.
        write_batch(rsp.reply_rejects(parsed), f"{store}/rejects", batch_id)
        write_batch(rsp.snapshots_from_polls(kept, keep_fetch_id=True), f"{store}/snapshots", batch_id)
        elements = rsp.poll_elements(parsed, pages).persist()
        write_batch(dedup.keep_first_poll(elements, dedup.IDENTITY), f"{store}/comments", batch_id)
        write_batch(kept.select("fetch_id", "fetched_ms", *rsp.DESCRIPTIVE), f"{store}/videos", batch_id)
        for rows in (elements, kept, parsed, paired):
            rows.unpersist()

    return start(pair_as_they_arrive(replies, documents).writeStream.foreachBatch(per_batch), checkpoint, every)


def stored_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """One counter snapshot per poll, with its fetch_id."""
    return spark.read.parquet(f"{store}/snapshots").drop(BATCH)


def stored_comments(spark: SparkSession, store: str) -> DataFrame:
    """The comments that no earlier poll of their video held, with all copies from their first poll."""
    return dedup.new_comments(spark.read.parquet(f"{store}/comments").drop(BATCH))


def stored_dimension(spark: SparkSession, store: str, existing: DataFrame) -> DataFrame:
    """``existing`` and the videos it lacks, as their first poll described them."""
    return dedup.merge_dimension(existing.select(*DIM_COLUMNS), spark.read.parquet(f"{store}/videos"))
