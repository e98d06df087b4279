"""Streaming comment jobs: the timeline of watched videos and the hourly profile."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import DEFAULT_TZ
from vidpulse.operators import comments as ops
from vidpulse.operators.watchlist import select_videos
from vidpulse.sources import feeds, logs
from vidpulse.streaming.runner import drain, write_batch, write_text_batch

TIMELINE_COLUMNS = ["position", "posted_s", "video_id", "content_len", "content"]


def stream_comment_timeline(comments: DataFrame, watchlist: DataFrame, list_name: str,
                            read_dim: Callable[[], DataFrame], out: str, checkpoint: str,
                            lines_out: str | None = None, every: str = "1 second",
                            until_drained: bool = True, parse: Callable[[DataFrame], DataFrame] | None = None,
                            rejects_out: str | None = None) -> None:
    """Enrich arriving comments of the list's videos with timeline position and length.

    A processing-time trigger batches the work about every ``every``; the
    interval never shows in the output. The dimension is read afresh for
    each micro-batch (``read_dim``), so videos added to it since the stream
    started get their durations. Rows are stored under the batch id, and
    with ``lines_out`` appended as timeline text lines too.

    With ``parse``, ``comments`` is a stream of log lines instead: each batch is
    parsed once, and its bad lines go to ``rejects_out``.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = None
        if parse is not None:
            parsed = parse(batch).persist()
            write_batch(logs.rejected(parsed), rejects_out, batch_id)
            batch = logs.comment_rows(parsed)
        batch = select_videos(batch, watchlist, list_name)
        # Only the listed videos' dimension rows take part: a short list, so
        # the lookup is broadcast instead of shuffling the whole dimension.
        dim = select_videos(read_dim(), watchlist, list_name)
        timeline = ops.comment_timeline(batch, dim).select(*TIMELINE_COLUMNS).persist()
        write_batch(timeline, out, batch_id)
        if lines_out is not None:
            write_text_batch(feeds.timeline_lines(timeline), lines_out, batch_id)
        timeline.unpersist()
        if parsed is not None:
            parsed.unpersist()

    writer = comments.writeStream.foreachBatch(per_batch).trigger(processingTime=every)
    drain(writer, checkpoint, available_now=not until_drained)


def stream_hourly_profile(comments: DataFrame, out: str, checkpoint: str, tz: str = DEFAULT_TZ) -> None:
    """Keep the workday and weekend hourly counts current as comments arrive.

    The counts live in the stream's state (at most 48 groups); every
    micro-batch writes the full, updated profile under its batch id and
    readers take the newest batch (``read_latest_batch``), and a restart
    resumes the counts from the checkpoint without counting twice.
    """
    counts = (ops.tag_calendar(comments.select("posted_s"), tz)
              .groupBy("day_type", "hour_label").agg(F.count(F.lit(1)).alias("n_comments")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    drain(counts.writeStream.outputMode("complete").foreachBatch(per_batch), checkpoint)
