"""Streaming ingest: raw counter-log lines and stored poll responses into tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import dedup
from vidpulse.schemas import COMMENT_COLUMNS, DIM_COLUMNS, SNAPSHOT_COLUMNS
from vidpulse.sources import logs
from vidpulse.sources import responses as rsp
from vidpulse.streaming.runner import BATCH, drain, read_batches, write_batch


def follow_log(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Deliver every line of a followed log folder once, into a Parquet table.

    ``lines`` is a text stream of the folder (``line`` column). Spark's file
    source records which files each micro-batch took and the Parquet sink
    records which batches it committed, so a stop and restart from the
    checkpoint, even between files, neither repeats nor loses a line.
    """
    drain(lines.select("line").writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)


def quarantine_lines(lines: DataFrame, parse: Callable[[DataFrame], DataFrame], out: str, checkpoint: str) -> None:
    """Store the lines of a followed log that fail ``parse``'s layout, with the reason, per batch."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(logs.rejected(parse(batch)), out, batch_id)

    drain(lines.writeStream.foreachBatch(per_batch), checkpoint)


def stream_snapshot_table(lines: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    """Load arriving counter-log lines into a typed snapshot table, bad lines into a quarantine table.

    Both outputs are written per micro-batch under its id, replacing only
    that batch, so a retried batch writes the same rows once.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = logs.parse_stat_lines(batch).persist()
        write_batch(logs.stat_rows(parsed), table, batch_id)
        write_batch(logs.rejected(parsed), quarantine, batch_id)
        parsed.unpersist()

    drain(lines.writeStream.foreachBatch(per_batch), checkpoint)


BUCKETS = 64


def video_bucket(buckets: int = BUCKETS):
    """Hash bucket of a video id: stored comments are partitioned by it."""
    return F.pmod(F.xxhash64(F.col("video_id")), F.lit(buckets)).cast("int")


def stream_response_ingest(video_responses: DataFrame, comment_responses: DataFrame, video_dim: DataFrame,
                           store: str, checkpoint: str, buckets: int = BUCKETS,
                           seen_by_fingerprint: bool = False, copies_within: str | None = None) -> None:
    """Ingest polls as they arrive, where their comment documents are stored before them.

    See :mod:`vidpulse.streaming.pairing` for documents that may come later.

    ``video_responses`` is a stream; ``comment_responses`` (the documents of
    the same polls) and ``video_dim`` are tables. Repeated copies of a poll
    are dropped by the stream itself (its seen fetch ids live in the state
    store), so no batch rereads earlier snapshots. Each micro-batch
    ``batch=<id>`` is judged only against what earlier batches stored and
    writes only its own folders, so a retried batch produces the same output
    and a restart from the checkpoint adds no duplicates:

    * ``store/snapshots``: one row per kept poll;
    * ``store/rejects``: failed and error responses;
    * ``store/comments``: comments whose identity no earlier poll of the batch
      held and the stored comments do not hold. The table is partitioned by a
      hash bucket of the video id, and a batch reads only the buckets of its
      own videos (at most ``buckets`` values);
    * ``store/video_dim``: videos absent from the dimension and from earlier
      inserts, first poll wins.

    With ``seen_by_fingerprint`` a batch judges "seen before" from
    ``store/seen`` (video id and 64-bit fingerprint of every stored comment,
    bucketed like the comments) instead of the stored text. That summary is a
    fraction of the log's size; a fingerprint collision can only make a new
    comment look seen, never let a repeat through.

    By default every fetch id ever seen stays in the stream's state, which is
    exact whatever the delay between copies. With ``copies_within`` (for
    example '1 day'), copies are expected within that much poll time of each
    other and a fetch id leaves the state once the watermark passes it, which
    bounds the state; a copy arriving later would be ingested again.
    """
    spark = video_responses.sparkSession
    if copies_within is None:
        polls = video_responses.dropDuplicates(["fetch_id"])
    else:
        polls = (video_responses.withColumn("_polled", F.timestamp_millis(F.col("fetched_ms")))
                 .withWatermark("_polled", copies_within)
                 .dropDuplicatesWithinWatermark(["fetch_id"]).drop("_polled"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = rsp.parse_video_responses(batch).persist()
        # Only the documents of this batch's polls are parsed.
        documents = comment_responses.join(parsed.select("fetch_id"), "fetch_id", "left_semi")
        kept = rsp.kept_polls(parsed, documents, ("video_id", "fetched_ms", *rsp.COUNTERS, *rsp.DESCRIPTIVE))
        write_batch(rsp.snapshots_from_polls(kept, keep_fetch_id=True), f"{store}/snapshots", batch_id)
        write_batch(rsp.reply_rejects(parsed), f"{store}/rejects", batch_id)

        elements = rsp.poll_elements(parsed, documents).withColumn("bucket", video_bucket(buckets)).persist()
        touched = [r.bucket for r in elements.select("bucket").distinct().collect()]
        if seen_by_fingerprint:
            comments = _unseen_by_fingerprint(spark, elements, f"{store}/seen", batch_id, touched, buckets)
        else:
            comments = _unseen_by_text(spark, elements, f"{store}/comments", batch_id, touched, buckets)
        comments = comments.persist()
        write_batch(comments, f"{store}/comments", batch_id, partition_by=["bucket"])
        if seen_by_fingerprint:
            summary = dedup.comment_fingerprints(comments).withColumn("bucket", video_bucket(buckets)).distinct()
            write_batch(summary, f"{store}/seen", batch_id, partition_by=["bucket"])
        comments.unpersist()

        known = video_dim.select("video_id")
        inserted = read_batches(spark, f"{store}/video_dim", before=batch_id)
        if inserted is not None:
            known = known.unionByName(inserted.select("video_id"))
        new_dim = dedup.insert_if_absent(known, dedup.first_seen_metadata(kept))
        write_batch(new_dim.select(*DIM_COLUMNS), f"{store}/video_dim", batch_id)
        elements.unpersist()
        parsed.unpersist()

    drain(polls.writeStream.foreachBatch(per_batch), checkpoint)


def _unseen_by_text(spark: SparkSession, elements: DataFrame, comments_path: str, batch_id: int,
                    touched: list[int], buckets: int) -> DataFrame:
    """New comments of a batch, judged against the stored comments of the touched buckets."""
    comments = dedup.new_comments(elements).withColumn("bucket", video_bucket(buckets))
    stored = read_batches(spark, comments_path, before=batch_id)
    if stored is None:
        return comments
    seen = stored.where(F.col("bucket").isin(touched)).select("bucket", *COMMENT_COLUMNS).distinct()
    keys = [comments[c].eqNullSafe(seen[c]) for c in COMMENT_COLUMNS] + [comments["bucket"] == seen["bucket"]]
    return comments.join(seen, keys, "left_anti")


def _unseen_by_fingerprint(spark: SparkSession, elements: DataFrame, seen_path: str, batch_id: int,
                           touched: list[int], buckets: int) -> DataFrame:
    """New comments of a batch, judged against stored fingerprints of the touched buckets."""
    comments = dedup.approximate_new_comments(elements).withColumn("bucket", video_bucket(buckets))
    stored = read_batches(spark, seen_path, before=batch_id)
    if stored is None:
        return comments
    seen = stored.where(F.col("bucket").isin(touched)).select("bucket", "video_id", "fp").distinct()
    with_fp = comments.withColumn("fp", dedup.fingerprint(["offset_s", "content", "posted_s"]))
    return with_fp.join(seen, ["bucket", "video_id", "fp"], "left_anti").drop("fp")


def read_snapshots(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/snapshots").select(*SNAPSHOT_COLUMNS)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BATCH)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Follow a folder of rolled text log files as a stream of ``line`` rows.

    Lines end at '\\n' or '\\r\\n'. Other carriage returns are part of the line.
    """
    lines = spark.readStream.option("lineSep", "\n").text(folder)
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("line"))
