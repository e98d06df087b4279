"""Counting late rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.operators import lateness
from vidpulse.sources.store import read_if_there
from vidpulse.streaming.runner import BATCH, start, write_batch


def stream_late_rows(arrivals: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Count, per window and video, the snapshots that arrive after the window was closed.

    Batches must come in the order of arrival, and rows are put in that order
    within a batch. Each batch leaves the highest time seen so far for the next
    one, so the counts do not depend on how the rows are dealt to batches.
    Runs until stopped, or, without ``every``, until all that is there was read.
    """
    spark = arrivals.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        seen = read_if_there(spark, f"{out}/seen")
        carried = None if seen is None else seen.where(F.col(BATCH) < batch_id).agg(F.max("ts_ms")).first()[0]
        write_batch(lateness.late_rows(lateness.with_lateness(batch, carried)), f"{out}/late", batch_id)
        write_batch(batch.agg(F.max("ts_ms").alias("ts_ms")), f"{out}/seen", batch_id)

    return start(arrivals.writeStream.foreachBatch(per_batch), checkpoint, every)


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    """The counts of all batches together."""
    return (spark.read.parquet(f"{out}/late").groupBy("window_end_ms", "video_id")
            .agg(F.sum("n_late").alias("n_late"), F.max("max_late_ms").alias("max_late_ms")))
