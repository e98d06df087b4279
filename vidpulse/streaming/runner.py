"""Starting streams, draining them, and writing micro-batches exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vidpulse.sources.store import read_if_there

BATCH = "batch"


def drain(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``writer`` with its checkpoint and process everything available, then stop.

    With ``available_now`` the query runs the standard available-now trigger
    and ends by itself. Otherwise the query keeps its own trigger (for
    example a processing-time one) and is stopped once all available input
    has been processed.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.start()
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def start(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Run a stream in the background, with a batch about every ``every``, until ``stop()`` is called on the result.

    Without ``every`` the stream ends when it has read all that is there, and
    so does this call. Either way it resumes from ``checkpoint``.
    """
    if every is None:
        return drain(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch under ``path/batch=<id>``, replacing only that batch's earlier files."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH, *(partition_by or []))
     .parquet(path))


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows written by ``write_batch`` (only batches before ``before`` if given); None if none yet."""
    df = read_if_there(spark, path)
    if df is not None and before is not None:
        df = df.where(F.col(BATCH) < before)
    return df


def read_output(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of a stream's output folder, without bookkeeping columns."""
    return spark.read.parquet(path).select(*columns)


def write_text_batch(lines: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch of ``line`` rows as text under ``path/batch=<id>``, replacing that batch only.

    The batch folder appears as a whole when the write commits, so a stream
    following ``path`` sees each batch's lines together.
    """
    (lines.select(F.lit(batch_id).cast("bigint").alias(BATCH), "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", "\n")
     .partitionBy(BATCH).text(path))


def read_latest_batch(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of the newest batch written by ``write_batch`` (for tables rewritten whole each batch)."""
    df = spark.read.parquet(path)
    return df.join(df.agg(F.max(BATCH).alias(BATCH)), BATCH, "left_semi").select(*columns)
