"""Serving tables fed by streams over result folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.operators.comparison import latest_windows
from vidpulse.sources import feeds
from vidpulse.sources.store import read_if_there
from vidpulse.streaming.runner import BATCH, drain

VERSION = "version"


def serving_version(spark: SparkSession, path: str, version: int) -> DataFrame | None:
    """One version of a versioned serving table; only that version's folder is read."""
    versions = read_if_there(spark, path)
    if versions is None:
        return None
    return versions.where(F.col(VERSION) == version).drop(VERSION)


def current_serving(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a versioned serving table."""
    versions = read_if_there(spark, path)
    if versions is None:
        return None
    newest = versions.agg(F.max(VERSION).alias(VERSION))
    return versions.join(newest, VERSION, "left_semi").drop(VERSION)


def serve_latest_windows(metric_rows: DataFrame, path: str, checkpoint: str, keys: list[str], keep: int = 10) -> None:
    """Merge arriving window rows into a serving table that holds only the ``keep`` latest windows.

    Existing results come first (the stream starts with the folder's current
    files), then each new batch. Batch ``n`` merges into version ``n - 1``
    (batch ids are consecutive, also across restarts): rows of the batch
    replace rows with the same key, then only the ``keep`` largest window
    ends stay. The merge is written as version ``n``, so a retried batch
    rewrites its own version and reads only its predecessor's folder. Each
    version is bounded by ``keep`` windows times the videos per window.
    """
    spark = metric_rows.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select(*keys, *[c for c in batch.columns if c not in keys and c != BATCH])
        current = serving_version(spark, path, batch_id - 1) if batch_id > 0 else None
        if current is not None:
            merged = (incoming.withColumn("_new", F.lit(1))
                      .unionByName(current.withColumn("_new", F.lit(0)))
                      .withColumn("_pick", F.row_number().over(
                          Window.partitionBy(*keys).orderBy(F.col("_new").desc())))
                      .where(F.col("_pick") == 1).drop("_new", "_pick"))
        else:
            merged = incoming
        (latest_windows(merged, keep).withColumn(VERSION, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(VERSION).parquet(path))

    drain(metric_rows.writeStream.foreachBatch(per_batch), checkpoint)


def serve_timeline_lines(lines: DataFrame, path: str, checkpoint: str) -> None:
    """Keep every timeline line of a followed feed folder in a typed serving table.

    ``lines`` is a text stream over a folder written per producer batch
    (``batch=<id>`` sub-folders, each appearing whole). Serving rows are
    stored per producer batch, replacing that batch's rows, so a producer
    batch that is rewritten is served once, and a retried serving batch
    rewrites the same rows. Lines of a plain folder, without such sub-folders,
    are stored per serving batch.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        producer = F.col(BATCH) if BATCH in batch.columns else F.lit(-1)
        served = F.lit(-1 if BATCH in batch.columns else batch_id)
        rows = batch.select(F.col("value").alias("line"), producer.cast("bigint").alias("producer_batch"), served.cast("bigint").alias("served_batch"))
        (feeds.parse_timeline_lines(rows, carry=["producer_batch", "served_batch"])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("producer_batch", "served_batch").parquet(path))

    drain(lines.writeStream.foreachBatch(per_batch), checkpoint)


def serve_results(spark: SparkSession, results: str, layout: str, out: str, checkpoint: str, keep: int = 10) -> None:
    """Serve a growing result folder: 'metrics' keeps the ``keep`` latest windows, 'timeline' every line.

    'metrics' follows a Parquet folder of window rows (window_end_ms,
    video_id and metric columns); 'timeline' follows a folder of timeline
    text lines.
    """
    if layout == "metrics":
        schema = spark.read.parquet(results).schema
        stream = spark.readStream.schema(schema).parquet(results)
        serve_latest_windows(stream, out, checkpoint, ["window_end_ms", "video_id"], keep)
    elif layout == "timeline":
        serve_timeline_lines(spark.readStream.option("lineSep", feeds.LINE_SEP).text(results), out, checkpoint)
    else:
        raise ValueError(f"unknown result layout {layout!r}")
