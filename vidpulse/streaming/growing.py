"""Serving the lines of one file that keeps growing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.operators.ordered import numbered
from vidpulse.sources.growing import GrowingLines
from vidpulse.streaming.runner import start


def follow_growing_file(spark: SparkSession, path: str, out: str, checkpoint: str, every: str | None = "1 second") -> StreamingQuery:
    """Append each finished line of the file to the table ``out``: those already there first, then each new one.

    Runs until stopped, looking for new lines about every ``every``; without
    it, until the present end of the file. Started again with the same
    checkpoint it goes on where it stopped, without losing or repeating lines.
    """
    spark.dataSource.register(GrowingLines)
    lines = spark.readStream.format("growing_lines").load(path)
    return start(lines.writeStream.format("parquet").option("path", out), checkpoint, every)


def served_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines served so far, numbered from 1 in file order."""
    lines = spark.read.parquet(out).withColumn("file", F.lit(0))
    return numbered(lines, "file", ["at"], "line_no").select((F.col("line_no") + 1).alias("line_no"), "line")
