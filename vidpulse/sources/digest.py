"""The table of daily digests: each run adds its days, readers see the newest line of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.sources.store import read_if_there


def add_digest(digest: DataFrame, path: str) -> None:
    """Add the lines of a run. They take the place of earlier lines of the same days, which stay stored but are no longer read."""
    stored = read_if_there(digest.sparkSession, path)
    run = 1 if stored is None else (stored.agg(F.max("run")).first()[0] or 0) + 1
    digest.withColumn("run", F.lit(run)).write.mode("append").parquet(path)


def read_digest(spark: SparkSession, path: str) -> DataFrame:
    """One line for each day, that of the latest run that reported it."""
    stored = spark.read.parquet(path)
    lines = [name for name in stored.columns if name not in ("day", "run")]
    return stored.groupBy("day").agg(F.max(F.struct("run", *lines)).alias("line")).select("day", *(f"line.{name}" for name in lines))
