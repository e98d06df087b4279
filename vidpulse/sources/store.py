"""Writing result tables and reading them back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as read back.

    By default the path must not exist yet; ``mode="append"`` adds to it.
    Nothing already stored is ever replaced.

    Reading back cuts the lineage: later steps restart from the written
    files, not from the whole plan, when an executor is lost.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if nothing has been written to ``path`` yet. Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A folder without a data file, as an empty batch leaves it, has no schema.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
