"""Intermediate tables and size-checked joins shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.session import scratch_dir
from vidpulse.sources.store import write_parquet

# Rows, or numbers in their arrays, that may be sent to every executor.
BROADCAST_NUMBERS = 4_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, and safe when executors are lost."""
    return write_parquet(df, scratch_dir(df.sparkSession, purpose))


def small(df: DataFrame, array: str | None = None, limit: int = BROADCAST_NUMBERS) -> DataFrame:
    """A stored table, marked for broadcast if it is small; otherwise Spark joins by shuffle.

    What counts are its rows, which hold a few numbers each, or with ``array``
    the numbers in that column.
    """
    size = df.agg(F.sum(F.size(array)) if array else F.count("*")).first()[0] or 0
    return F.broadcast(df) if size <= limit else df
