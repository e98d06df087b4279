"""Watchlists: named lists of videos to follow closely.

A watchlist is a short list kept by hand (a handful of videos per list), so
its rows are broadcast to every task: filtering the large snapshot and comment
tables by it then needs no shuffle of those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def watched(watchlist: DataFrame, list_name: str) -> DataFrame:
    """Distinct video ids on one list, with the list name (exact, case-sensitive)."""
    return watchlist.where(F.col("list_name") == F.lit(list_name)).select("list_name", "video_id").distinct()


def select_videos(rows: DataFrame, watchlist: DataFrame | list[int], list_name: str | None = None) -> DataFrame:
    """Rows of videos on the list, unchanged and with their repeats.

    ``watchlist`` is either a table (video_id, list_name) with the list's
    name, or the ids themselves. A table list is applied as a left-semi join:
    a video listed twice still passes each of its rows once, and listed ids
    without rows give nothing; Spark broadcasts a short list. Literal ids become an ``IN`` filter that reaches
    the Parquet scan.
    """
    if isinstance(watchlist, (list, tuple)):
        return rows.where(F.col("video_id").isin(list(watchlist)))
    ids = watchlist.where(F.col("list_name") == F.lit(list_name)).select("video_id")
    return rows.join(ids, "video_id", "left_semi")
