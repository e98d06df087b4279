"""Alerts on videos that suddenly gain views much faster than they usually do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vidpulse.streaming.runner import start, write_batch

HOUR_MS = 3_600_000
ALERT_COLUMNS = ["arrival_id", "video_id", "ts_ms", "views", "views_per_hour", "usual_per_hour"]
_ALERTS = "arrival_id long, video_id long, ts_ms long, views long, views_per_hour double, usual_per_hour double"
# The first snapshot of a video, then those that later ones are compared with.
_KNOWN = "first_ms long, first_views long, times array<long>, counters array<long>"


def surges(arrivals: DataFrame, times_usual: int = 3, span_ms: int = HOUR_MS) -> DataFrame:
    """Each arriving snapshot whose video gains views at ``times_usual`` times its usual pace or more.

    A snapshot counts if it has views and is later than all that counted
    before. Its pace is taken from the latest counted one at least ``span_ms``
    older, and the usual pace from the video's first one to that. The state of
    a video holds the snapshots of its last ``span_ms`` and the two before
    them that are still needed.

    Batches must come in the order of arrival; within a batch rows are put in
    that order.
    """
    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, recent = None, []
        if state.exists:
            first_ms, first_views, times, counters = state.get
            first, recent = (first_ms, first_views), list(zip(times, counters, strict=True))
        found = []
        # Most videos have a few rows in a batch, so handling frames would take longer than following the rows.
        frames = list(parts)
        rows = frames[0] if len(frames) == 1 else pd.concat(frames)
        order = np.lexsort((rows["arrival_id"], rows["arrived_ms"]))
        for arrival, ts_ms, views in zip(*(rows[name].to_numpy()[order].tolist() for name in ("arrival_id", "ts_ms", "views")), strict=True):
            if recent and ts_ms <= recent[-1][0]:
                continue
            first = first or (ts_ms, views)
            recent.append((ts_ms, views))
            # The oldest is the base, unless a later one is old enough too.
            older = 0
            while older + 1 < len(recent) and recent[older + 1][0] <= ts_ms - span_ms:
                older += 1
            del recent[:older]
            base_ms, base_views = recent[0]
            if first[0] < base_ms <= ts_ms - span_ms:
                gain, time, usual_gain, usual_time = views - base_views, ts_ms - base_ms, base_views - first[1], base_ms - first[0]
                # In whole numbers, so that exactly so many times the usual pace is enough.
                if usual_gain > 0 and gain * usual_time >= times_usual * usual_gain * time:
                    found.append((arrival, key[0], ts_ms, views, gain / (time / HOUR_MS), usual_gain / (usual_time / HOUR_MS)))
        state.update((*first, [ts_ms for ts_ms, _ in recent], [views for _, views in recent]))
        if found:
            yield pd.DataFrame(found, columns=ALERT_COLUMNS)

    rows = arrivals.where("views is not null").select("video_id", "arrived_ms", "arrival_id", "ts_ms", "views")
    return rows.groupBy("video_id").applyInPandasWithState(follow, _ALERTS, _KNOWN, "append", GroupStateTimeout.NoTimeout)


def surge_alerts(arrivals: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Write the alerts of each batch as it arrives, until stopped, or, without ``every``, until all that is there was read.

    A batch that is repeated after a failure replaces its own alerts.
    """
    write = lambda batch, batch_id: write_batch(batch, out, batch_id)
    return start(surges(arrivals).writeStream.foreachBatch(write), checkpoint, every)
