"""Alerts do not depend on how arriving snapshots are dealt to batches."""

import random

import pytest

from vidpulse.schemas import SNAPSHOT_ARRIVALS
from vidpulse.sources.tables import stream_parquet
from vidpulse.streaming.runner import read_output
from vidpulse.streaming.surges import ALERT_COLUMNS, HOUR_MS, surge_alerts


def arrival(i, video, views, ts_ms):
    return (i, i // 2, video, None, None, views, None, None, None, ts_ms)


def alerts(spark, folder, rows, batches):
    size = -(-len(rows) // batches)
    for start in range(0, len(rows), size):
        spark.createDataFrame(rows[start:start + size], SNAPSHOT_ARRIVALS).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        surge_alerts(stream_parquet(spark, f"{folder}/in", SNAPSHOT_ARRIVALS), f"{folder}/out", f"{folder}/checkpoint")
    return sorted(map(tuple, read_output(spark, f"{folder}/out", ALERT_COLUMNS).collect()))


@pytest.mark.parametrize("batches", [1, 3])
def test_exactly_three_times_is_enough(spark, tmp_path, batches):
    hour = HOUR_MS
    rows = [arrival(0, 1, 100, 0), arrival(1, 1, 110, hour), arrival(2, 1, None, 2 * hour), arrival(3, 1, 140, 2 * hour), arrival(4, 1, 999, hour + 5),
            arrival(5, 1, 141, 3 * hour), arrival(6, 2, 0, 0), arrival(7, 2, 0, hour), arrival(8, 2, 900, 2 * hour)]
    assert alerts(spark, tmp_path, rows, batches) == [(3, 1, 2 * hour, 140, 30.0, 10.0)]


def test_rows_of_a_batch_in_any_order_repeated_or_without_a_video(spark, tmp_path):
    hour = HOUR_MS
    rows = [arrival(i, video, views, i // 2 * hour) for i, (video, views) in enumerate([(1, 100), (None, 100), (1, 110), (None, 110), (1, 140), (None, 139)])]
    rows += [arrival(6, None, 200, 3 * hour), *rows[:5]]
    assert alerts(spark, tmp_path, rows[::-1], 1) == [(4, 1, 2 * hour, 140, 30.0, 10.0), (6, None, 3 * hour, 200, 61.0, 19.5)]


def test_random_arrivals(spark, tmp_path):
    dice, rows, counter = random.Random(1), [], 0
    for i in range(240):
        counter += dice.choice([1, 1, 2, 60, -3])
        rows.append(arrival(i, i % 2, None if dice.random() < 0.1 else counter, i * HOUR_MS // 6 - dice.choice([0, 0, 0, HOUR_MS])))
    expected = []
    for video in (0, 1):
        counted = []
        for row in (row for row in rows if row[2] == video and row[5] is not None):
            if counted and row[-1] <= counted[-1][-1]:
                continue
            old = [other for other in counted if other[-1] <= row[-1] - HOUR_MS]
            if len(old) > 1:
                pace = [(b[5] - a[5]) / ((b[-1] - a[-1]) / HOUR_MS) for a, b in ((old[-1], row), (old[0], old[-1]))]
                if pace[1] > 0 and pace[0] >= 3 * pace[1]:
                    expected.append((row[0], video, row[-1], row[5], *pace))
            counted.append(row)
    assert alerts(spark, tmp_path, rows, 4) == sorted(expected) and expected
