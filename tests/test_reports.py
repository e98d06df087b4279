"""Reports on videos over small hand-made tables."""

import random

import pytest

from vidpulse.operators import lateness, reports
from vidpulse.operators.windows import window_ends
from vidpulse.schemas import BULLET_COMMENTS, SNAPSHOT_ARRIVALS, VIDEO_DIM, VIEW_SNAPSHOTS
from vidpulse.sources.tables import stream_parquet
from vidpulse.streaming import lateness as late_streams

MINUTE = 60_000
HOUR = 60 * MINUTE


def snapshot(video, views, ts_ms, likes=None):
    return (video, likes, None, views, None, None, None, ts_ms)


@pytest.fixture(scope="module")
def arrivals():
    """(arrival_id, arrived_ms, then a snapshot), in order of arrival."""
    dice = random.Random(4)
    rows = []
    for i in range(300):
        ts_ms = i * MINUTE // 2 - (dice.randrange(20) * MINUTE if dice.random() < 0.2 else 0)
        rows.append((i, i * 1000 // 3, *snapshot(dice.randrange(3), None if i % 20 == 0 else 1000 + i + dice.randrange(30), ts_ms)))
    return rows


def plain_late(rows):
    """(window end, video) -> lateness, or None, and views of each row in the window."""
    found, seen = {}, None
    for row in rows:
        ts_ms = row[-1]
        for start in range(ts_ms // (2 * MINUTE) * 2 * MINUTE, ts_ms - 5 * MINUTE, -2 * MINUTE):
            end = start + 5 * MINUTE
            found.setdefault((end, row[2]), []).append((seen - end if seen is not None and seen >= end else None, row[5]))
        seen = ts_ms if seen is None else max(seen, ts_ms)
    return found


@pytest.mark.parametrize("batches", [1, 4])
def test_late_rows_do_not_depend_on_batches(spark, tmp_path, arrivals, batches):
    source, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    size = -(-len(arrivals) // batches)
    for start in range(0, len(arrivals), size):
        spark.createDataFrame(arrivals[start:start + size], SNAPSHOT_ARRIVALS).repartition(3).coalesce(1).write.mode("append").parquet(source)
        late_streams.stream_late_rows(stream_parquet(spark, source, SNAPSHOT_ARRIVALS), out, out + "/checkpoint")
    expected = {key: [late for late, _ in rows if late is not None] for key, rows in plain_late(arrivals).items()}
    assert {(row[0], row[1]): (row[2], row[3]) for row in late_streams.read_late_rows(spark, out).collect()} == {
        key: (len(late), max(late)) for key, late in expected.items() if late}


def test_corrections(spark, arrivals):
    windows = lateness.published_and_full(lateness.with_lateness(spark.createDataFrame(arrivals, SNAPSHOT_ARRIVALS)))
    expected = {}
    for key, rows in plain_late(arrivals).items():
        published, full = [v for late, v in rows if late is None and v is not None], [v for _, v in rows if v is not None]
        metrics = [(max(views), max(views) - min(views)) if views else (None, None) for views in (published, full)]
        if metrics[0] != metrics[1]:
            expected[key] = (*metrics[0], *metrics[1])
    assert {(row[0], row[1]): tuple(row)[2:] for row in lateness.corrections(windows).collect()} == expected and expected


def test_windows_of_any_time(spark):
    times = [0, -1, 299_999, 300_000, -(2 ** 62), 2 ** 62]
    found = spark.createDataFrame([(t,) for t in times], "t long").select("t", window_ends(reports.F.col("t"), 300_000, 120_000).alias("ends")).collect()
    for row in found:
        assert all(end - 300_000 <= row["t"] < end and end % 120_000 == 60_000 for end in row["ends"]) and len(row["ends"]) in (2, 3)


def test_launch_curves(spark):
    dim = spark.createDataFrame([(video, "t", "o", 3600, 10) for video in (1, 2, 3, 4)], VIDEO_DIM)
    rows = [snapshot(1, 5, HOUR), snapshot(1, 9, 2 * HOUR), snapshot(1, 8, 2 * HOUR), snapshot(1, 20, 7 * HOUR + 1),
            snapshot(2, 9, 2 * HOUR), snapshot(3, 1, 3 * HOUR // 2), snapshot(3, 4, 3 * HOUR), snapshot(4, 7, HOUR // 2), snapshot(4, 7, 9 * HOUR), snapshot(5, 7, 2 * HOUR)]
    found = sorted(map(tuple, reports.launch_curves(spark.createDataFrame(rows + rows[:3], VIEW_SNAPSHOTS), dim).collect()))
    assert found == [(1, 1, 9, 1), (1, 6, 9, 1), (2, 1, 9, 1), (3, 1, 1, 3)]


def test_highlights_of_a_hot_video(spark):
    comments = [(1, 12.0 + i % 7, f"text {i % 50}", 0) for i in range(5000)] + [(1, 9.999, "b", 0), (1, 0.0, "a", 0), (1, 30.0, "x", 0), (1, 31.0, "", 0), (1, 55.0, "y", 0)]
    comments += [(1, -1.0, "no", 0), (1, float("nan"), "no", 0), (1, float("inf"), "no", 0), (2, 5.0, "é", 0), (2, 5.0, "z", 0)]
    found = sorted(map(tuple, reports.video_highlights(spark.createDataFrame(comments, BULLET_COMMENTS)).collect()))
    assert found == [(1, 1, 10.0, 5000, "text 0"), (1, 2, 0.0, 2, "a"), (1, 3, 30.0, 2, ""), (2, 1, 0.0, 2, "z")]


def test_longest_gap_across_days(spark):
    day = reports.DAY_MS
    polls = {1: [0, 5, day - 1, day + 7, 3 * day], 2: [4], 3: [day * i // 10 for i in range(50)] + [day * 9]}
    rows = [(i, video, at) for i, (video, at) in enumerate((video, at) for video, times in polls.items() for at in times)]
    df = spark.createDataFrame(rows, "fetch_id long, video_id long, fetched_ms long")
    found = {row[0]: tuple(row)[1:] for row in reports.longest_gaps(df).collect()}
    assert found == {video: (max(times), max((b - a for a, b in zip(sorted(times), sorted(times)[1:], strict=False)), default=None)) for video, times in polls.items()}
    listed = spark.createDataFrame([(1,), (1,), (9,)], "video_id long")
    report = {row[0]: tuple(row)[1:4] for row in reports.tracking_coverage(listed, df.select("fetch_id", "video_id"), df.where("video_id = 1")).collect()}
    assert report == {1: (True, 5, 5), 2: (False, 1, 0), 3: (False, 51, 0), 9: (True, 0, 0)}


def test_scorecard_takes_the_latest_known_counters(spark):
    rows = [(1, 5, None, 100, 1, 1, None, 10), (1, 6, None, None, None, 3, None, 20), (1, 7, None, 90, 1, 2, None, 15), (1, 8, None, 95, 1, 2, None, 15), (2, 1, None, 0, 1, 1, None, 1)]
    comments = [(1, 0.0, "a", 0), (1, 0.0, "a", 0), (3, 0.0, "a", 0)]
    card = reports.video_scorecard(spark.createDataFrame(rows, VIEW_SNAPSHOTS), spark.createDataFrame(comments, BULLET_COMMENTS),
                                   spark.createDataFrame([(1, "t", "o", 0, 30), (3, "u", "o", 0, 0)], VIDEO_DIM))
    assert sorted(map(tuple, card.collect())) == [(1, "t", "o", 95, 6, 1, 3, 10 / 95, 2, 4.0), (2, None, None, 0, 1, 1, 1, None, 0, None), (3, "u", "o", None, None, None, None, None, 1, None)]
