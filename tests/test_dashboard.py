"""The dashboard's table while its streams run, and after a restart."""

import time

from vidpulse.schemas import BULLET_COMMENTS, VIDEO_DIM, VIEW_SNAPSHOTS
from vidpulse.sources.tables import stream_parquet
from vidpulse.streaming.dashboard import Dashboard


def test_points_follow_the_input_and_survive_a_restart(spark, tmp_path):
    views, comments = str(tmp_path / "views"), str(tmp_path / "comments")
    watchlist = spark.createDataFrame([(1, "live"), (1, "live"), (2, "timeline")], "video_id long, list_name string")
    dim = spark.createDataFrame([(2, "t", "o", 0, 200)], VIDEO_DIM)

    def add(minute, count):
        spark.createDataFrame([(1, 0, 0, count, 0, 0, 0, minute * 60_000), (3, 0, 0, 9, 0, 0, 0, minute * 60_000)], VIEW_SNAPSHOTS).write.mode("append").parquet(views)
        spark.createDataFrame([(2, 29.0, "hi", 0)] * 2, BULLET_COMMENTS).coalesce(1).write.mode("append").parquet(comments)

    def follow():
        board = Dashboard(spark, str(tmp_path / "board"), keep_windows=2)
        board.follow_views(stream_parquet(spark, views, VIEW_SNAPSHOTS), watchlist, "live", every="0 seconds")
        board.follow_comments(stream_parquet(spark, comments, BULLET_COMMENTS), watchlist, "timeline", lambda: dim, every="0 seconds")
        return board

    def served(board):
        return sorted(map(tuple, board.points().collect()))

    add(10, 800)
    board = follow()
    board.wait_for_input()
    assert ("hours", "workday", 8.0, 2.0) in served(board)
    add(11, 829)
    deadline = time.monotonic() + 60
    while ("hours", "workday", 8.0, 4.0) not in served(board) and time.monotonic() < deadline:
        time.sleep(0.5)
    board.wait_for_input()
    board.stop()
    add(10, 771)
    board = follow()
    board.wait_for_input()
    board.stop()
    ends = [13 * 60_000.0, 15 * 60_000.0]
    assert served(board) == sorted(
        [("hours", "workday", 8.0, 6.0)] + [("timeline", "2", 0.15, 0.0)] * 6
        + [(chart, "1", end, y) for end in ends for chart, y in (("views", 829.0), ("growth", 58.0), ("ratio", 7.0))])


def test_nothing_yet(spark, tmp_path):
    assert Dashboard(spark, str(tmp_path / "board")).points().count() == 0
