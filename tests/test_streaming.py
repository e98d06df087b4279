"""Streams against batch results, and restarts from checkpoints."""

import os

from pyspark.sql import functions as F

from vidpulse.operators.windows import LIVE_WINDOW, window_metrics
from vidpulse.schemas import BULLET_COMMENTS, LOG_LINES, VIEW_SNAPSHOTS
from vidpulse.sources.tables import stream_parquet
from vidpulse.streaming import comments as comment_streams
from vidpulse.streaming import ingest as ingest_streams
from vidpulse.streaming import views as view_streams
from vidpulse.streaming.runner import read_latest_batch


def snapshot_rows():
    rows = []
    for minute in range(60):
        for video in (1, 2, 3):
            views = None if (minute + video) % 17 == 0 else 1000 * video + minute * video
            rows.append((video, None, None, views, None, None, None, (1200 + minute * 60 + video) * 1000))
    return rows


def test_stream_equals_batch_on_closed_windows_across_files_and_restart(spark, tmp_path):
    rows = snapshot_rows()
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(3):
        part = rows[i * 60:(i + 1) * 60]
        spark.createDataFrame(part, VIEW_SNAPSHOTS).coalesce(1).write.mode("append").parquet(src)
        stream = stream_parquet(spark, src, VIEW_SNAPSHOTS, max_files_per_trigger=1)
        view_streams.stream_view_metrics(stream, out, ck)
    streamed = view_streams.read_metrics(spark, out)
    batch_df = spark.createDataFrame(rows, VIEW_SNAPSHOTS)
    last = max(r[7] for r in rows)
    expected = (window_metrics(batch_df, *LIVE_WINDOW).where(F.col("window_end_ms") <= last)
                .select(*view_streams.METRIC_COLUMNS))
    got = sorted(tuple(r) for r in streamed.collect())
    assert got == sorted(tuple(r) for r in expected.collect())
    assert len(got) == len(set((r[0], r[1]) for r in got))


def test_hourly_profile_stream_restart_does_not_double_count(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    rows = [(1, 0.0, "a", 1578067199 + i * 3600) for i in range(30)]
    for i in range(2):
        spark.createDataFrame(rows[i * 15:(i + 1) * 15], BULLET_COMMENTS).coalesce(1).write.mode("append").parquet(src)
        comment_streams.stream_hourly_profile(stream_parquet(spark, src, BULLET_COMMENTS), out, ck)
    latest = read_latest_batch(spark, out, ["day_type", "hour_label", "n_comments"])
    total = latest.agg(F.sum("n_comments")).collect()[0][0]
    assert total == 30


def test_followed_log_delivers_each_line_once_across_restarts(spark, tmp_path):
    folder, out, ck = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ck")
    texts = [f"{i},1,1,1,1,1,1,{i}" for i in range(20)] + ["dup", "dup", "x\r", "a\rb"]
    for i in range(3):
        spark.createDataFrame([(t,) for t in texts[i::3]], LOG_LINES).coalesce(1).write.mode("append").text(folder)
        ingest_streams.follow_log(ingest_streams.log_lines(spark, folder), out, ck)
        ingest_streams.follow_log(ingest_streams.log_lines(spark, folder), out, ck)
    got = sorted(r.line for r in spark.read.parquet(out).collect())
    assert got == sorted(t.rstrip("\r") for t in texts) and "a\rb" in got


def test_snapshot_table_stream_quarantines_and_survives_restart(spark, tmp_path):
    src = str(tmp_path / "src")
    texts = ["1,2,3,4,5,6,7,8", "bad", "1,2,3,4,5,6,7,8", "1,2,3"]
    spark.createDataFrame([(t,) for t in texts], LOG_LINES).coalesce(1).write.parquet(src)
    table, quarantine, ck = str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck")
    for _ in range(2):
        ingest_streams.stream_snapshot_table(stream_parquet(spark, src, LOG_LINES), table, quarantine, ck)
    assert spark.read.parquet(table).count() == 2
    assert sorted(r.reason for r in spark.read.parquet(quarantine).collect()) == ["fields", "fields"]
    assert os.path.isdir(ck)


def test_rows_later_than_the_allowance_are_dropped_from_closed_windows(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    first = [(1, None, None, 100, None, None, None, 1_200_000), (1, None, None, 200, None, None, None, 3_000_000)]
    late = [(1, None, None, 999, None, None, None, 1_210_000)]
    for rows in (first, late):
        spark.createDataFrame(rows, VIEW_SNAPSHOTS).coalesce(1).write.mode("append").parquet(src)
        stream = stream_parquet(spark, src, VIEW_SNAPSHOTS, max_files_per_trigger=1)
        view_streams.stream_view_metrics(stream, out, ck, delay="10 minutes")
    got = {r.window_end_ms: r.total_views for r in view_streams.read_metrics(spark, out).collect()}
    assert got[1_260_000] == got[1_380_000] == got[1_500_000] == 100
    assert 999 not in got.values()


def test_stream_leaderboard_equals_batch_ranking_on_closed_windows(spark, tmp_path):
    from vidpulse.operators import ranking
    from vidpulse.operators.windows import HOUR_WINDOW
    rows = snapshot_rows()
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(2):
        spark.createDataFrame(rows[i * 90:(i + 1) * 90], VIEW_SNAPSHOTS).coalesce(1).write.mode("append").parquet(src)
        stream = stream_parquet(spark, src, VIEW_SNAPSHOTS)
        view_streams.stream_leaderboard(stream, out, ck, 3, "10 minutes", "5 minutes")
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).select(*view_streams.BOARD_COLUMNS).collect())
    last = max(r[7] for r in rows)
    metrics = window_metrics(spark.createDataFrame(rows, VIEW_SNAPSHOTS), "10 minutes", "5 minutes")
    batch = ranking.leaderboard(metrics.where(F.col("window_end_ms") <= last))
    assert streamed == sorted(tuple(r) for r in batch.collect())
    assert HOUR_WINDOW == ("1 hour", "30 minutes")


def test_stream_comparison_equals_batch_grid_on_closed_windows(spark, tmp_path):
    from vidpulse.operators.comparison import side_by_side
    from vidpulse.operators.watchlist import watched
    from vidpulse.operators.windows import metrics_from_extremes, window_extremes
    rows = snapshot_rows()
    watchlist = spark.createDataFrame([(1, "live"), (3, "live"), (42, "live"), (2, "other")],
                                      "video_id long, list_name string")
    src, out, ck, feeds_out = (str(tmp_path / p) for p in ("src", "out", "ck", "feeds"))
    for i in range(2):
        spark.createDataFrame(rows[i * 90:(i + 1) * 90], VIEW_SNAPSHOTS).coalesce(1).write.mode("append").parquet(src)
        view_streams.stream_comparison(stream_parquet(spark, src, VIEW_SNAPSHOTS), watchlist, "live", out, ck,
                                       feeds_out=feeds_out)
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).select(*view_streams.COMPARISON_COLUMNS).collect())
    listed = watched(watchlist, "live")
    kept = spark.createDataFrame(rows, VIEW_SNAPSHOTS).join(listed, "video_id")
    last = max(r[7] for r in rows if r[0] in (1, 3, 42))
    keys = ("list_name", "video_id")
    metrics = metrics_from_extremes(window_extremes(kept, "5 minutes", "2 minutes", skip_nulls=False, keys=keys), keys)
    batch = side_by_side(metrics.where(F.col("window_end_ms") <= last), listed)
    assert streamed == sorted(tuple(r) for r in batch.select(*view_streams.COMPARISON_COLUMNS).collect())
    assert {r.video_id for r in spark.read.parquet(out).collect()} == {1, 3, 42}
    assert spark.read.text(feeds_out).count() > 0


def test_quarantine_stream_keeps_only_rejected_lines_once(spark, tmp_path):
    from vidpulse.sources import logs
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "q"), str(tmp_path / "ck")
    texts = ["1,2.5,a,99", "1,2.5,99", "x,1,a,2", "1,1.0,,3"]
    spark.createDataFrame([(t,) for t in texts], LOG_LINES).coalesce(1).write.parquet(src)
    for _ in range(2):
        ingest_streams.quarantine_lines(stream_parquet(spark, src, LOG_LINES), logs.parse_comment_lines, out, ck)
    got = sorted((r.line, r.reason) for r in spark.read.parquet(out).collect())
    assert got == [("1,2.5,99", "fields"), ("x,1,a,2", "number")]
