"""Sliding-window metrics and rankings on hand-sized inputs."""

import pytest
from pyspark.sql import functions as F

from vidpulse.operators import ranking
from vidpulse.operators.windows import LIVE_WINDOW, window_metrics
from vidpulse.schemas import VIEW_SNAPSHOTS


def snapshots(spark, rows):
    """rows: (video_id, epoch second, views)."""
    data = [(v, None, None, views, None, None, None, s * 1000) for v, s, views in rows]
    return spark.createDataFrame(data, VIEW_SNAPSHOTS)


SAMPLES = [(1, 1200, 100), (1, 1260, 110), (1, 1320, 105), (1, 1500, 150),
           (2, 1200, 0), (3, 1200, 40), (3, 1260, 50)]


def metrics_by_key(df):
    return {(r.window_end_ms // 1000, r.video_id): (r.total_views, r.growth, r.growth_pct) for r in df.collect()}


def test_window_edges_maximum_and_zero_maximum(spark):
    got = metrics_by_key(window_metrics(snapshots(spark, SAMPLES), *LIVE_WINDOW))
    assert got[(1260, 1)] == (100, 0, 0.0)
    assert got[(1260, 2)] == (0, 0, None)
    assert got[(1260, 3)] == (40, 0, 0.0)
    assert got[(1380, 1)] == (110, 10, 9.09)
    assert got[(1380, 3)] == (50, 10, 20.0)
    assert got[(1500, 1)] == (110, 10, 9.09)
    assert got[(1620, 1)] == (150, 45, 30.0)
    assert (1620, 2) not in got and (1620, 3) not in got
    assert got[(1740, 1)] == (150, 0, 0.0)


def test_repeats_and_null_counters_change_nothing(spark):
    base = window_metrics(snapshots(spark, SAMPLES), *LIVE_WINDOW)
    noisy = snapshots(spark, SAMPLES + SAMPLES + [(1, 1210, None), (9, 1200, None)])
    assert sorted(base.collect()) == sorted(window_metrics(noisy, *LIVE_WINDOW).collect())


def test_falling_counter_gives_positive_growth(spark):
    got = metrics_by_key(window_metrics(snapshots(spark, [(5, 1200, 90), (5, 1230, 60)]), *LIVE_WINDOW))
    assert got[(1260, 5)][1] == 30


def test_growth_tie_breaks_on_smaller_id_and_null_ratio_ranks_last(spark):
    metrics = window_metrics(snapshots(spark, SAMPLES), *LIVE_WINDOW)
    top = ranking.top_by_growth(metrics).where(F.col("window_end_ms") == 1380000).orderBy("rank").collect()
    assert [(r.rank, r.video_id) for r in top] == [(1, 1), (2, 3), (3, 2)]
    by_ratio = (ranking.top_by_growth_ratio(metrics).where(F.col("window_end_ms") == 1260000)
                .orderBy("rank").collect())
    assert [r.video_id for r in by_ratio] == [1, 3, 2]


def test_fewer_videos_than_n(spark):
    metrics = window_metrics(snapshots(spark, SAMPLES), *LIVE_WINDOW)
    top = ranking.top_by_views(metrics).where(F.col("window_end_ms") == 1620000).collect()
    assert [(r.rank, r.video_id) for r in top] == [(1, 1)]


def test_leaderboard_carries_all_metrics_and_report_format(spark):
    metrics = window_metrics(snapshots(spark, SAMPLES), *LIVE_WINDOW)
    board = ranking.leaderboard(metrics)
    rows = board.where(F.col("window_end_ms") == 1260000).collect()
    assert {r.metric for r in rows} == {"views", "growth", "ratio"}
    assert all(r.total_views is not None for r in rows)
    report = (ranking.leaderboard_report(board).where(F.col("window_end_ms") == 1260000)
              .collect()[0].report)
    assert report == (
        "=" * 36 + "\n"
        "1970-01-01 08:21:00\n"
        "Top by total views:\n"
        "No.1: video 1 total views: 100\nNo.2: video 3 total views: 40\nNo.3: video 2 total views: 0\n"
        "Top by growth:\n"
        "No.1: video 1 growth: 0\nNo.2: video 2 growth: 0\nNo.3: video 3 growth: 0\n"
        "Top by growth ratio:\n"
        "No.1: video 1 ratio: 0.00%\nNo.2: video 3 ratio: 0.00%\nNo.3: video 2 ratio: NaN%\n")


def test_result_does_not_depend_on_partitioning(spark):
    df = snapshots(spark, SAMPLES)
    one = ranking.leaderboard(window_metrics(df.coalesce(1), *LIVE_WINDOW)).collect()
    many = ranking.leaderboard(window_metrics(df.repartition(7), *LIVE_WINDOW)).collect()
    assert sorted(one) == sorted(many)


def test_top_n_is_limited_before_the_shuffle(spark):
    metrics = window_metrics(snapshots(spark, SAMPLES), *LIVE_WINDOW)
    plan = ranking.top_by_growth(metrics)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_wide_comparison_has_one_column_per_listed_video(spark):
    from vidpulse.operators.comparison import compare_videos
    metrics = window_metrics(snapshots(spark, SAMPLES), *LIVE_WINDOW)
    wide = compare_videos(metrics, [1, 3, 42], "total_views")
    assert wide.columns == ["window_end_ms", "42", "3", "1"]
    got = {r.window_end_ms // 1000: (r["42"], r["3"], r["1"]) for r in wide.collect()}
    assert got[1380] == (None, 50, 110)
    assert got[1620] == (None, None, 150)


def test_select_videos_by_ids_or_list(spark):
    from vidpulse.operators.watchlist import select_videos
    df = snapshots(spark, SAMPLES)
    by_ids = select_videos(df, [3, 3, 9])
    listed = spark.createDataFrame([(3, "live"), (3, "live"), (1, "other")], "video_id long, list_name string")
    by_list = select_videos(df, listed, "live")
    assert sorted(by_ids.collect()) == sorted(by_list.collect())
    assert by_ids.count() == 2


def test_replay_pages_and_latest_series(spark):
    from vidpulse.operators.comparison import latest_windows, metric_series, replay_pages
    rows = [(1, 600 * k, 10 * k) for k in range(1, 15)]
    metrics = window_metrics(snapshots(spark, rows), "10 minutes", "10 minutes")
    pages = sorted((r.window_end_ms // 1000, r.page) for r in replay_pages(metrics, 10).collect())
    assert [p for _, p in pages] == [1] * 10 + [2, 3, 4, 5]
    assert sorted(r.window_end_ms // 1000 for r in latest_windows(metrics, 3).collect()) == [7800, 8400, 9000]
    series = metric_series(metrics, "total_views", 3).collect()[0]
    assert series.labels == ["10:10", "10:20", "10:30"]
    assert series.vals == [120, 130, 140]
    few = replay_pages(window_metrics(snapshots(spark, rows[:4]), "10 minutes", "10 minutes"), 10)
    assert {r.page for r in few.collect()} == {1}


def test_times_outside_the_calendar_and_overflowing_growth_do_not_stop_a_job(spark):
    rows = [(1, None, None, 9223372036854775807, None, None, None, 1200000),
            (1, None, None, -9223372036854775807, None, None, None, 1210000),
            (2, None, None, 5, None, None, None, 9223372036854775807),
            (2, None, None, 6, None, None, None, -9223372036854775807),
            (3, None, None, 7, None, None, None, 1200000)]
    df = spark.createDataFrame(rows, VIEW_SNAPSHOTS)
    got = {(r.video_id, r.window_end_ms): r.growth for r in window_metrics(df, *LIVE_WINDOW).collect()}
    assert got[(1, 1260000)] is None
    assert got[(3, 1260000)] == 0
    assert all(v != 2 for v, _ in got)
    from vidpulse.operators.windows import daily_metrics
    assert {r.video_id for r in daily_metrics(df, "Asia/Shanghai").collect()} == {1, 3}


def test_numbering_in_order_across_buckets(spark):
    from vidpulse.operators.comparison import number_in_order
    values = spark.createDataFrame([(v,) for v in [5, 1, 99, 42, 7, 100, 250, 3]], "x long")
    got = sorted((r.x, r.n) for r in number_in_order(values, "x", 10).collect())
    assert got == [(1, 1), (3, 2), (5, 3), (7, 4), (42, 5), (99, 6), (100, 7), (250, 8)]


def test_replay_resumes_after_the_last_served_window(spark):
    from vidpulse.operators.comparison import replay_pages
    rows = [(1, 600 * k, 10 * k) for k in range(1, 15)]
    metrics = window_metrics(snapshots(spark, rows), "10 minutes", "10 minutes")
    got = sorted((r.window_end_ms // 1000, r.page) for r in replay_pages(metrics, 2, after=6000 * 1000).collect())
    assert got == [(6600, 1), (7200, 1), (7800, 2), (8400, 3), (9000, 4)]


@pytest.mark.parametrize("ts_ms", [-(2 ** 62), -1, 2 ** 55, 2 ** 62])
def test_any_time_joins_its_windows(spark, ts_ms):
    df = spark.createDataFrame([(1, None, None, 9, None, None, None, ts_ms)], VIEW_SNAPSHOTS)
    found = [(row["window_start_ms"], row["window_end_ms"]) for row in window_metrics(df, "1 hour", "30 minutes").collect()]
    first = ts_ms // 1_800_000 * 1_800_000
    assert sorted(found) == [(first - 1_800_000, first + 1_800_000), (first, first + 3_600_000)]
    assert ranking.leaderboard_report(ranking.leaderboard(window_metrics(df))).where("report is null").count() == 0
