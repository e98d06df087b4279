"""Text layouts: writing lines and reading them back gives the same rows."""

import os

from pyspark.sql import functions as F

from vidpulse.functions import plain_decimal_text
from vidpulse.operators import comments as ops
from vidpulse.operators.windows import LIVE_WINDOW, window_metrics
from vidpulse.schemas import BULLET_COMMENTS, VIDEO_DIM, VIEW_SNAPSHOTS
from vidpulse.sources import feeds, logs


def test_plain_decimal_text(spark):
    values = [12.0, 47.669, 0.0, 0.0005, 1.5e-7, 12500000.0, 1e7, -3.25e-4, 123456789.125, 2.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(plain_decimal_text(F.col("x")).alias("t")).collect()]
    assert got == ["12.0", "47.669", "0.0", "0.0005", "0.00000015", "12500000.0", "10000000.0",
                   "-0.000325", "123456789.125", "2.5"]
    assert [float(t) for t in got] == values


def test_comment_lines_round_trip(spark, tmp_path):
    rows = [(1, 12.0, "a, b", 5), (2, 0.0005, "", 6), (3, 47.669, " \tx ,", 7), (3, 47.669, " \tx ,", 7),
            (4, 1.5, "\U0001F600&amp;", 8)]
    df = spark.createDataFrame(rows, BULLET_COMMENTS)
    feeds.append_lines(feeds.comment_lines(df), str(tmp_path / "c"))
    back = logs.comment_rows(logs.parse_comment_lines(feeds.read_lines(spark, str(tmp_path / "c"))))
    assert sorted(back.collect()) == sorted(df.collect())


def test_stat_lines_round_trip_and_nulls(spark, tmp_path):
    rows = [(1, 2, 3, 4, 5, 6, 7, 8), (1, 2, 3, 4, 5, 6, 7, 8), (9, None, 0, -1, 0, 0, 0, 10)]
    df = spark.createDataFrame(rows, VIEW_SNAPSHOTS)
    feeds.append_lines(feeds.stat_lines(df), str(tmp_path / "s"))
    text = feeds.read_lines(spark, str(tmp_path / "s"))
    assert sorted(r.line for r in text.collect()) == ["1,2,3,4,5,6,7,8", "1,2,3,4,5,6,7,8", "9,,0,-1,0,0,0,10"]
    back = logs.stat_rows(logs.parse_stat_lines(text))
    assert sorted(back.collect()) == sorted(df.where(F.col("likes").isNotNull()).collect())


def test_timeline_lines_round_trip(spark, tmp_path):
    comments = spark.createDataFrame([(1, 29.0, "x,y", 5), (2, 3.0, "", 6)], BULLET_COMMENTS)
    dim = spark.createDataFrame([(1, "t", "o", 0, 200)], VIDEO_DIM)
    timeline = ops.comment_timeline(comments, dim)
    feeds.append_lines(feeds.timeline_lines(timeline), str(tmp_path / "t"))
    text = feeds.read_lines(spark, str(tmp_path / "t"))
    assert sorted(r.line for r in text.collect()) == [",6,2,0,", "0.15,5,1,3,x,y"]
    def key(row):
        return tuple((v is None, v) for v in row)
    assert sorted(feeds.parse_timeline_lines(text).collect(), key=key) == sorted(timeline.collect(), key=key)


def test_metric_feeds_layout_and_retry(spark, tmp_path):
    data = [(1, None, None, 100, None, None, None, 1200000), (1, None, None, 110, None, None, None, 1260000),
            (3, None, None, 0, None, None, None, 1200000)]
    metrics = window_metrics(spark.createDataFrame(data, VIEW_SNAPSHOTS), *LIVE_WINDOW)
    lines = feeds.metric_feed_lines(metrics)
    got = {(r.feed, r.window_end_ms): r.line for r in lines.collect()}
    assert got[("views", 1380000)] == "3,0,1380000,1,110,1380000"
    assert got[("ratio", 1260000)] == "3,NaN,1260000,1,0.00,1260000"
    path = str(tmp_path / "f")
    feeds.write_metric_feeds(lines, path, 0)
    feeds.write_metric_feeds(lines, path, 0)
    back = feeds.parse_metric_feeds(feeds.read_metric_feeds(spark, path))
    assert back.count() == metrics.count() * 3
    assert back.where("feed = 'ratio' AND video_id = 3").collect()[0].value is None


def test_hourly_profile_outputs_replace_and_sort(spark, tmp_path):
    comments = spark.createDataFrame([(1, 0.0, "a", s) for s in (1578067199, 1578000000, 1578067200)],
                                     BULLET_COMMENTS)
    path = str(tmp_path / "p")
    profile = ops.hourly_profile(comments)
    feeds.write_hourly_profile(profile, path)
    feeds.write_hourly_profile(profile, path)
    back = sorted(tuple(r) for r in feeds.read_hourly_profile(spark, path).collect())
    assert back == sorted((r.day_type, r.hour_label, r.n_comments) for r in profile.collect())
    assert sum(r[2] for r in back) == 3
    runs = sorted(name for name in os.listdir(path) if name.startswith("run="))
    assert len(runs) == 2
    workday = [r.value for r in spark.read.text(f"{path}/{runs[-1]}/day_type=workday").collect()]
    assert workday == sorted(workday)


def test_append_log_and_load_results_by_layout(spark, tmp_path):
    comments = spark.createDataFrame([(1, 29.0, "x,y", 5)], BULLET_COMMENTS)
    dim = spark.createDataFrame([(1, "t", "o", 0, 200)], VIDEO_DIM)
    timeline = ops.comment_timeline(comments, dim)
    feeds.append_log(timeline, str(tmp_path / "t"), "timeline")
    assert feeds.load_results(spark, str(tmp_path / "t"), "timeline").collect() == timeline.collect()
    feeds.append_log(comments, str(tmp_path / "c"), "comments")
    assert [r.line for r in feeds.read_lines(spark, str(tmp_path / "c")).collect()] == ["1,29.0,x,y,5"]


def test_malformed_feed_lines_read_as_no_rows(spark):
    lines = spark.createDataFrame([("views", "1,2"), ("views", "")], "feed string, line string")
    assert feeds.parse_metric_feeds(lines).count() == 0


def test_percent_divides_before_it_multiplies_only_where_asked(spark):
    from vidpulse.functions import share_percent
    metrics = spark.createDataFrame([(60_000, 7, 800, 29)], "window_end_ms long, video_id long, total_views long, growth long")
    for way, text in (({}, "3.63"), ({"percent": share_percent}, "3.62")):
        lines = feeds.metric_feed_lines(metrics, **way)
        assert [row["line"] for row in lines.where("feed = 'ratio'").collect()] == [f"7,{text},60000"]


def test_plus_signs_of_offsets_only_where_asked(spark):
    from vidpulse.sources import logs
    lines = spark.createDataFrame([("1,+2.5,hi,3",)], "line string")
    assert logs.comment_rows(logs.parse_comment_lines(lines)).count() == 0
    assert [row["offset_s"] for row in logs.comment_rows(logs.parse_comment_lines(lines, plus=True)).collect()] == [2.5]
