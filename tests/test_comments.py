"""Comment tags, profiles, timeline positions, lengths and bands on hand-sized inputs."""

from vidpulse.operators import comments as ops
from vidpulse.schemas import BULLET_COMMENTS, VIDEO_DIM


def comments(spark, rows):
    return spark.createDataFrame(rows, BULLET_COMMENTS)


def dim(spark, rows):
    return spark.createDataFrame(rows, VIDEO_DIM)


def test_local_calendar_at_utc_plus_8(spark):
    df = comments(spark, [(1, 0.0, "x", s) for s in (1578067199, 1578067200, 1578239999, 1578240000)])
    got = [(r.posted_s, r.day_type, r.hour_label) for r in ops.tag_calendar(df).orderBy("posted_s").collect()]
    assert got == [(1578067199, "workday", "23:00"), (1578067200, "weekend", "00:00"),
                   (1578239999, "weekend", "23:00"), (1578240000, "workday", "00:00")]


def test_profile_counts_repeats_and_sums_to_input(spark):
    rows = [(1, 0.0, "a", 1578067199)] * 3 + [(2, 1.0, "b", 1578067200)]
    profile = ops.hourly_profile(comments(spark, rows)).collect()
    assert sorted((r.day_type, r.hour_label, r.n_comments) for r in profile) == [
        ("weekend", "00:00", 1), ("workday", "23:00", 3)]


def test_hourly_comparison_fills_missing_day_type_with_zero(spark):
    # One weekend comment at 03:10 local time (Saturday 2020-01-04).
    df = comments(spark, [(1, 0.0, "a", 1578078600)])
    got = ops.hourly_comparison(ops.hourly_profile(df)).collect()
    assert [(r.hour_label, r.workday, r.weekend) for r in got] == [("03:00", 0, 1)]


def test_position_rounding_clamping_and_missing_dimension(spark):
    df = comments(spark, [(1, 29.0, "a", 0), (1, 250.0, "b", 0), (2, 5.0, "c", 0), (3, 5.0, "d", 0)])
    d = dim(spark, [(1, "t", "o", 0, 200), (2, "t", "o", 0, 0)])
    got = {r.content: r.position for r in ops.comment_timeline(df, d).collect()}
    assert got == {"a": 0.15, "b": 1.25, "c": None, "d": None}


def test_utf16_length_counts_astral_characters_twice_and_keeps_entities(spark):
    df = comments(spark, [(1, 0.0, "a\U0001F600", 0), (1, 0.0, "a &amp; b", 0), (1, 0.0, "", 0),
                          (1, 0.0, "\U0001F468‍\U0001F4BB", 0)])
    got = {r.content: r.content_len for r in ops.comment_timeline(df, dim(spark, [])).collect()}
    assert got == {"a\U0001F600": 3, "a &amp; b": 9, "": 0, "\U0001F468‍\U0001F4BB": 5}


def test_length_bands(spark):
    rows = [(1, 0.0, "x" * n, 0) for n in (0, 7, 8, 40, 41)]
    timeline = ops.label_timeline(ops.comment_timeline(comments(spark, rows), dim(spark, [])))
    got = sorted((r.content_len, r.band) for r in timeline.collect())
    assert got == [(0, 1), (7, 1), (8, 2), (40, 5), (41, None)]
    counts = sorted((r.band or 0, r.n_comments) for r in ops.length_band_counts(comments(spark, rows)).collect())
    assert counts == [(0, 1), (1, 2), (2, 1), (5, 1)]


def test_posted_local_text(spark):
    timeline = ops.label_timeline(ops.comment_timeline(comments(spark, [(1, 0.0, "a", 1578067199)]), dim(spark, [])))
    assert timeline.collect()[0].posted_local == "2020-01-03 23:59:59"


def test_lookup_never_drops_or_multiplies_comments(spark):
    rows = [(1, 1.0, "a", 0), (1, 1.0, "a", 0), (9, 2.0, "b", 0)]
    out = ops.with_duration(comments(spark, rows), dim(spark, [(1, "t", "o", 0, 100)])).collect()
    assert sorted((r.video_id, r.duration_s) for r in out) == [(1, 100), (1, 100), (9, None)]


def test_any_64_bit_posting_time_has_an_hour_and_is_counted(spark):
    df = comments(spark, [(1, 0.0, "a", 233333333333333), (1, 0.0, "b", 1578067199), (1, 0.0, "c", -2**63)])
    got = ops.hourly_profile(df).collect()
    assert sum(r.n_comments for r in got) == 3 and all(r.day_type and r.hour_label for r in got)


def test_no_daylight_saving(spark):
    df = comments(spark, [(1, 0.0, "a", 583718400)])
    assert [r.hour_label for r in ops.tag_calendar(df).collect()] == ["08:00"]


def test_histogram_buckets_the_unrounded_position(spark):
    df = comments(spark, [(1, offset, "a", 0) for offset in (96.0, 1000.0, 1004.5, -1.0, 300.0)])
    found = ops.position_histogram(df, dim(spark, [(1, "title", "owner", 0, 1000)])).collect()
    assert {r.bucket: r.n_comments for r in found} == {0: 1, 9: 1, 10: 1, None: 1, 3: 1}


def test_band_parameters(spark):
    rows = [(1, 0.0, "x" * n, 0) for n in (0, 9, 10, 19, 20, 21)]
    timeline = ops.label_timeline(ops.comment_timeline(comments(spark, rows), dim(spark, [])), max_len=20, bands=2)
    assert sorted((r.content_len, r.band) for r in timeline.collect()) == [
        (0, 1), (9, 1), (10, 2), (19, 2), (20, 2), (21, None)]
