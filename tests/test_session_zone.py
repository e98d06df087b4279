"""Results do not depend on the session time zone."""

import pytest

ZONED = ["tag_calendar", "label_timeline", "metric_series", "daily_video_growth", "top_by_growth",
         "hourly_profile", "window_comment_rate", "compare_watchlist"]


def test_report_text_does_not_depend_on_session_zone(spark, sf0001):
    from vidpulse.plans import views
    utc = sorted(tuple(r) for r in views.leaderboard_report(spark, sf0001).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        other = sorted(tuple(r) for r in views.leaderboard_report(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
