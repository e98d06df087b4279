"""Named queries, for the command line and the tests."""

from __future__ import annotations

from vidpulse.plans import comments, logs, reports, streams, views

QUERIES = {
    "view_window_metrics": views.view_window_metrics,
    "window_total_views": views.window_total_views,
    "window_view_growth": views.window_view_growth,
    "window_growth_ratio": views.window_growth_ratio,
    "top_by_views": views.top_by_views,
    "top_by_growth": views.top_by_growth,
    "top_by_growth_ratio": views.top_by_growth_ratio,
    "leaderboard_report": views.leaderboard_report,
    "leaderboard_with_titles": views.leaderboard_with_titles,
    "owner_growth_leaderboard": views.owner_growth_leaderboard,
    "latest_windows": views.latest_windows,
    "daily_video_growth": views.daily_video_growth,
    "dedup_snapshots": views.dedup_snapshots,
    "select_watchlist": views.select_watchlist,
    "compare_watchlist": views.compare_watchlist,
    "metric_series": views.metric_series,
    "replay_windows": views.replay_windows,
    "write_metric_feeds": views.write_metric_feeds,
    "load_metric_feeds": views.load_metric_feeds,
    "tag_calendar": comments.tag_calendar,
    "hourly_profile": comments.hourly_profile,
    "hourly_comparison": comments.hourly_comparison,
    "write_hourly_profile": comments.write_hourly_profile,
    "join_video_dim": comments.join_video_dim,
    "comment_timeline": comments.comment_timeline,
    "label_timeline": comments.label_timeline,
    "length_band_counts": comments.length_band_counts,
    "export_stat_lines": comments.export_stat_lines,
    "export_comment_lines": comments.export_comment_lines,
    "export_timeline_lines": comments.export_timeline_lines,
    "load_timeline_feed": comments.load_timeline_feed,
    "comment_position_histogram": comments.comment_position_histogram,
    "window_comment_rate": comments.window_comment_rate,
}

QUERIES.update({
    "load_stat_lines": logs.load_stat_lines,
    "stat_line_rejects": logs.stat_line_rejects,
    "load_comment_lines": logs.load_comment_lines,
    "comment_line_rejects": logs.comment_line_rejects,
    "load_seeds": logs.load_seeds,
    "view_leaderboard_job": logs.view_leaderboard_job,
    "hourly_profile_job": logs.hourly_profile_job,
})

QUERIES.update({
    "stream_view_metrics": streams.stream_view_metrics,
    "event_time_watermark": streams.event_time_watermark,
    "stream_comparison": streams.stream_comparison,
    "stream_leaderboard": streams.stream_leaderboard,
    "live_view_comparison": streams.live_view_comparison,
    "stream_comment_timeline": streams.stream_comment_timeline,
    "comment_timeline_job": streams.comment_timeline_job,
    "timeline_feed_stream": streams.timeline_feed_stream,
    "stream_hourly_profile": streams.stream_hourly_profile,
    "stream_snapshot_table": streams.stream_snapshot_table,
    "stream_response_ingest": streams.stream_response_ingest,
    "live_response_ingest": streams.live_response_ingest,
    "dashboard_feed": streams.dashboard_feed,
    "combined_dashboard": streams.combined_dashboard,
    "stream_late_rows": streams.stream_late_rows,
    "surge_alerts": streams.surge_alerts,
    "late_window_corrections": reports.late_window_corrections,
    "launch_curves": reports.launch_curves,
    "video_highlights": reports.video_highlights,
    "tracking_coverage": reports.tracking_coverage,
    "video_scorecard": reports.video_scorecard,
    "daily_digest": reports.daily_digest,
    "dimension_history": reports.dimension_history,
    "missed_comments": reports.missed_comments,
    "viewing_hours": reports.viewing_hours,
    "weekly_comment_trends": reports.weekly_comment_trends,
})
