-- Highest counter and growth per video and calendar day at UTC+8.
SELECT video_id, CAST(make_timestamp((ts_ms + 28800000) * 1000) AS DATE) AS day,
       max(views) AS total_views, max(views) - min(views) AS growth
FROM view_snapshots WHERE views IS NOT NULL
GROUP BY ALL
