-- Views gained in each local hour, each gain spread evenly over the time between two polls.
WITH c AS (
  SELECT video_id, ts_ms + 28800000 AS t, max(views) AS views FROM view_snapshots WHERE views IS NOT NULL GROUP BY ALL
), s AS (
  SELECT lag(t) OVER w AS a, t AS b, views - lag(views) OVER w AS gain FROM c WINDOW w AS (PARTITION BY video_id ORDER BY t)
), h AS (
  SELECT a, b, gain, unnest(range(a // 3600000, (b - 1) // 3600000 + 1)) AS hour FROM s WHERE a IS NOT NULL
)
SELECT CASE WHEN (hour // 24 + 3) % 7 >= 5 THEN 'weekend' ELSE 'workday' END AS day_type, printf('%02d:00', hour % 24) AS hour_label,
       sum(gain * ((least(b, (hour + 1) * 3600000) - greatest(a, hour * 3600000)) / (b - a))) AS views_gained
FROM h GROUP BY ALL
