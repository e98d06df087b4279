-- Views at fixed ages after upload, ranked among all videos of that age.
WITH s AS (
  SELECT v.video_id, v.views, v.ts_ms, d.created_s * 1000 AS created_ms
  FROM view_snapshots v JOIN video_dim d USING (video_id) WHERE v.views IS NOT NULL AND v.ts_ms >= d.created_s * 1000
), a AS (
  SELECT s.*, h, created_ms + h * 3600000 AS moment, max(ts_ms) OVER (PARTITION BY video_id, h) AS last_ms
  FROM s, (SELECT unnest([1, 6, 24, 72, 168]) AS h)
), p AS (
  SELECT video_id, h AS age_hours, views, row_number() OVER (PARTITION BY video_id, h ORDER BY ts_ms DESC, views DESC) AS n
  FROM a WHERE ts_ms <= moment AND last_ms >= moment
)
SELECT video_id, age_hours::INTEGER AS age_hours, views, rank() OVER (PARTITION BY age_hours ORDER BY views DESC) AS rank FROM p WHERE n = 1
