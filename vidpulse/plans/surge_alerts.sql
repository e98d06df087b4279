-- Arriving snapshots whose video gains views at three times its usual pace or more.
WITH a AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY video_id ORDER BY arrived_ms, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM snapshot_arrivals WHERE views IS NOT NULL
), c AS (
  SELECT *, first_value(ts_ms) OVER v AS first_ms, first_value(views) OVER v AS first_views,
         last_value(ts_ms) OVER b AS base_ms, last_value(views) OVER b AS base_views
  FROM a WHERE before IS NULL OR ts_ms > before
  WINDOW v AS (PARTITION BY video_id ORDER BY ts_ms), b AS (PARTITION BY video_id ORDER BY ts_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 3600000 PRECEDING)
), p AS (
  SELECT *, (views - base_views) / ((ts_ms - base_ms) / 3600000) AS views_per_hour, (base_views - first_views) / ((base_ms - first_ms) / 3600000) AS usual_per_hour
  FROM c WHERE base_ms > first_ms
)
SELECT arrival_id, video_id, ts_ms, views, views_per_hour, usual_per_hour FROM p
WHERE usual_per_hour > 0 AND (views - base_views)::HUGEINT * (base_ms - first_ms) >= 3 * (base_views - first_views)::HUGEINT * (ts_ms - base_ms)
