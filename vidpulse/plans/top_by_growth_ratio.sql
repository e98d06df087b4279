-- Top three videos by unrounded growth ratio per 1-hour window sliding by 30 minutes.
WITH s AS (
  SELECT video_id, views, ts_ms FROM view_snapshots WHERE views IS NOT NULL
), assigned AS (
  -- each row joins the two 1-hour windows (starts every 30 minutes) that hold it
  SELECT video_id, views, (ts_ms // 1800000 - i) * 1800000 + 3600000 AS window_end_ms
  FROM s, range(2) t(i)
), metrics AS (
  SELECT window_end_ms, video_id, max(views) AS total_views, max(views) - min(views) AS growth,
         (max(views) - min(views))::DOUBLE / nullif(max(views), 0)::DOUBLE AS growth_ratio
  FROM assigned GROUP BY window_end_ms, video_id
)
SELECT window_end_ms, CAST(rank AS INTEGER) AS rank, video_id, growth_ratio,
       round((100 * growth_ratio)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS growth_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY growth_ratio DESC NULLS LAST, video_id) AS rank
  FROM metrics
) WHERE rank <= 3
