-- Top three by views, growth and ratio per closed 1-hour window (sliding by 30 minutes).
WITH a AS (
  SELECT video_id, views, (ts_ms // 1800000 - i) * 1800000 + 3600000 AS window_end_ms
  FROM view_snapshots, range(2) r(i) WHERE views IS NOT NULL
), m AS (
  SELECT window_end_ms, video_id, max(views) AS total_views, max(views) - min(views) AS growth,
         (max(views) - min(views))::DOUBLE / nullif(max(views), 0)::DOUBLE AS growth_ratio
  FROM a WHERE window_end_ms <= (SELECT max(ts_ms) FROM view_snapshots) GROUP BY ALL
), ranked AS (
  SELECT *, 'views' AS metric, row_number() OVER (PARTITION BY window_end_ms ORDER BY total_views DESC, video_id) AS rank FROM m
  UNION ALL
  SELECT *, 'growth', row_number() OVER (PARTITION BY window_end_ms ORDER BY growth DESC, video_id) FROM m
  UNION ALL
  SELECT *, 'ratio', row_number() OVER (PARTITION BY window_end_ms ORDER BY growth_ratio DESC NULLS LAST, video_id) FROM m
)
SELECT window_end_ms, metric, CAST(rank AS INTEGER) AS rank, video_id, total_views, growth, growth_ratio
FROM ranked WHERE rank <= 3
