-- One printable report per 1-hour window (sliding by 30 minutes): end time at UTC+8, then the three top-3 rankings.
WITH s AS (
  SELECT video_id, views, ts_ms FROM view_snapshots WHERE views IS NOT NULL
), assigned AS (
  SELECT video_id, views, (ts_ms // 1800000 - i) * 1800000 + 3600000 AS window_end_ms FROM s, range(2) t(i)
), m AS (
  SELECT window_end_ms, video_id, max(views) AS total_views, max(views) - min(views) AS growth,
         (max(views) - min(views))::DOUBLE / nullif(max(views), 0)::DOUBLE AS growth_ratio
  FROM assigned GROUP BY ALL
), ranked AS (
  SELECT *, 0 AS pos, row_number() OVER (PARTITION BY window_end_ms ORDER BY total_views DESC, video_id) AS rank FROM m
  UNION ALL
  SELECT *, 1, row_number() OVER (PARTITION BY window_end_ms ORDER BY growth DESC, video_id) FROM m
  UNION ALL
  SELECT *, 2, row_number() OVER (PARTITION BY window_end_ms ORDER BY growth_ratio DESC NULLS LAST, video_id) FROM m
), lines AS (
  SELECT window_end_ms, pos, rank,
         'No.' || rank || ': video ' || video_id ||
         CASE pos WHEN 0 THEN ' total views: ' || total_views
                  WHEN 1 THEN ' growth: ' || growth
                  ELSE ' ratio: ' || CASE WHEN growth_ratio IS NULL THEN 'NaN'
                       ELSE printf('%.2f', round((100 * growth_ratio)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE) END || '%'
         END || chr(10) AS line
  FROM ranked WHERE rank <= 3
)
SELECT window_end_ms,
       repeat('=', 36) || chr(10) ||
       strftime(make_timestamp((window_end_ms + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') || chr(10) ||
       'Top by total views:' || chr(10) || string_agg(line, '' ORDER BY rank) FILTER (WHERE pos = 0) ||
       'Top by growth:' || chr(10) || string_agg(line, '' ORDER BY rank) FILTER (WHERE pos = 1) ||
       'Top by growth ratio:' || chr(10) || string_agg(line, '' ORDER BY rank) FILTER (WHERE pos = 2) AS report
FROM lines GROUP BY window_end_ms
