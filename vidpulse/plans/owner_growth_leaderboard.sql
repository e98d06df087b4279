-- Top three owners per 1-hour window (sliding by 30 minutes) by the summed view growth of their videos.
WITH s AS (
  SELECT video_id, views, ts_ms FROM view_snapshots WHERE views IS NOT NULL
), assigned AS (
  SELECT video_id, views, (ts_ms // 1800000 - i) * 1800000 + 3600000 AS window_end_ms FROM s, range(2) t(i)
), metrics AS (
  SELECT window_end_ms, video_id, max(views) - min(views) AS growth FROM assigned GROUP BY ALL
), owners AS (
  SELECT m.window_end_ms, d.owner, sum(m.growth)::BIGINT AS growth, count(*) AS n_videos
  FROM metrics m JOIN video_dim d ON d.video_id = m.video_id GROUP BY ALL
)
SELECT window_end_ms, CAST(rank AS INTEGER) AS rank, owner, growth, n_videos FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY growth DESC NULLS LAST, owner) AS rank FROM owners
) WHERE rank <= 3
