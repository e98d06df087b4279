-- Windows whose metrics differ with and without the rows that came too late.
WITH seen AS (
  SELECT *, max(ts_ms) OVER (ORDER BY arrived_ms, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms
  FROM snapshot_arrivals
), w AS (
  SELECT video_id, views, seen_ms, (ts_ms - ((ts_ms % 120000) + 120000) % 120000) - k * 120000 + 300000 AS window_end_ms, ts_ms
  FROM seen, (SELECT unnest([0, 1, 2]) AS k)
), r AS (
  SELECT *, coalesce(seen_ms >= window_end_ms, false) AS late FROM w WHERE window_end_ms > ts_ms
)
, m AS (
  SELECT window_end_ms, video_id, max(views) FILTER (NOT late) AS published_views, max(views) FILTER (NOT late) - min(views) FILTER (NOT late) AS published_growth,
         max(views) AS total_views, max(views) - min(views) AS growth
  FROM r WHERE views IS NOT NULL GROUP BY ALL
)
SELECT * FROM m WHERE published_views IS DISTINCT FROM total_views OR published_growth IS DISTINCT FROM growth
