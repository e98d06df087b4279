-- Snapshots that arrived after a window they belong to was closed.
WITH seen AS (
  SELECT *, max(ts_ms) OVER (ORDER BY arrived_ms, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms
  FROM snapshot_arrivals
), w AS (
  SELECT video_id, views, seen_ms, (ts_ms - ((ts_ms % 120000) + 120000) % 120000) - k * 120000 + 300000 AS window_end_ms, ts_ms
  FROM seen, (SELECT unnest([0, 1, 2]) AS k)
), r AS (
  SELECT *, coalesce(seen_ms >= window_end_ms, false) AS late FROM w WHERE window_end_ms > ts_ms
)
SELECT window_end_ms, video_id, count(*) AS n_late, max(seen_ms - window_end_ms) AS max_late_ms FROM r WHERE late GROUP BY ALL
