-- One row per chart point: recent window metrics of the live list, comments by local hour, and the timeline list's comments.
WITH s AS (
  SELECT DISTINCT v.video_id, v.views, v.ts_ms, floor(v.ts_ms / 120000.0)::BIGINT * 120000 AS latest
  FROM view_snapshots v WHERE v.views IS NOT NULL AND v.video_id IN (SELECT video_id FROM watchlist WHERE list_name = 'live')
), w AS (
  SELECT video_id, latest - k * 120000 + 300000 AS x, max(views) AS high, min(views) AS low
  FROM s, (SELECT unnest([0, 1, 2]) AS k) WHERE latest - k * 120000 > ts_ms - 300000 GROUP BY ALL
), recent AS (
  SELECT * FROM w WHERE x IN (SELECT DISTINCT x FROM w ORDER BY x DESC LIMIT 10)
), c AS (
  SELECT make_timestamp(((posted_s % 12622780800 + 12622780800) % 12622780800 + 28800) * 1000000) AS t FROM bullet_comments
)
SELECT 'views' AS chart, video_id::VARCHAR AS series, x::DOUBLE AS x, high::DOUBLE AS y FROM recent
UNION ALL SELECT 'growth', video_id::VARCHAR, x::DOUBLE, (high - low)::DOUBLE FROM recent
UNION ALL SELECT 'ratio', video_id::VARCHAR, x::DOUBLE, round((100.0::DOUBLE * ((high - low)::DOUBLE / nullif(high, 0)::DOUBLE))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE FROM recent
UNION ALL SELECT 'hours', CASE WHEN isodow(t) > 5 THEN 'weekend' ELSE 'workday' END, hour(t)::DOUBLE, count(*)::DOUBLE FROM c GROUP BY ALL
UNION ALL SELECT 'timeline', b.video_id::VARCHAR, round((b.offset_s / nullif(d.duration_s, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE, b.posted_s::DOUBLE
FROM bullet_comments b LEFT JOIN video_dim d ON d.video_id = b.video_id
WHERE b.video_id IN (SELECT video_id FROM watchlist WHERE list_name = 'timeline')
