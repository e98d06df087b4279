-- Comments per video and length band; texts longer than 40 UTF-16 units have a NULL band.
WITH l AS (
  SELECT video_id, length(regexp_replace(content, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS n FROM bullet_comments
)
SELECT video_id, CAST(CASE WHEN n < 40 THEN n // 8 + 1 WHEN n = 40 THEN 5 END AS INTEGER) AS band, count(*) AS n_comments
FROM l GROUP BY ALL
