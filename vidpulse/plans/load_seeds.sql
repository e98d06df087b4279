-- Tracked video ids: digits after the first lower-case 'av' of each trimmed, non-blank address.
WITH t AS (
  SELECT regexp_replace(url, '^\s+|\s+$', '', 'g') AS url FROM watch_urls
)
SELECT TRY_CAST(regexp_extract(url, 'av([0-9]+)', 1) AS BIGINT) AS video_id, url
FROM t WHERE url <> '' AND TRY_CAST(regexp_extract(url, 'av([0-9]+)', 1) AS BIGINT) IS NOT NULL
