-- The timeline with length bands over 0-40 and UTC+8 posting times.
WITH t AS (
SELECT round((c.offset_s / nullif(d.duration_s, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS position,
       c.posted_s, c.video_id,
       length(regexp_replace(c.content, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))::BIGINT AS content_len,
       c.content
FROM bullet_comments c LEFT JOIN video_dim d ON d.video_id = c.video_id
)
SELECT *, CAST(CASE WHEN content_len < 40 THEN content_len // 8 + 1 WHEN content_len = 40 THEN 5 END AS INTEGER) AS band,
       strftime(make_timestamp((posted_s + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS posted_local
FROM t
