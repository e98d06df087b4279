-- The timeline as unquoted lines: position (two decimals or empty), posted_s, video_id, length, content.
WITH t AS (
SELECT round((c.offset_s / nullif(d.duration_s, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS position,
       c.posted_s, c.video_id,
       length(regexp_replace(c.content, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))::BIGINT AS content_len,
       c.content
FROM bullet_comments c LEFT JOIN video_dim d ON d.video_id = c.video_id
)
SELECT concat_ws(',', CASE WHEN position IS NULL THEN '' ELSE printf('%.2f', position) END,
                 posted_s::VARCHAR, video_id::VARCHAR, content_len::VARCHAR, content) AS line
FROM t
