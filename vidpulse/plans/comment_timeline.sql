-- Every comment's position on its video's timeline (two decimals) and its UTF-16 length.
SELECT round((c.offset_s / nullif(d.duration_s, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS position,
       c.posted_s, c.video_id,
       length(regexp_replace(c.content, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))::BIGINT AS content_len,
       c.content
FROM bullet_comments c LEFT JOIN video_dim d ON d.video_id = c.video_id
