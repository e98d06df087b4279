-- Each comment with its video's duration.
SELECT c.video_id, c.offset_s, c.content, c.posted_s, d.duration_s
FROM bullet_comments c LEFT JOIN video_dim d ON d.video_id = c.video_id
