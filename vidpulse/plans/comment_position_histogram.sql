-- Comments per video and tenth of the timeline (the end in the last tenth, beyond the end 10).
SELECT c.video_id,
       CAST(CASE WHEN c.offset_s < 0 OR d.duration_s = 0 OR d.duration_s IS NULL THEN NULL
                 WHEN c.offset_s > d.duration_s THEN 10
                 ELSE least(floor(c.offset_s * 10 / d.duration_s), 9) END AS INTEGER) AS bucket,
       count(*) AS n_comments
FROM bullet_comments c LEFT JOIN video_dim d ON d.video_id = c.video_id
GROUP BY ALL
