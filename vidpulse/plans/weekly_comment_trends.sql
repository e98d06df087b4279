-- The twenty texts on most videos in each week from Monday on, and where each was posted first.
WITH t AS (
  SELECT CAST(date_trunc('week', timestamp '1970-01-01' + to_seconds(posted_s + 28800)) AS DATE) AS week, content, count(DISTINCT video_id) AS n_videos, count(*) AS n_comments
  FROM bullet_comments WHERE content <> '' GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY n_videos DESC, n_comments DESC, encode(content)) AS rank FROM t
), f AS (
  SELECT content, min(posted_s) AS first_posted_s, arg_min(video_id, (posted_s, video_id)) AS first_video_id FROM bullet_comments GROUP BY content
)
SELECT week, rank::INTEGER AS rank, content, n_videos, n_comments, first_posted_s, first_video_id FROM r JOIN f USING (content) WHERE rank <= 20
