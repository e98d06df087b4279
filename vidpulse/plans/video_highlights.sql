-- The three ten-second stretches of each video with most comments, and the most frequent text in each.
WITH t AS (
  SELECT video_id, offset_s - offset_s % 10 AS start_s, content, count(*) AS n
  FROM bullet_comments WHERE offset_s >= 0 AND isfinite(offset_s) GROUP BY ALL
), s AS (
  SELECT *, sum(n) OVER (PARTITION BY video_id, start_s) AS n_comments, row_number() OVER (PARTITION BY video_id, start_s ORDER BY n DESC, encode(content)) AS place FROM t
), r AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY n_comments DESC, start_s) AS rank FROM s WHERE place = 1
)
SELECT video_id, rank::INTEGER AS rank, start_s, n_comments::BIGINT AS n_comments, content AS top_content FROM r WHERE rank <= 3
