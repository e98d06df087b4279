-- Title, owner, latest counters, engagement and comment density of every known video.
WITH ids AS (
  SELECT video_id FROM view_snapshots UNION SELECT video_id FROM bullet_comments UNION SELECT video_id FROM video_dim
), s AS (
  SELECT video_id,
         max_by(views, (ts_ms, views)) FILTER (views IS NOT NULL) AS views,
         max_by(likes, (ts_ms, likes)) FILTER (likes IS NOT NULL) AS likes,
         max_by(shares, (ts_ms, shares)) FILTER (shares IS NOT NULL) AS shares,
         max_by(coins, (ts_ms, coins)) FILTER (coins IS NOT NULL) AS coins
  FROM view_snapshots GROUP BY video_id
), c AS (
  SELECT video_id, count(*) AS n FROM bullet_comments GROUP BY video_id
)
SELECT i.video_id, d.title, d.owner, s.views, s.likes, s.shares, s.coins,
       (s.likes + s.shares + s.coins)::DOUBLE / nullif(s.views, 0) AS engagement, coalesce(c.n, 0) AS n_comments,
       coalesce(c.n, 0) * 60.0::DOUBLE / nullif(d.duration_s, 0) AS comments_per_minute
FROM ids i LEFT JOIN video_dim d USING (video_id) LEFT JOIN s USING (video_id) LEFT JOIN c USING (video_id)
