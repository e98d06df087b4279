-- Snapshots of the videos on the live watchlist.
SELECT * FROM view_snapshots
WHERE video_id IN (SELECT video_id FROM watchlist WHERE list_name = 'live')
