-- The snapshots as unquoted counter-log lines; NULL gives an empty field.
SELECT concat_ws(',', coalesce(video_id::VARCHAR, ''), coalesce(likes::VARCHAR, ''), coalesce(dislikes::VARCHAR, ''),
                 coalesce(views::VARCHAR, ''), coalesce(shares::VARCHAR, ''), coalesce(coins::VARCHAR, ''),
                 coalesce(comment_count::VARCHAR, ''), coalesce(ts_ms::VARCHAR, '')) AS line
FROM view_snapshots
