-- Comments per UTC+8 hour of day, separately for workdays and weekends.
WITH tagged AS (
  SELECT strftime(make_timestamp((posted_s + 28800) * 1000000), '%H') || ':00' AS hour_label,
         CASE WHEN isodow(make_timestamp((posted_s + 28800) * 1000000)) >= 6 THEN 'weekend' ELSE 'workday' END AS day_type
  FROM bullet_comments
)
SELECT day_type, hour_label, count(*) AS n_comments FROM tagged GROUP BY ALL
