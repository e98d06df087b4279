-- Workday and weekend hourly comment counts on one hour axis.
WITH tagged AS (
  SELECT strftime(make_timestamp((posted_s + 28800) * 1000000), '%H') || ':00' AS hour_label,
         CASE WHEN isodow(make_timestamp((posted_s + 28800) * 1000000)) >= 6 THEN 'weekend' ELSE 'workday' END AS day_type
  FROM bullet_comments
)
SELECT hour_label, count(*) FILTER (WHERE day_type = 'workday') AS workday,
       count(*) FILTER (WHERE day_type = 'weekend') AS weekend
FROM tagged GROUP BY ALL
