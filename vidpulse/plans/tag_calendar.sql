-- Each comment with its UTC+8 hour label and day type (Saturday and Sunday are the weekend).
SELECT video_id, offset_s, content, posted_s,
       strftime(make_timestamp((posted_s + 28800) * 1000000), '%H') || ':00' AS hour_label,
       CASE WHEN isodow(make_timestamp((posted_s + 28800) * 1000000)) >= 6 THEN 'weekend' ELSE 'workday' END AS day_type
FROM bullet_comments
