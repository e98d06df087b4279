-- Comment elements per stored comment document, repeats included.
SELECT DISTINCT fetch_id, cid, len(regexp_extract_all(body, '(?s)<d p="([^"]*)">(.*?)</d>', 0))::BIGINT AS comment_count
FROM bullet_responses WHERE body IS NOT NULL
