SELECT lang, status, count(*) AS posts, count(DISTINCT profile_id) AS authors, count(DISTINCT title) AS titles,
    count(DISTINCT published_at::DATE) AS days
FROM posts WHERE soft_delete = 0
GROUP BY ALL
