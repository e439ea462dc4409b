SELECT date_trunc('month', published_at)::DATE AS month, status, count(*) AS posts,
    sum(view_count)::BIGINT AS total_views, sum(view_count) / count(*) AS views_per_post
FROM posts WHERE soft_delete = 0 AND published_at IS NOT NULL AND view_count > 0
GROUP BY ALL HAVING count(*) >= 2
