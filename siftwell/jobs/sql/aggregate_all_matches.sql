SELECT count(*) AS posts, sum(view_count)::BIGINT AS sum_views, max(view_count) AS max_views, avg(boost) AS avg_boost,
    stddev_samp(boost) AS stddev_boost, date_trunc('second', min(published_at)) AS first_published_at,
    date_trunc('second', max(published_at)) AS last_published_at
FROM posts
WHERE soft_delete = 0 AND 'market' IN regexp_extract_all(lower(concat_ws(' ', title, body)), '\S+')
