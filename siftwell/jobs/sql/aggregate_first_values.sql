SELECT profile_id, first(title ORDER BY post_id) AS first_title,
    first(post_id ORDER BY view_count DESC, post_id DESC) AS top_post_id,
    first(title ORDER BY view_count DESC, post_id DESC) AS top_title,
    first(post_id ORDER BY date_trunc('second', published_at) NULLS FIRST, post_id) AS earliest_post_id,
    first(post_id ORDER BY date_trunc('second', published_at) DESC NULLS LAST, post_id DESC) AS latest_post_id
FROM posts WHERE soft_delete = 0 AND profile_id IS NOT NULL
GROUP BY profile_id
