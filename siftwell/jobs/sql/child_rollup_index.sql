WITH activity AS (
    SELECT profile_id, count(*) AS posts, sum(view_count)::BIGINT AS total_views,
        first(title ORDER BY published_at DESC NULLS LAST, post_id DESC) AS latest_title,
        list_sort(list_distinct([nullif(tag, '') FOR tag IN flatten(list(tags))])) AS tags
    FROM posts WHERE soft_delete = 0 AND status = 'published' GROUP BY profile_id
)
SELECT 'authors:' || profile_id AS doc_key, name, nullif(city, '') AS city, coalesce(posts, 0) AS posts,
    coalesce(total_views, 0) AS total_views, latest_title, coalesce(tags, []) AS tags
FROM profiles LEFT JOIN addresses USING (address_id) LEFT JOIN activity USING (profile_id)
WHERE soft_delete = 0
