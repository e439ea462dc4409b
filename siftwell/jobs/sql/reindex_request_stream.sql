WITH built AS (
    SELECT 'profile' AS index_name, count(*) AS documents, max(profile_id) AS max_id FROM profiles
    UNION ALL SELECT 'post', count(*), max(post_id) FROM posts WHERE soft_delete = 0
    UNION ALL SELECT 'address', count(*), max(address_id) FROM addresses
    UNION ALL SELECT 'circle', count(*), max(circle_id) FROM circles
    UNION ALL SELECT 'profile_places', count(*), max(profile_id) FROM profiles WHERE soft_delete = 0
)
SELECT index_name, count(DISTINCT request_id) AS requests, max(requested_at) AS last_requested_at, documents, max_id
FROM reindex_requests JOIN built USING (index_name)
GROUP BY ALL
