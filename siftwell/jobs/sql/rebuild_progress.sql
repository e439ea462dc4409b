WITH wanted AS (
    SELECT 'profile' AS index_name, profile_id AS id FROM profiles
    UNION ALL SELECT 'post', post_id FROM posts WHERE soft_delete = 0
    UNION ALL SELECT 'address', address_id FROM addresses
    UNION ALL SELECT 'circle', circle_id FROM circles
    UNION ALL SELECT 'profile_places', profile_id FROM profiles WHERE soft_delete = 0
), keyed AS (
    SELECT index_name, key_prefix || id AS doc_key FROM declared_indexes LEFT JOIN wanted USING (index_name)
)
SELECT index_name, count(doc_key) AS expected, count(pairs) AS present,
    IF(expected = 0, 1, present / expected) AS share,
    index_name IN (
        SELECT index_name FROM stored_indexes WHERE checkpoint_id IS NOT NULL AND checkpoint_age_s < 86400
    ) AS rebuilding
FROM keyed LEFT JOIN stored_documents USING (doc_key)
GROUP BY index_name
