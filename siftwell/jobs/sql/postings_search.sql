WITH fields AS (
    SELECT post_id, unnest(['title', 'body']) AS field_name, ' ' || lower(unnest([title, body])) || ' ' AS text
    FROM posts WHERE soft_delete = 0
)
SELECT 'words' AS search_name, post_id, field_name FROM fields
WHERE regexp_matches(text, '\swinter\s') AND regexp_matches(text, '\sgarden\s')
UNION ALL
SELECT 'phrase', post_id, field_name FROM fields
WHERE regexp_matches(text, '\sold\s+((a|and|in|of|the|to)\s+)*stone\s+((a|and|in|of|the|to)\s+)*bridge\s')
UNION ALL
SELECT 'near', post_id, field_name FROM fields
WHERE regexp_matches(text, '\scopper(\s+\S+){0,2}\s+kettle\s|\skettle(\s+\S+){0,2}\s+copper\s')
