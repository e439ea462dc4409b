SELECT left(sha256('post'), 5) || ':' || post_id AS doc_key, post_id, title, view_count
FROM posts
WHERE soft_delete = 0 AND status = 'published' AND view_count > 10
    AND NOT list_has_any(coalesce(tags, []), ['spam', 'q&a'])
    AND (
        regexp_matches(lower(body), '(^|\s)old\s+stone\s+bridge(\s|$)')
        OR list_bool_or([
            word LIKE 'gard%' OR word LIKE '%anter%' OR levenshtein(word, 'ketle') <= 1
            FOR word IN regexp_extract_all(lower(title), '\S+')
        ])
    )
