WITH candidates AS (
    SELECT left(sha256('profile'), 5) || ':' || profile_id AS doc_key, name FROM profiles WHERE soft_delete = 0
        AND verified
)
SELECT search_id, doc_key, name
FROM saved_searches JOIN candidates ON coalesce(len(doc_keys), 0) = 0 OR list_contains(doc_keys, doc_key)
WHERE kind = 'keys'
