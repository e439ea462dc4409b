WITH events AS (
    SELECT DISTINCT seq, entity_id AS id, op,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS sent,
        coalesce(seq <= (
            SELECT max(seq) FROM entity_changes
            WHERE logged_at < (SELECT max(requested_at) FROM reindex_requests WHERE index_name = 'post')
        ), false) AS early
    FROM entity_changes WHERE entity = 'post'
), removals AS (
    SELECT id, early, max(seq) AS removed_at FROM events
    WHERE op = 'delete' OR (NOT early AND (sent->>'soft_delete') != '0') GROUP BY ALL
), latest AS (
    SELECT id, early, arg_max(sent->>'title', seq) AS title, arg_max(sent->>'status', seq) AS status,
        arg_max(sent->>'soft_delete', seq) AS soft_delete
    FROM events LEFT JOIN removals USING (id, early)
    WHERE (removed_at IS NULL OR seq > removed_at) AND sent IS NOT NULL
        AND (op = 'insert' OR list_has_any(json_keys(sent), ['title', 'status', IF(early, 'soft_delete', 'title')]))
    GROUP BY ALL
), rebuilt AS (
    SELECT coalesce(k.post_id, l.id) AS post_id,
        IF(l.title IS NULL, k.title, nullif(l.title, 'NULL')) AS title,
        IF(l.status IS NULL, k.status, nullif(l.status, 'NULL')) AS status
    FROM (FROM posts WHERE post_id NOT IN (SELECT id FROM removals WHERE early)) k
    FULL JOIN (FROM latest WHERE early) l ON k.post_id = l.id
    WHERE coalesce(
        IF(l.soft_delete IS NULL, k.soft_delete, try_cast(regexp_extract(l.soft_delete, '^[+-]?\d+$') AS BIGINT)), 0) = 0
)
SELECT coalesce(k.post_id, l.id) AS post_id,
    IF(l.title IS NULL, k.title, nullif(l.title, 'NULL')) AS title,
    IF(l.status IS NULL, k.status, nullif(l.status, 'NULL')) AS status,
    k.post_id IS NOT NULL AS rebuilt
FROM (FROM rebuilt WHERE post_id NOT IN (SELECT id FROM removals WHERE NOT early)) k
FULL JOIN (FROM latest WHERE NOT early) l ON k.post_id = l.id
