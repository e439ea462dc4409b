WITH events AS (
    SELECT DISTINCT seq, entity_id AS id, op,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM entity_changes WHERE entity = 'post'
), removals AS (
    SELECT id, max(seq) AS removed_at FROM events WHERE op = 'delete' OR (body->>'soft_delete') != '0' GROUP BY id
), latest AS (
    SELECT id,
        arg_max(body->>'title', seq) AS title,
        arg_max(body->>'status', seq) AS status,
        arg_max(body->>'view_count', seq) AS view_count
    FROM events LEFT JOIN removals USING (id)
    WHERE (removed_at IS NULL OR seq > removed_at) AND body IS NOT NULL
        AND (op = 'insert' OR list_has_any(json_keys(body), ['title', 'status', 'view_count']))
        AND (coalesce(body->>'view_count', 'NULL') = 'NULL'
            OR try_cast(regexp_extract(body->>'view_count', '^[+-]?\d+$') AS BIGINT) IS NOT NULL)
    GROUP BY id
), kept AS (
    SELECT * FROM posts WHERE soft_delete = 0 AND post_id NOT IN (SELECT id FROM removals)
), final AS (
    SELECT coalesce(k.post_id, l.id) AS post_id,
        IF(l.title IS NULL, k.title, nullif(l.title, 'NULL')) AS title,
        IF(l.status IS NULL, k.status, nullif(l.status, 'NULL')) AS status,
        IF(l.view_count IS NULL, k.view_count,
            try_cast(regexp_extract(l.view_count, '^[+-]?\d+$') AS BIGINT)) AS view_count
    FROM kept k FULL JOIN latest l ON k.post_id = l.id
)
SELECT * FROM final
