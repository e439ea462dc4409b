WITH events AS (
    SELECT DISTINCT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM entity_changes
)
SELECT entity, flushed_at::DATE AS day,
    CASE
        WHEN index_name IS NULL THEN 'no_index'
        WHEN op = 'delete' THEN 'delete'
        WHEN body IS NULL THEN 'rejected'
        WHEN (body->>'soft_delete') != '0' AND 'soft_delete' NOT IN [f.name FOR f IN field_defs] THEN 'soft_remove'
        WHEN op = 'insert' OR list_has_any(json_keys(body), [f.name FOR f IN field_defs]) THEN 'write'
        ELSE 'skip'
    END AS route,
    count(*) AS events, max(seq) AS last_seq
FROM events LEFT JOIN declared_indexes ON entity = index_name
GROUP BY ALL
