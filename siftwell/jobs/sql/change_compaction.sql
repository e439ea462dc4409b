WITH events AS (
    SELECT DISTINCT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM entity_changes
), usable AS (
    SELECT *, max(seq) FILTER (op = 'delete') OVER (PARTITION BY entity, entity_id) AS deleted_at
    FROM events WHERE op = 'delete' OR body IS NOT NULL
), settings AS (
    SELECT entity, entity_id, seq, unnest(map_entries(body::JSON::MAP(VARCHAR, VARCHAR)), recursive := true)
    FROM usable WHERE deleted_at IS NULL OR seq > deleted_at
), fields AS (
    SELECT entity, entity_id, list(key ORDER BY key) AS names, list(latest ORDER BY key) AS texts
    FROM (SELECT entity, entity_id, key, arg_max(value, seq) AS latest FROM settings GROUP BY ALL) GROUP BY ALL
), totals AS (
    SELECT entity, entity_id, deleted_at, count(*) AS events, max(seq) AS last_seq FROM usable GROUP BY ALL
)
SELECT entity, entity_id,
    CASE WHEN deleted_at IS NULL THEN 'patch' WHEN deleted_at = last_seq THEN 'delete' ELSE 'replace' END AS net_op,
    events, last_seq, coalesce(names, []) AS field_names, coalesce(texts, []) AS field_values
FROM totals LEFT JOIN fields USING (entity, entity_id)
