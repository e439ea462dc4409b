WITH events AS (
    SELECT DISTINCT seq, key_prefix || entity_id AS doc_key, entity_id, op, field_defs,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM entity_changes JOIN declared_indexes ON entity = index_name
), removals AS (
    SELECT doc_key, max(seq) AS removed_at FROM events
    WHERE op = 'delete'
        OR ((body->>'soft_delete') != '0' AND NOT list_contains([f.name FOR f IN field_defs], 'soft_delete'))
    GROUP BY doc_key
), sent AS (
    SELECT doc_key, seq, field.name, field.kind,
        IF(field.name = 'id', entity_id::VARCHAR, json_extract_string(body, '$."' || field.name || '"')) AS text
    FROM (
        SELECT *, unnest(field_defs) AS field FROM events
        WHERE op != 'delete' AND body IS NOT NULL
            AND (op = 'insert' OR list_has_any(json_keys(body), [f.name FOR f IN field_defs]))
    )
), writes AS (
    SELECT doc_key, seq, name, CASE
        WHEN name IN ('verified', 'newsletter') THEN IF(text = 'NULL', text, (text IN ('true', '1'))::VARCHAR)
        WHEN name = 'soft_delete' THEN regexp_full_match(text, '\+?0*[1-9]\d*')::VARCHAR
        WHEN name = 'bio' THEN regexp_replace(regexp_replace(text, '"$', ''), '^"', '')
        WHEN name = 'circle_refs' THEN coalesce(array_to_string(
            ['e' || id FOR id IN json_extract(try_cast(text AS JSON), '$[*].ID') IF json_type(id) LIKE '%BIGINT'], ' '), '')
        WHEN kind != 'numeric' THEN text
        WHEN text = 'NULL' THEN '-9223372036854775807'
        WHEN starts_with(text, '0001-01-01') THEN '0'
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            THEN coalesce(epoch(try_cast(text AS TIMESTAMP))::BIGINT::VARCHAR, text)
        ELSE text
    END AS value
    FROM sent WHERE text IS NOT NULL
    UNION ALL
    SELECT doc_key, -9223372036854775808, pair.name, pair.value
    FROM (SELECT doc_key, unnest(pairs) AS pair FROM stored_documents)
)
SELECT doc_key, name AS field_name, arg_max(value, seq) AS field_value
FROM writes LEFT JOIN removals USING (doc_key)
WHERE removed_at IS NULL OR seq > removed_at
GROUP BY doc_key, name
