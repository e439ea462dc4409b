WITH events AS (
    SELECT DISTINCT seq, entity_id AS id, op,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM entity_changes WHERE entity = 'address'
), removals AS (
    SELECT id, max(seq) AS removed_at FROM events WHERE op = 'delete' GROUP BY id
), latest AS (
    SELECT id,
        arg_max(body->>'line1', seq) AS line1,
        arg_max(body->>'city', seq) AS city
    FROM events LEFT JOIN removals USING (id)
    WHERE (removed_at IS NULL OR seq > removed_at) AND body IS NOT NULL
        AND (op = 'insert' OR list_has_any(json_keys(body), ['line1', 'city']))
    GROUP BY id
), kept AS (
    SELECT * FROM addresses WHERE address_id NOT IN (SELECT id FROM removals)
), final AS (
    SELECT coalesce(k.address_id, l.id) AS address_id,
        IF(l.line1 IS NULL, k.line1, nullif(l.line1, 'NULL')) AS line1,
        IF(l.city IS NULL, k.city, nullif(l.city, 'NULL')) AS city
    FROM kept k FULL JOIN latest l ON k.address_id = l.id
)
SELECT 'profile_places:' || profile_id AS doc_key, address_id, old.line1 AS old_line1, nullif(old.city, '') AS old_city,
    new.line1 AS new_line1, nullif(new.city, '') AS new_city
FROM profiles LEFT JOIN addresses old USING (address_id) LEFT JOIN final new USING (address_id)
WHERE soft_delete = 0 AND (old_line1 IS DISTINCT FROM new_line1 OR old_city IS DISTINCT FROM new_city)
