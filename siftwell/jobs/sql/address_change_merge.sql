WITH events AS (
    SELECT DISTINCT seq, entity_id AS id, op,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM entity_changes WHERE entity = 'address'
), removals AS (
    SELECT id, max(seq) AS removed_at FROM events WHERE op = 'delete' GROUP BY id
), latest AS (
    SELECT id,
        arg_max(body->>'line1', seq) AS line1,
        arg_max(body->>'city', seq) AS city,
        arg_max(body->>'lon', seq) AS lon,
        arg_max(body->>'lat', seq) AS lat,
        max(seq) FILTER (list_has_any(json_keys(body), ['line1', 'city', 'lon', 'lat'])) AS last_seq
    FROM events LEFT JOIN removals USING (id)
    WHERE (removed_at IS NULL OR seq > removed_at) AND body IS NOT NULL
        AND (op = 'insert' OR list_has_any(json_keys(body), ['line1', 'city', 'lon', 'lat']))
    GROUP BY id
), kept AS (
    SELECT * FROM addresses WHERE address_id NOT IN (SELECT id FROM removals)
), final AS (
    SELECT coalesce(k.address_id, l.id) AS address_id,
        IF(l.line1 IS NULL, k.line1, nullif(l.line1, 'NULL')) AS line1,
        IF(l.city IS NULL, k.city, nullif(l.city, 'NULL')) AS city,
        IF(l.lon IS NULL, k.lon, try_cast(regexp_extract(l.lon, '^[\d.eE+-]+$') AS DOUBLE)) AS lon,
        IF(l.lat IS NULL, k.lat, try_cast(regexp_extract(l.lat, '^[\d.eE+-]+$') AS DOUBLE)) AS lat,
        last_seq
    FROM kept k FULL JOIN latest l ON k.address_id = l.id
)
SELECT *, address_id NOT IN (SELECT address_id FROM addresses) AS is_new FROM final
