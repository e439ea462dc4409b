WITH events AS (
    SELECT DISTINCT seq, entity_id, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM entity_changes WHERE entity = 'profile' AND op != 'delete'
), texts AS (
    SELECT *, body->>'last_seen_at' AS last_seen, body->>'renews_on' AS renews, body->>'circle_refs' AS refs
    FROM events WHERE body IS NOT NULL
), decoded AS (
    SELECT *,
        try_cast(regexp_extract(body->>'age', '^[+-]?\d+$') AS BIGINT) AS age,
        try_cast(regexp_extract(body->>'balance', '^[\d.eE+-]+$') AS DOUBLE) AS balance,
        CASE
            WHEN starts_with(last_seen, '0001-01-01') THEN 0
            WHEN regexp_full_match(last_seen, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
                THEN epoch(try_cast(last_seen AS TIMESTAMP))::BIGINT
        END AS last_seen_s,
        CASE
            WHEN starts_with(renews, '0001-01-01') THEN 0
            WHEN regexp_full_match(renews, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
                THEN epoch(try_cast(renews AS TIMESTAMP))::BIGINT
        END AS renews_s,
        CASE
            WHEN refs IN ('', 'NULL') THEN []
            WHEN json_type(try_cast(refs AS JSON)) = 'ARRAY'
                THEN [id::BIGINT FOR id IN json_extract(refs, '$[*].ID') IF json_type(id) LIKE '%BIGINT']
        END AS circle_ids
    FROM texts
)
SELECT seq, entity_id AS profile_id, list_sort(json_keys(body)) AS changed, age, balance,
    regexp_replace(regexp_replace(nullif(body->>'bio', 'NULL'), '"$', ''), '^"', '') AS bio,
    nullif(body->>'newsletter', 'NULL') IN ('true', '1') AS newsletter, last_seen_s, renews_s, circle_ids,
    list_filter([
        IF(age IS NULL AND (body->>'age') != 'NULL', 'age', NULL),
        IF(balance IS NULL AND (body->>'balance') != 'NULL', 'balance', NULL),
        IF(circle_ids IS NULL AND refs IS NOT NULL, 'circle_refs', NULL),
        IF(last_seen_s IS NULL AND last_seen != 'NULL', 'last_seen_at', NULL),
        IF(renews_s IS NULL AND renews != 'NULL', 'renews_on', NULL)
    ], lambda name: name IS NOT NULL) AS unparsed
FROM decoded
