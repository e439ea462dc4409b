WITH events AS (
    SELECT DISTINCT seq, entity_id AS id, op,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM entity_changes WHERE entity = 'profile'
), removals AS (
    SELECT id, max(seq) AS removed_at FROM events WHERE op = 'delete' GROUP BY id
), latest AS (
    SELECT id,
        arg_max(body->>'name', seq) AS name,
        arg_max(body->>'tier', seq) AS tier,
        arg_max(body->>'age', seq) AS age,
        arg_max(body->>'points', seq) AS points,
        arg_max(body->>'balance', seq) AS balance,
        arg_max(body->>'verified', seq) AS verified,
        arg_max(body->>'soft_delete', seq) AS soft_delete
    FROM events LEFT JOIN removals USING (id)
    WHERE (removed_at IS NULL OR seq > removed_at) AND body IS NOT NULL
        AND (op = 'insert' OR list_has_any(json_keys(body),
            ['name', 'tier', 'age', 'points', 'balance', 'verified', 'soft_delete']))
        AND (coalesce(body->>'age', 'NULL') = 'NULL'
            OR try_cast(regexp_extract(body->>'age', '^[+-]?\d+$') AS BIGINT) <= 2147483647)
        AND (coalesce(body->>'points', 'NULL') = 'NULL'
            OR try_cast(regexp_extract(body->>'points', '^[+-]?\d+$') AS BIGINT) <= 2147483647)
        AND (coalesce(body->>'balance', 'NULL') = 'NULL'
            OR try_cast(regexp_extract(body->>'balance', '^[\d.eE+-]+$') AS DOUBLE) IS NOT NULL)
    GROUP BY id
), kept AS (
    SELECT * FROM profiles WHERE profile_id NOT IN (SELECT id FROM removals)
), final AS (
    SELECT coalesce(k.profile_id, l.id) AS profile_id,
        IF(l.name IS NULL, k.name, nullif(l.name, 'NULL')) AS name,
        IF(l.tier IS NULL, k.tier, nullif(l.tier, 'NULL')) AS tier,
        IF(l.age IS NULL, k.age, try_cast(regexp_extract(l.age, '^[+-]?\d+$') AS BIGINT)) AS age,
        IF(l.points IS NULL, k.points, try_cast(regexp_extract(l.points, '^[+-]?\d+$') AS BIGINT)) AS points,
        IF(l.balance IS NULL, k.balance, try_cast(regexp_extract(l.balance, '^[\d.eE+-]+$') AS DOUBLE)) AS balance,
        IF(l.verified IS NULL, k.verified, nullif(l.verified, 'NULL') IN ('true', '1')) AS verified,
        IF(l.soft_delete IS NULL, k.soft_delete, IF(l.soft_delete IN ('0', 'NULL'), 0, 1)) AS soft_delete
    FROM kept k FULL JOIN latest l ON k.profile_id = l.id
)
SELECT * EXCLUDE (soft_delete), coalesce(soft_delete, 0) != 0 AS deleted FROM final
