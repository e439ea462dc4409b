WITH events AS (
    SELECT DISTINCT seq, entity_id AS id, op,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM entity_changes WHERE entity = 'profile'
), removals AS (
    SELECT id, max(seq) AS removed_at FROM events WHERE op = 'delete' GROUP BY id
), latest AS (
    SELECT id,
        arg_max(body->>'tier', seq) AS tier,
        arg_max(body->>'balance', seq) AS balance,
        arg_max(body->>'soft_delete', seq) AS soft_delete
    FROM events LEFT JOIN removals USING (id)
    WHERE (removed_at IS NULL OR seq > removed_at) AND body IS NOT NULL
        AND (op = 'insert' OR list_has_any(json_keys(body), ['tier', 'balance', 'soft_delete']))
    GROUP BY id
), kept AS (
    SELECT * FROM profiles WHERE profile_id NOT IN (SELECT id FROM removals)
), final AS (
    SELECT coalesce(k.profile_id, l.id) AS profile_id,
        IF(l.tier IS NULL, k.tier, nullif(l.tier, 'NULL')) AS tier,
        IF(l.balance IS NULL, k.balance, try_cast(regexp_extract(l.balance, '^[\d.eE+-]+$') AS DOUBLE)) AS balance,
        IF(l.soft_delete IS NULL, k.soft_delete,
            try_cast(regexp_extract(l.soft_delete, '^[+-]?\d+$') AS BIGINT)) AS soft_delete
    FROM kept k FULL JOIN latest l ON k.profile_id = l.id
)
SELECT tier, count(*) AS profiles, sum(balance) AS total_balance, max(balance) AS max_balance
FROM final WHERE coalesce(soft_delete, 0) = 0 GROUP BY tier
