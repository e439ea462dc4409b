WITH tracked AS (
    FROM (VALUES
        ('profile', ['name', 'address_id', 'soft_delete']),
        ('address', ['line1', 'city']),
        ('post', ['profile_id', 'status', 'view_count', 'soft_delete'])
    ) AS tracked(entity, names)
), events AS (
    SELECT DISTINCT seq, entity, entity_id AS id, op, names,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS sent
    FROM entity_changes JOIN tracked USING (entity)
), removals AS (
    SELECT entity, id, max(seq) AS removed_at FROM events WHERE op = 'delete' GROUP BY ALL
), initial AS (
    SELECT 'profile' AS entity, profile_id AS id, [name, address_id::VARCHAR, soft_delete::VARCHAR] AS texts FROM profiles
    UNION ALL SELECT 'address', address_id, [line1, city] FROM addresses
    UNION ALL SELECT 'post', post_id, [profile_id::VARCHAR, status, view_count::VARCHAR, soft_delete::VARCHAR] FROM posts
), writes AS (
    SELECT entity, id, NULL AS seq, unnest(names) AS field, unnest(texts) AS text
    FROM initial JOIN tracked USING (entity)
    UNION ALL
    SELECT entity, id, seq, field, nullif(sent->>field, 'NULL')
    FROM (SELECT *, unnest(list_append(names, 'inserted')) AS field FROM events WHERE sent IS NOT NULL)
    WHERE IF(field = 'inserted', op = 'insert', list_contains(json_keys(sent), field))
), cells AS (
    SELECT entity, id, field, text, try_cast(regexp_extract(text, '^[+-]?\d+$') AS BIGINT) AS number
    FROM writes LEFT JOIN removals USING (entity, id)
    WHERE removed_at IS NULL OR seq > removed_at
    QUALIFY row_number() OVER (PARTITION BY entity, id, field ORDER BY seq DESC NULLS LAST) = 1
), final AS (
    SELECT entity, id, map_from_entries(list((field, text))) AS texts, map_from_entries(list((field, number))) AS numbers
    FROM cells GROUP BY ALL HAVING coalesce(numbers['soft_delete'], 0) = 0
), published AS (
    SELECT numbers['profile_id'] AS author, count(*) AS posts, sum(numbers['view_count']) AS views
    FROM final WHERE entity = 'post' AND texts['status'] = 'published' GROUP BY ALL
)
SELECT 'authors:' || p.id AS doc_key, p.texts['name'] AS name, a.texts['line1'] AS line1,
    nullif(a.texts['city'], '') AS city, coalesce(posts, 0) AS posts, coalesce(views, 0)::BIGINT AS total_views
FROM final p
LEFT JOIN final a ON a.entity = 'address' AND a.id = p.numbers['address_id']
LEFT JOIN published ON author = p.id
WHERE p.entity = 'profile'
