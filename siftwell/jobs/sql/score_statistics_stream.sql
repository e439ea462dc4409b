WITH events AS (
    SELECT DISTINCT seq, entity_id AS id, op,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS sent
    FROM entity_changes WHERE entity = 'post'
), removals AS (
    SELECT id, max(seq) AS removed_at FROM events WHERE op = 'delete' OR (sent->>'soft_delete') != '0' GROUP BY id
), latest AS (
    SELECT id, arg_max(sent->>'title', seq) AS title, arg_max(sent->>'body', seq) AS body
    FROM events LEFT JOIN removals USING (id)
    WHERE (removed_at IS NULL OR seq > removed_at) AND sent IS NOT NULL
        AND (op = 'insert' OR list_has_any(json_keys(sent), ['title', 'body']))
    GROUP BY id
), kept AS (
    SELECT * FROM posts WHERE soft_delete = 0 AND post_id NOT IN (SELECT id FROM removals)
), texts AS (
    SELECT coalesce(k.post_id, l.id) AS id, unnest(['title', 'body']) AS field_name, unnest([
        IF(l.title IS NULL, k.title, nullif(l.title, 'NULL')), IF(l.body IS NULL, k.body, nullif(l.body, 'NULL'))
    ]) AS text
    FROM kept k FULL JOIN latest l ON k.post_id = l.id
), counts AS (
    SELECT field_name, term, count(DISTINCT id) AS df, count(*) AS occurrences
    FROM (SELECT id, field_name, unnest(regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+')) AS term FROM texts)
    GROUP BY ALL
)
SELECT *, count(*) OVER field AS num_terms, (SELECT count(DISTINCT id) FROM texts) AS num_docs,
    sum(occurrences) OVER field / (SELECT count(DISTINCT id) FROM texts) AS avg_len
FROM counts
WINDOW field AS (PARTITION BY field_name)
