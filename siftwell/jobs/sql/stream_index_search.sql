WITH events AS (
    SELECT DISTINCT seq, entity_id AS id, op,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS sent
    FROM entity_changes WHERE entity = 'post'
), removals AS (
    SELECT id, max(seq) AS removed_at FROM events WHERE op = 'delete' OR (sent->>'soft_delete') != '0' GROUP BY id
), latest AS (
    SELECT id, arg_max(sent->>'title', seq) AS title, arg_max(sent->>'body', seq) AS body,
        arg_max(sent->>'status', seq) AS status
    FROM events LEFT JOIN removals USING (id)
    WHERE (removed_at IS NULL OR seq > removed_at) AND sent IS NOT NULL
    GROUP BY id
), kept AS (
    SELECT * FROM posts WHERE soft_delete = 0 AND post_id NOT IN (SELECT id FROM removals)
), final AS (
    SELECT coalesce(k.post_id, l.id) AS post_id,
        regexp_extract_all(lower(coalesce(IF(l.title IS NULL, k.title, nullif(l.title, 'NULL')), '')), '\S+') AS t,
        regexp_extract_all(lower(coalesce(IF(l.body IS NULL, k.body, nullif(l.body, 'NULL')), '')), '\S+') AS b
    FROM kept k FULL JOIN latest l ON k.post_id = l.id
    WHERE coalesce(l.status, k.status, '') != 'draft'
), searches AS (
    SELECT search_id, kind, regexp_extract_all(lower(coalesce(query_text, '')), '\S+') AS words
    FROM saved_searches WHERE kind IN ('terms', 'phrase')
), having_all AS (
    SELECT search_id, post_id
    FROM (SELECT search_id, len(list_distinct(words)) AS needed, unnest(list_distinct(words)) AS term FROM searches)
        JOIN (SELECT post_id, unnest(list_distinct(t || b)) AS term FROM final) USING (term)
    GROUP BY ALL HAVING count(*) = max(needed)
), matches AS (
    SELECT search_id, post_id FROM having_all JOIN searches USING (search_id) JOIN final USING (post_id)
    WHERE kind = 'terms'
        OR contains(' ' || array_to_string(t || [''] || b, ' ') || ' ', ' ' || array_to_string(words, ' ') || ' ')
)
SELECT search_id, count(post_id) AS total,
    coalesce(list(post_id ORDER BY post_id DESC) FILTER (post_id IS NOT NULL), [])[1:20] AS page_ids
FROM searches LEFT JOIN matches USING (search_id)
GROUP BY search_id
