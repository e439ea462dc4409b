WITH events AS (
    SELECT DISTINCT seq, entity_id, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM entity_changes WHERE entity = 'post' AND op != 'delete'
), texts AS (
    SELECT seq, entity_id, concat_ws(' ', nullif(body->>'title', 'NULL'), nullif(body->>'body', 'NULL')) AS text
    FROM events WHERE coalesce(body->>'soft_delete', '0') = '0'
), held AS (
    SELECT seq, entity_id, unnest(list_distinct(regexp_extract_all(lower(coalesce(text, '')), '\S+'))) AS term
    FROM texts
), wanted AS (
    SELECT search_id, len(terms) AS needed, unnest(terms) AS term
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(coalesce(query_text, '')), '\S+')) AS terms
        FROM saved_searches)
    WHERE kind = 'terms'
), matches AS (
    SELECT search_id, seq, entity_id FROM held JOIN wanted USING (term) GROUP BY ALL HAVING count(*) = max(needed)
)
SELECT search_id, entity_id AS post_id, min(seq) AS first_seq, count(*) AS events FROM matches GROUP BY ALL
