WITH split AS (
    SELECT *,
        regexp_extract_all(lower(coalesce(title, '')), '\S+') AS t,
        regexp_extract_all(lower(coalesce(body, '')), '\S+') AS b
    FROM posts WHERE soft_delete = 0
), fields AS (
    SELECT post_id, 'title' AS field_name, t AS tokens FROM split UNION ALL SELECT post_id, 'body', b FROM split
), words AS (
    SELECT post_id, field_name, len(tokens) AS len, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS place
    FROM fields
)
SELECT term, field_name, post_id, count(*)::INT AS tf, list_sort(list(place::INT)) AS positions
FROM words WHERE term NOT IN ('a', 'and', 'in', 'of', 'the', 'to')
GROUP BY ALL
