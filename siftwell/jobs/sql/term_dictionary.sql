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
), per_post AS (
    SELECT term, post_id, count(*) AS tf, bool_or(field_name = 'title') AS in_title FROM words GROUP BY ALL
)
SELECT term, count(*) AS documents, count(*) FILTER (in_title) AS title_documents, sum(tf)::BIGINT AS occurrences,
    max(tf) AS max_tf
FROM per_post GROUP BY term
