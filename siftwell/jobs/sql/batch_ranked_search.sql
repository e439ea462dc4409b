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
), counts AS (
    SELECT post_id, field_name, term, count(*) AS tf, count(*) OVER (PARTITION BY field_name, term) AS df, len
    FROM words WHERE field_name = 'body' GROUP BY post_id, field_name, term, len
), collection AS (
    SELECT field_name, count(*) AS n, avg(len(tokens)) AS mean FROM fields GROUP BY field_name
), parts AS (
    SELECT counts.*, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
        idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len / mean)) AS contribution
    FROM counts JOIN collection USING (field_name)
), wanted AS (
    SELECT search_id, len(terms) AS needed, unnest(terms) AS term
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(coalesce(query_text, '')), '\S+')) AS terms
        FROM saved_searches)
    WHERE kind = 'terms'
), scores AS (
    SELECT search_id, post_id, sum(contribution) AS score
    FROM wanted JOIN parts USING (term) GROUP BY ALL HAVING count(*) = max(needed)
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, post_id) AS pos,
    post_id, score, count(*) OVER (PARTITION BY search_id) AS total
FROM scores
QUALIFY pos <= 10
