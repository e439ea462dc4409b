WITH bodies AS (
    SELECT post_id, status, view_count,
        [t FOR t IN regexp_extract_all(lower(coalesce(body, '')), '\S+') IF t NOT IN ('a', 'and', 'in', 'of', 'the', 'to')] AS tokens
    FROM posts WHERE soft_delete = 0
), counts AS (
    SELECT post_id, term, len, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT post_id, len(tokens) AS len, unnest(tokens) AS term FROM bodies)
    WHERE term IN ('edge', 'forest', 'river') GROUP BY post_id, term, len
), scores AS (
    SELECT post_id, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len / mean))) AS score
    FROM counts, (SELECT count(*) AS n, avg(len(tokens)) AS mean FROM bodies) GROUP BY post_id
)
SELECT post_id, row_number() OVER (ORDER BY round(score, 9) DESC, post_id) AS pos, score, view_count,
    count(*) OVER () AS total
FROM (SELECT *, ' ' || array_to_string(tokens, ' ') || ' ' AS text FROM bodies) JOIN scores USING (post_id)
WHERE status = 'published' AND view_count > 9
    AND (contains(text, ' edge forest ') OR (contains(text, ' river ') AND NOT contains(text, ' lant')))
QUALIFY pos <= 50
