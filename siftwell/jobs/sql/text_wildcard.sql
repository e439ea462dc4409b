WITH words AS (
    SELECT DISTINCT post_id, view_count, unnest(regexp_extract_all(lower(coalesce(body, '')), '\S+')) AS word
    FROM posts WHERE soft_delete = 0
), fits AS (
    SELECT post_id, word, unnest([
        IF(word LIKE 'garden%', 'prefix', NULL),
        IF(word LIKE '%side', 'suffix', NULL),
        IF(word LIKE '%anter%', 'infix', NULL),
        IF(contains(word, '_'), 'literal', NULL),
        IF(word LIKE 'repair%' AND view_count >= 100, 'with_filter', NULL)
    ]) AS search_name
    FROM words
)
SELECT search_name, post_id, list(word ORDER BY word) AS matched FROM fits WHERE search_name IS NOT NULL GROUP BY ALL
