WITH split AS (
    SELECT *,
        regexp_extract_all(lower(coalesce(title, '')), '\S+') AS t,
        regexp_extract_all(lower(coalesce(body, '')), '\S+') AS b
    FROM posts WHERE soft_delete = 0
), stripped AS (
    SELECT *, [word FOR word IN b IF word NOT IN ('a', 'and', 'in', 'of', 'the', 'to')] AS rest FROM split
)
SELECT * FROM (
    SELECT unnest([
        IF(list_has_all(b, ['edge', 'forest']), 'terms_dropped', NULL),
        IF(list_has_all(b, ['the', 'edge', 'of', 'forest']), 'terms_kept', NULL),
        IF(' ' || array_to_string(rest, ' ') || ' ' LIKE '% edge forest %', 'phrase_dropped', NULL),
        IF(' ' || array_to_string(b, ' ') || ' ' LIKE '% the edge of the forest %', 'phrase_kept', NULL)
    ]) AS search_name, post_id
    FROM stripped
) WHERE search_name IS NOT NULL
