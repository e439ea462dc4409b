WITH spaced AS (
    SELECT post_id, title,
        regexp_replace(' ' || lower(coalesce(title, '')) || ' ', '\s+', ' ', 'g') AS t,
        regexp_replace(' ' || lower(coalesce(body, '')) || ' ', '\s+', ' ', 'g') AS b
    FROM posts WHERE soft_delete = 0
)
SELECT * FROM (
    SELECT unnest([
        IF(b LIKE '% copper kettle %', 'one', NULL),
        IF(b LIKE '% winter garden %' OR b LIKE '% old stone bridge %', 'any', NULL),
        IF(b LIKE '% of the %' AND b LIKE '% garden %', 'both', NULL),
        IF(t LIKE '% free gift %', 'title', NULL),
        IF(title IS NULL, 'null_title', NULL)
    ]) AS search_name, post_id
    FROM spaced
) WHERE search_name IS NOT NULL
