WITH spaced AS (
    SELECT post_id, title,
        regexp_replace(' ' || lower(coalesce(title, '')) || ' ', '\s+', ' ', 'g') AS t,
        regexp_replace(' ' || lower(coalesce(body, '')) || ' ', '\s+', ' ', 'g') AS b
    FROM posts WHERE soft_delete = 0
)
SELECT * FROM (
    SELECT unnest([
        IF(b NOT LIKE '% free gift %' AND b NOT LIKE '% paper boat %', 'neither', NULL),
        IF(b LIKE '% copper %' AND b NOT LIKE '% copper kettle %', 'with_without', NULL),
        IF(title IS NOT NULL, 'title_set', NULL)
    ]) AS search_name, post_id
    FROM spaced
) WHERE search_name IS NOT NULL
