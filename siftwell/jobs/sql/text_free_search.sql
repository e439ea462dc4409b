WITH split AS (
    SELECT *,
        regexp_extract_all(lower(coalesce(title, '')), '\S+') AS t,
        regexp_extract_all(lower(coalesce(body, '')), '\S+') AS b
    FROM posts WHERE soft_delete = 0
)
SELECT * FROM (
    SELECT unnest([
        IF(list_has_all(t || b, ['garden', 'river']), 'all_fields', NULL),
        IF(list_has_all(t, ['garden', 'river']), 'title_only', NULL),
        IF(list_has_all(b, ['garden', 'river']), 'body_only', NULL)
    ]) AS search_name, post_id
    FROM split
) WHERE search_name IS NOT NULL
