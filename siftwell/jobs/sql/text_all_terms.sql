WITH split AS (
    SELECT *,
        regexp_extract_all(lower(coalesce(title, '')), '\S+') AS t,
        regexp_extract_all(lower(coalesce(body, '')), '\S+') AS b
    FROM posts WHERE soft_delete = 0
)
SELECT * FROM (
    SELECT unnest([
        IF(list_has_all(b, ['harbor', 'river', 'lantern']), 'all', NULL),
        IF(list_has_all(t, ['garden', 'winter']) OR list_has_all(t, ['market', 'night']), 'any_value', NULL),
        IF(list_contains(t, 'stone'), 'repeated', NULL),
        IF(list_contains(b, 'caf' || chr(233)), 'accent', NULL),
        IF(list_has_any(b, ['river-side', 'c++']), 'punctuated', NULL)
    ]) AS search_name, post_id
    FROM split
) WHERE search_name IS NOT NULL
