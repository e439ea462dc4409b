WITH members AS (
    SELECT profile_id, coalesce(CASE
        WHEN json_type(try_cast(circle_refs AS JSON)) = 'ARRAY'
            THEN [id::BIGINT FOR id IN json_extract(circle_refs, '$[*].ID') IF json_type(id) LIKE '%BIGINT']
    END, []) AS ids
    FROM profiles WHERE soft_delete = 0
)
SELECT * FROM (
    SELECT unnest([
        IF(list_has_any(ids, [2, 12, 40]), 'any', NULL),
        IF(NOT list_has_any(ids, [1, 3]), 'none', NULL),
        IF(list_has_all(ids, [1, 2]), 'both', NULL),
        IF(list_has_any(ids, [4, 5]) AND NOT list_contains(ids, 1), 'with_without', NULL)
    ]) AS filter_name, profile_id
    FROM members
) WHERE filter_name IS NOT NULL
