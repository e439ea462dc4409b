WITH RECURSIVE below AS (
    SELECT circle_id AS top, circle_id AS node FROM circles
    UNION
    SELECT top, circle_id FROM below JOIN circles ON parent_id = node
), members AS (
    SELECT profile_id, coalesce(CASE
        WHEN json_type(try_cast(circle_refs AS JSON)) = 'ARRAY'
            THEN [id::BIGINT FOR id IN json_extract(circle_refs, '$[*].ID') IF json_type(id) LIKE '%BIGINT']
    END, []) AS ids
    FROM profiles WHERE soft_delete = 0
)
SELECT top AS circle_id, count(DISTINCT node) AS subtree_circles,
    count(DISTINCT profile_id) FILTER (node = top) AS direct_profiles, count(DISTINCT profile_id) AS subtree_profiles
FROM below LEFT JOIN (SELECT profile_id, unnest(ids) AS node FROM members) USING (node)
GROUP BY top
