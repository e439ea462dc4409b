WITH members AS (
    SELECT profile_id, coalesce(CASE
        WHEN json_type(try_cast(circle_refs AS JSON)) = 'ARRAY'
            THEN [id::BIGINT FOR id IN json_extract(circle_refs, '$[*].ID') IF json_type(id) LIKE '%BIGINT']
    END, []) AS ids
    FROM profiles WHERE soft_delete = 0
), entries AS (
    SELECT profile_id, unnest(ids) AS circle_id, generate_subscripts(ids, 1) AS place FROM members
), loaded AS (
    SELECT profile_id, list(circle_id ORDER BY place) AS found, list(title ORDER BY place) AS titles
    FROM entries JOIN circles USING (circle_id) GROUP BY profile_id
)
SELECT profile_id, coalesce(found, []) AS circle_ids, coalesce(titles, []) AS circle_titles,
    (len(ids) - coalesce(len(found), 0))::INT AS missing
FROM members LEFT JOIN loaded USING (profile_id)
