WITH RECURSIVE reached AS (
    SELECT profile_id, profile_id AS root_id, name AS root_name, 0 AS depth
    FROM profiles WHERE invited_by IS NULL OR invited_by NOT IN (SELECT profile_id FROM profiles)
    UNION ALL
    SELECT profiles.profile_id, root_id, root_name, depth + 1
    FROM reached JOIN profiles ON profiles.invited_by = reached.profile_id
)
SELECT profile_id, root_id, root_name, depth, root_id IS NULL AS looped
FROM profiles LEFT JOIN reached USING (profile_id)
