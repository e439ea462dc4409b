WITH decoded AS (
    SELECT *,
        CASE
            WHEN starts_with(renews_on, '0001-01-01') THEN 0
            WHEN regexp_full_match(renews_on, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
                THEN epoch(try_cast(renews_on AS TIMESTAMP))::BIGINT
        END AS renews_s,
        CASE
            WHEN coalesce(circle_refs, '') IN ('', 'NULL') THEN []
            WHEN json_type(try_cast(circle_refs AS JSON)) = 'ARRAY'
                THEN [id::BIGINT FOR id IN json_extract(circle_refs, '$[*].ID') IF json_type(id) LIKE '%BIGINT']
        END AS circle_ids
    FROM profiles
)
SELECT profile_id, 'age' AS field_name, 'too_high' AS reason, age::VARCHAR AS raw_value
FROM decoded WHERE age > 2147483647
UNION ALL SELECT profile_id, 'points', 'too_high', points::VARCHAR FROM decoded WHERE points > 2147483647
UNION ALL SELECT profile_id, 'renews_on', 'bad_time', renews_on FROM decoded WHERE renews_on != 'NULL'
    AND renews_s IS NULL
UNION ALL SELECT profile_id, 'circle_refs', 'bad_json', circle_refs FROM decoded WHERE circle_ids IS NULL
